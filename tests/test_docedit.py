"""Document rewrites: enrichment by position, parity mode, keeping the first
deduction; each is idempotent and leaves other elements alone."""

from xml.dom import minidom

from .test_reconciliation_bruteforce import parse

# Made-up document: one worker, an item with two deductions and one without.
DOC = ('<!DOCTYPE eSocial [<!ENTITY x "y">]><eSocial xmlns="http://example.invalid/v1"><evtRemun Id="A1">'
       "<dmDev><infoPerApur><ideEstabLot><nrInsc>1</nrInsc><remunPerApur><matricula>abc1</matricula>"
       "<itensRemun><codRubr>16965</codRubr><vrRubr>1.00</vrRubr>"
       "<descFolha><tpDesc>1</tpDesc><instFinanc>9</instFinanc><nrDoc>old</nrDoc></descFolha>"
       "<descFolha><tpDesc>1</tpDesc><instFinanc>8</instFinanc><nrDoc>old2</nrDoc></descFolha></itensRemun>"
       "<itensRemun><codRubr>16966</codRubr><vrRubr>2.00</vrRubr></itensRemun>"
       "</remunPerApur></ideEstabLot></infoPerApur></dmDev></evtRemun></eSocial>")


def edits(*rows):
    return [dict(matricula=m, rubric=r, lender=l, contract=c) for m, r, l, c in rows]


def desc(text, rubric):
    body = text[text.index("<eSocial"):]
    d = minidom.parseString(body)
    for item in d.getElementsByTagName("itensRemun"):
        if item.getElementsByTagName("codRubr")[0].firstChild.data == rubric:
            return [(x.getElementsByTagName("instFinanc")[0].firstChild.data,
                     x.getElementsByTagName("nrDoc")[0].firstChild.data) for x in item.getElementsByTagName("descFolha")]


def test_enrichment_laws_on_the_tables(spark, sf001):
    """On every rewritten sf0.01 document: it parses; only deduction lists of
    matched items change; each such list is the item's credits in credit Id
    order (3-digit lender, contract); enriching the result again changes nothing."""
    from collections import defaultdict

    from pyspark.sql import functions as F

    from folhacheck.plans import edits as Ed
    from folhacheck.sources.tables import Tables

    t = Tables(spark, sf001)
    ids = t.declared_event.select("Id")
    out = Ed.enrich_plan(spark, t.declared_event, t.xml_content, t.worker_credit, ids, "enrich")
    new = {r.ReferenceId: r.Content for r in out.filter(F.col("Reason").isNull()).collect()}
    assert len(new) > 50
    old = {r.ReferenceId: r.Content for r in t.xml_content.filter("ContentReferenceEnum = 0")
           .join(out.select(F.col("ReferenceId")), "ReferenceId", "left_semi").collect()}
    period = {r.Id: f"{r.RelatedMonth:02d}/{r.RelatedYear}" for r in
              t.declared_event.filter("EventTypeEnum = 8").select("Id", "RelatedYear", "RelatedMonth").collect()}
    credits = defaultdict(list)
    for r in t.worker_credit.filter("Rubrica IS NOT NULL").orderBy("Id").collect():
        credits[(r.Matricula.upper(), r.Rubrica, r.Competencia)].append(
            (str(r.IfConcessoraCodigo).zfill(3), r.Contrato or ""))

    def local(tag):
        return tag.rsplit("}", 1)[-1]

    def canon(el, keep_desc):
        kids = [c for c in el if keep_desc or local(c.tag) != "descFolha"]
        return (local(el.tag), (el.text or "").strip(), sorted(el.attrib.items()),
                [canon(c, keep_desc) for c in kids])

    def items(root):
        for rem in root.iter():
            if local(rem.tag) != "remunPerApur":
                continue
            mat = [c.text for c in rem if local(c.tag) == "matricula"]
            for it in rem:
                if local(it.tag) == "itensRemun":
                    rub = [c.text for c in it if local(c.tag) == "codRubr"]
                    yield (mat[0] or "").upper() if mat else None, rub[0] if rub else None, it

    for rid, text in new.items():
        a, b = parse(old[rid]), parse(text)
        assert a is not None and b is not None
        ia, ib = list(items(a)), list(items(b))
        assert len(ia) == len(ib)
        for (m, r, x), (_, _, y) in zip(ia, ib):
            want = credits.get((m, r, period[rid]))
            if want:
                got = [(next(c.text or "" for c in d if local(c.tag) == "instFinanc"),
                        next(c.text or "" for c in d if local(c.tag) == "nrDoc"))
                       for d in y if local(d.tag) == "descFolha"]
                assert got == want, (rid, m, r)
                assert canon(x, False) == canon(y, False)
            else:
                assert canon(x, True) == canon(y, True)
        assert canon(a, False) == canon(b, False)

    rewritten = t.xml_content.join(out.filter(F.col("Reason").isNull())
                                   .select("ReferenceId", F.col("Content").alias("_n")), "ReferenceId", "left")
    contents2 = rewritten.select("ReferenceId", "ContentReferenceEnum",
                                 F.when(F.col("ContentReferenceEnum") == 0, F.coalesce("_n", "Content"))
                                 .otherwise(F.col("Content")).alias("Content"))
    again = Ed.enrich_plan(spark, t.declared_event, contents2, t.worker_credit, ids, "enrich")
    assert {r.ReferenceId: r.Content for r in again.filter(F.col("Reason").isNull()).collect()} == new

"""Monthly work: settlement and rejections against brute force, payroll edits and warnings on small made-up rows."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from folhacheck import jobs
from folhacheck.functions import documents as D
from folhacheck.plans import edits
from folhacheck.plans.reconciliation import reconcile_and_write
from folhacheck.sources.tables import Tables

from .test_reconciliation_bruteforce import kids, money, parse, table, text


def lender(code):
    code = (code or "").strip()
    return code.lstrip("0").zfill(3) if code else None


def test_lender_settlement_equals_brute_force(spark, sf001):
    due, loans, declared = Counter(), Counter(), Counter()
    first = {}
    for r in table(sf001, "worker_credit"):
        k = (r["MainEntityCode"], r["Cpf"], r["Year"], r["Month"], r["Contrato"])
        if k not in first or r["Id"] < first[k]["Id"]:
            first[k] = r
    for r in first.values():
        k = (r["Year"], r["Month"], lender(str(r["IfConcessoraCodigo"])))
        loans[k] += 1
        due[k] += r["ValorParcela"] or 0
    latest = {}
    for e in table(sf001, "declared_event"):
        k = (e["BusinessKey"], e["RelatedYear"], e["RelatedMonth"])
        if e["EventTypeEnum"] == 8 and e["EventStatusEnum"] <= 7 and None not in k:
            rank = (e["ClientReceivedDate"] is not None, e["ClientReceivedDate"] or 0, e["Id"])
            latest[k] = max(latest.get(k, rank), rank)
    current = {rank[2]: k[1:] for k, rank in latest.items()}
    texts = {(c["ReferenceId"], c["Content"]) for c in table(sf001, "xml_content") if c["ContentReferenceEnum"] == 0}
    for event, content in texts:
        doc = parse(content) if event in current else None
        for item in kids(doc, "evtRemun", "dmDev", "infoPerApur", "ideEstabLot", "remunPerApur", "itensRemun") if doc is not None else []:
            for code in {lender(text(d, "instFinanc", 99)) for d in kids(item, "descFolha")}:
                declared[(*current[event], code)] += money(text(item, "vrRubr", 99)) or 0
    want = {(*k, loans[k], due[k], declared[k], declared[k] - due[k]) for k in loans | declared}
    assert {tuple(r) for r in jobs.lender_settlement(spark, sf001).collect()} == want


def test_rejection_reasons_equal_brute_force(spark, sf001):
    events = {e["Id"]: e for e in table(sf001, "declared_event")}
    want = defaultdict(set)
    for c in table(sf001, "xml_content"):
        doc = parse(c["Content"]) if c["ContentReferenceEnum"] == 2 and c["ReferenceId"] in events else None
        for o in doc.iter("ocorrencia") if doc is not None else []:
            e = events[c["ReferenceId"]]
            want[(e["EntityCode"], e["EventTypeEnum"], e["RelatedYear"], e["RelatedMonth"], (text(o, "codigo", 99) or "").strip() or None)].add(e["Id"])
    got = {tuple(r[:5]): tuple(r[5:7]) for r in jobs.rejection_reasons(spark, sf001).collect()}
    assert got == {k: (len(v), sum(events[i]["EventStatusEnum"] == 7 for i in v)) for k, v in want.items()} and got


def test_rejection_codes_at_any_depth(spark):
    # Made-up returns: prefixed and nested codes, a blank one, one in a comment, and a broken document.
    texts = ["<r xmlns:a='u'><a:ocorrencia><a:codigo> 7 </a:codigo></a:ocorrencia><x><ocorrencia><codigo/></ocorrencia></x></r>",
             "<r><!--<ocorrencia><codigo>9</codigo></ocorrencia>--><ocorrencia/><ocorrencias/></r>", "<r><ocorrencia><codigo>8</codigo></ocorrencia>"]
    contents = spark.createDataFrame([(i, 2, t) for i, t in enumerate(texts)], "ReferenceId long, ContentReferenceEnum int, Content string")
    events = spark.createDataFrame([(i, 7, "e", 8, 2025, 1) for i in range(3)],
                                   "Id long, EventStatusEnum int, EntityCode string, EventTypeEnum int, RelatedYear int, RelatedMonth int")
    from folhacheck.plans.documents import rejection_reasons
    assert {(r.Codigo, r.Events) for r in rejection_reasons(events, contents).collect()} == {("7", 1), (None, 2)}


def payroll(spark, amounts, entries):
    """Made-up payroll tables: employee 1 is 'A'; rubric 16965 has id 5 and 1000 has id 6."""
    loans = spark.createDataFrame([(m, r, Decimal(a), 2025, 1) for m, r, a in amounts], "Matricula string, Rubrica string, ValorParcela decimal(15,2), Year int, Month int")
    return (loans, spark.createDataFrame([("A", 1)], "matricula string, id_enrollment long"),
            spark.createDataFrame([("16965", 5), ("1000", 6)], "code string, id_allowance int"),
            spark.createDataFrame([(1, "ENROLLMENT_EMPLOYEE")], "id_object int, object string"),
            spark.createDataFrame([(3, "CONTRA_CHEQUE")], "id_type_payment int, object string"),
            spark.createDataFrame([(i, 1, a, 1, 3, None, None, Decimal(m), None, None) for i, a, m in entries],
                                  "id_allowance_object long, pk long, id_allowance int, id_object int, id_type_payment int, type int, "
                                  "money_1 decimal(8,2), money_2 decimal(8,2), datetime_1 timestamp_ntz, char_1 string"), 2025, 1)


def test_only_changed_amounts_are_updated(spark):
    tables = payroll(spark, [("A", "16965", "10"), ("A", "16965", "20"), ("A", "16965", "30"), ("A", "16965", "40"), ("B", "16965", "5")],
                     [(1, 5, "20"), (2, 5, "20"), (3, 5, "99"), (4, 6, "10")])
    new, report = edits.update_changed_payroll_entries(*tables)
    rows = {(r.id_allowance_object, int(r.money_2), r.Change) for r in new.collect()}
    assert {r for r in rows if r[2] != "inserted"} == {(1, 20, None), (2, 10, "updated"), (3, 30, "updated"), (4, 10, None)}
    assert [r[1:] for r in rows if r[2] == "inserted"] == [(40, "inserted")] and len({r[0] for r in rows}) == 5
    assert report.count() == 12
    again, _ = edits.update_changed_payroll_entries(*tables[:5], new.drop("Change"), 2025, 1)
    assert {r.Change for r in again.collect()} == {None}


def test_unresolved_batch_rows_stay(spark):
    tables = payroll(spark, [("A", "16965", "10"), ("A", "77", "20"), ("B", "16965", "30")], [(1, 5, "99"), (2, 6, "10")])
    new, unresolved = edits.replace_payroll_entries_keep_unresolved(*tables)
    got = {(r.pk, r.id_allowance, int(r.money_2), r.Matricula, r.Rubrica) for r in new.collect()}
    assert got == {(1, 6, 10, None, None), (1, 5, 10, "A", "16965"), (1, None, 20, "A", "77"), (None, 5, 30, "B", "16965")}
    assert unresolved.count() == 2 and new.select("id_allowance_object").distinct().count() == 4


def test_trace_names_the_first_break(spark, sf001):
    rows = jobs.trace_loan_month(spark, sf001).collect()
    assert sorted(r.Id for r in rows) == sorted(r["Id"] for r in table(sf001, "worker_credit") if (r["Year"], r["Month"]) == (2025, 1))
    assert all(r.FirstBreak == next((s for s in ("Payroll", "Pay", "FundBase") if r[s] != "OK"), None) for r in rows)
    missing = {r.Id for r in jobs.loans_missing_payroll_entry(spark, sf001).collect()}
    assert {r.Id for r in rows if r.Payroll == "missing" and r.Rubrica is not None} == missing


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_months_in_one_folder_stay_apart(spark, sf001, tmp_path, mode):
    t, out = Tables(spark, sf001), str(tmp_path)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        first = reconcile_and_write(t.worker_credit, t.declared_event, t.xml_content, out, 2025, 1).count()
        second = reconcile_and_write(t.worker_credit, t.declared_event, t.xml_content, out, 2025, 2).count()
        assert spark.read.parquet(f"{out}/results").count() == first + second
        assert spark.read.parquet(f"{out}/loan_rows").select("Month").distinct().count() == 2
        none = reconcile_and_write(t.worker_credit, t.declared_event, t.xml_content, out, 2025, 1, main_entity="nobody")
        assert none.count() == 0 and spark.read.parquet(f"{out}/results").count() == second
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_nothing_may_follow_the_root(spark):
    # Made-up documents.
    cases = {"<eSocial><a/></eSocial>": True, "<eSocial><a/></eSocial> <!--</eSocial>x-->\n": True, "<e:eSocial xmlns:e='u'/>": True,
             "<eSocial><a/></eSocial>junk": False, "<eSocial/><eSocial/>x": False, "<eSocial></eSocial><b></b>": False,
             "<eSocial><![CDATA[</eSocial>]]></eSocial>": True, "<eSocial><a>": False}
    df = spark.createDataFrame([(t,) for t in cases], "Content string")
    assert {r.Content: r.ok for r in df.select("Content", D.well_formed("Content").alias("ok")).collect()} == cases

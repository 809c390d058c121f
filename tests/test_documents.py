"""Shredding of small made-up documents covering repeated levels, namespaces,
empty elements and malformed text."""

from decimal import Decimal

from folhacheck.functions import documents as D
from folhacheck.operators import shred

# Made-up pay document: two payments, one item with two deductions, one without, an escaped contract.
PAY = ("<eSocial><evtRemun><ideTrabalhador><cpfTrab>00012345678</cpfTrab></ideTrabalhador>"
       "<dmDev><infoPerApur><ideEstabLot><nrInsc>123</nrInsc><remunPerApur><matricula>M1</matricula>"
       "<itensRemun><codRubr>16965</codRubr><vrRubr>10.555</vrRubr>"
       "<descFolha><instFinanc>1</instFinanc><nrDoc>A&amp;B</nrDoc></descFolha>"
       "<descFolha><instFinanc>2</instFinanc><nrDoc>C</nrDoc></descFolha></itensRemun>"
       "<itensRemun><codRubr>1000</codRubr><vrRubr>5</vrRubr></itensRemun>"
       "</remunPerApur></ideEstabLot></infoPerApur></dmDev>"
       "<dmDev><infoPerApur><ideEstabLot><nrInsc>456</nrInsc><remunPerApur><matricula>M2</matricula>"
       "<itensRemun><codRubr>16966</codRubr><vrRubr></vrRubr><descFolha><instFinanc>3</instFinanc>"
       "<nrDoc>D</nrDoc></descFolha></itensRemun></remunPerApur></ideEstabLot></infoPerApur></dmDev>"
       "</evtRemun></eSocial>")
PAY_DEFAULT_NS = PAY.replace("<eSocial>", '<eSocial xmlns="http://example.invalid/v1">', 1)
PAY_PREFIXED = PAY.replace("<eSocial>", '<es:eSocial xmlns:es="http://example.invalid/v1">', 1).replace(
    "</eSocial>", "</es:eSocial>")
TRUNCATED = PAY[:200]
TOTALS_EMPTY = ("<eSocial xmlns=\"http://example.invalid/evtCS\"><evtCS><ideEvento><indApuracao>1</indApuracao>"
                "</ideEvento><infoCS></infoCS></evtCS></eSocial>")


def docs(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts, 1)], "EventId long, Content string")


def test_pay_rows_all_levels(spark):
    rows = shred.pay_deductions(docs(spark, [PAY])).orderBy("Financeira").collect()
    assert [(r.BusinessKey, r.CnpjCno, r.Rubrica, r.Financeira, r.Contrato) for r in rows] == [
        ("M1", "123", "16965", "1", "A&B"), ("M1", "123", "16965", "2", "C"), ("M2", "456", "16966", "3", "D")]
    assert rows[0].ValorParcela == Decimal("10.56")
    assert rows[2].ValorParcela is None
    assert {r.Cpf for r in rows} == {"00012345678"}


def test_namespaces_read_alike_and_malformed_dropped(spark):
    df = shred.pay_deductions(docs(spark, [PAY, PAY_DEFAULT_NS, PAY_PREFIXED, TRUNCATED, "  "]))
    counts = {r.EventId: r["count"] for r in df.groupBy("EventId").count().collect()}
    assert counts == {1: 3, 2: 3, 3: 3}


def test_strict_namespace_detection(spark):
    df = docs(spark, [PAY, PAY_DEFAULT_NS, PAY_PREFIXED])
    flags = [r.ns for r in df.select(D.root_has_namespace("Content").alias("ns")).orderBy("EventId").collect()]
    assert flags == [False, True, True]


def test_document_check_reasons(spark):
    df = docs(spark, [PAY, TRUNCATED, "   ", "<retornoEvento><a>1</a></retornoEvento>",
                      '<!DOCTYPE eSocial [<!ENTITY x "y">]>' + PAY])
    valid, reason = D.document_check("Content")
    got = [(r.v, r.r) for r in df.select(valid.alias("v"), reason.alias("r")).orderBy("EventId").collect()]
    assert got == [(True, None), (False, "malformed"), (False, "blank"), (False, "unexpected root"), (True, None)]


def test_outer_shred_keeps_documents_without_nodes(spark):
    rows = shred.contribution_bases(docs(spark, [TOTALS_EMPTY])).collect()
    assert len(rows) == 1 and rows[0].nrInsc is None and rows[0].indApuracao == "1"
    credits = shred.contribution_credits(docs(spark, [TOTALS_EMPTY])).collect()
    assert len(credits) == 1 and credits[0].tpCR is None


def test_contribution_shredders_keep_documents_without_totals(spark):
    # A parseable document without the totals element still gives its one null row.
    df = docs(spark, [TOTALS_EMPTY, "<eSocial><other/></eSocial>", TRUNCATED])
    bases = shred.contribution_bases(df).collect()
    credits = shred.contribution_credits(df).collect()
    assert sorted(r.EventId for r in bases) == [1, 2] and all(r.vrSalFam is None for r in bases)
    assert sorted(r.EventId for r in credits) == [1, 2] and all(r.tpCR is None for r in credits)

"""Elements at any depth, documents without a fixed schema and the strict mode, on made-up documents."""

import pytest
from pyspark.sql import functions as F

from folhacheck.functions import documents as D
from folhacheck.operators import shred
from folhacheck.plans import documents as Dc
from folhacheck.plans import loans as Lo
from folhacheck.plans.reconciliation import reconcile_and_write
from folhacheck.sources.tables import Tables

EVENT = ("Id long, EventTypeEnum int, EventStatusEnum int, EntityCode string, BusinessKey string, RelatedYear int, RelatedMonth int, "
         "ClientReceivedDate timestamp")
CONTENT = "ReferenceId long, ContentReferenceEnum int, Content string"


def tables(spark, texts, kind=8, status=6, reference=0):
    """One event a text, all of one kind."""
    events = spark.createDataFrame([(i, kind, status, "E", f"K{i}", 2025, 1, None) for i in range(len(texts))], EVENT)
    return events, spark.createDataFrame([(i, reference, t) for i, t in enumerate(texts)], CONTENT)


def pay(inner: str) -> str:
    return ("<eSocial><evtRemun><dmDev><infoPerApur><ideEstabLot><nrInsc>1</nrInsc><remunPerApur><matricula>M</matricula>"
            f"{inner}</remunPerApur></ideEstabLot></infoPerApur></dmDev></evtRemun></eSocial>")


def test_elements_are_found_at_any_depth_but_not_in_comments(spark):
    texts = ["<a><b><x>1</x></b><x/></a>", '<n:a xmlns:n="u"><n:x k="a>b/"><y><!-- </n:x> --></y></n:x></n:a>', "<a><!-- <x>1</x> --><b><![CDATA[<x>2</x>]]></b></a>",
             "<a><xx/><y>x</y></a>", "<a><x><![CDATA[</x>]]></x></a>", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(D.elements_named("t", "x").alias("x")).collect()
    assert [r.x for r in found] == [["<x>1</x>", "<x/>"], ['<n:x k="a>b/"><y><!-- </n:x> --></y></n:x>'], [], [], ["<x><![CDATA[</x>]]></x>"], []]


def test_succession_in_a_comment_is_none(spark):
    text = "<eSocial><evtDeslig><infoDeslig>{}</infoDeslig></evtDeslig></eSocial>"
    real = "<p:sucessaoVinc xmlns:p='u'><p:nrInsc>77</p:nrInsc></p:sucessaoVinc>"
    events, contents = tables(spark, [text.format(x) for x in (real, f"<!-- {real} -->", "<deep><sucessaoVinc/></deep>", f"<o><![CDATA[{real}]]></o>")], kind=25)
    assert {(r.EventId, r.SuccessorInsc) for r in Dc.transfer_terminations(events, contents).collect()} == {(0, "77"), (2, None)}


def test_rejection_codes_in_character_data_are_none(spark):
    code = "<ocorrencia><codigo> 12 </codigo><descricao>d</descricao></ocorrencia>"
    events, contents = tables(spark, [f"<r><l>{code}<note><![CDATA[<ocorrencia><codigo>9</codigo></ocorrencia>]]></note></l></r>"], status=7, reference=2)
    assert [(r.Codigo, r.StillRejected) for r in Dc.rejection_reasons(events, contents).collect()] == [("12", 1)]


def test_repeated_deductions_under_a_child_of_any_name(spark):
    two = "<descFolha/><descFolha><nrDoc>1</nrDoc></descFolha>"
    texts = [pay(f"<itensRemun>{two}</itensRemun>"), pay(f"<novoGrupo a='1'>{two}<descFolha/></novoGrupo><itensRemun><descFolha/></itensRemun>"),
             pay(f"<g><h>{two}</h></g>"), pay("<g><descFolha/></g><g><descFolha/></g>"), pay(f"<!-- <g>{two}</g> -->"), pay(f"<g>{two}</g>") + "<again/>",
             pay(f"<g/><g>{two}</g>").replace("<eSocial>", "<e:eSocial xmlns:e='u'>").replace("</eSocial>", "</e:eSocial>")]
    events, contents = tables(spark, texts)
    found = lambda **k: {r.EventId: r.MaxDeductions for r in Dc.find_repeated_deductions(events, contents, **k).collect()}
    assert found() == {0: 2} and found(any_child=True) == {0: 2, 1: 3, 6: 2}


def test_text_after_the_root_is_malformed(spark):
    good = pay("<itensRemun><descFolha/></itensRemun>")
    events, contents = tables(spark, [good, good + " tail", good + good, good + "\n<!-- </eSocial> end --> ", "<!-- </eSocial> -->" + good, "<?xml version='1.0'?>" + good])
    assert {r.EventId for r in Dc.shred_pay_deductions(events, contents).collect()} == {0, 3, 4, 5}


def test_strict_mode_names_the_event_of_a_malformed_document(spark):
    good = pay("<itensRemun><descFolha/></itensRemun>")
    events, contents = tables(spark, [good, good, "<eSocial><evtRemun></eSocial>"])
    assert Dc.shred_pay_deductions(*(t.filter(f"{k} < 2") for t, k in ((events, "Id"), (contents, "ReferenceId"))), strict=True).count() == 2
    with pytest.raises(Exception, match="malformed document: 2"):
        Dc.shred_pay_deductions(events, contents, strict=True).collect()


def test_equal_contributions_with_an_empty_or_absent_period_count_once(spark):
    entry = "<infoCR{0}Contrib><tpCR>1</tpCR><vrCR>10.00</vrCR>{1}</infoCR{0}Contrib>".format("", "")
    base = "<ideEstab><ideLotacao><basesRemun><basesCp><vrSalFam>1.50</vrSalFam></basesCp></basesRemun></ideLotacao></ideEstab>"
    text = "<eSocial><evtCS><ideEvento>{}</ideEvento><infoCS>{}{}</infoCS></evtCS></eSocial>"
    events, contents = tables(spark, [text.format("<indApuracao/>", base, entry), text.format("", base, entry), text.format("<indApuracao>2</indApuracao>", "", "")], kind=43)
    got = {(r.indApuracao, str(r.Contributions), str(r.FamilyMaternity)) for r in Dc.contribution_totals_per_entity(events, contents, 2025).collect()}
    assert got == {(None, "10.00", "3.00"), ("2", "0.00", "0.00")}


@pytest.mark.parametrize("rule, labelled", [("chronological", {1, 2}), ("month_first_number", {2, 3}), ("month_first_text", {2, 3}),
                                            ("year_and_month", {2}), ("none", {1, 2, 3, 4})])
def test_period_rules_at_a_year_end(spark, rule, labelled):
    # Terminations: December 2024 against January 2025; March against May; October 2025 against November 2024; May against March.
    pairs = [((2024, 12), (2025, 1)), ((2025, 3), (2025, 5)), ((2025, 10), (2024, 11)), ((2025, 5), (2025, 3))]
    loans = spark.createDataFrame([(i + 1, f"K{i + 1}", *loan) for i, (_, loan) in enumerate(pairs)], "Id long, Matricula string, Year int, Month int")
    events = spark.createDataFrame([(i + 1, 25, 6, f"K{i + 1}", *gone) for i, (gone, _) in enumerate(pairs)],
                                   "Id long, EventTypeEnum int, EventStatusEnum int, BusinessKey string, RelatedYear int, RelatedMonth int")
    assert {r.Id for r in Lo.loan_termination_status(loans, events, rule).filter(F.col("Label").isNotNull()).collect()} == labelled


def test_documents_broken_in_the_middle_are_reported(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    read = reconcile_and_write(t.worker_credit, t.declared_event, t.xml_content, str(tmp_path / "a"), 2025, 1).filter("EventId is not null")
    broken = read.orderBy("EventId").first().EventId
    # Damaged for the test: no deduction is left in the text, and its end is in order.
    text = F.when((F.col("ReferenceId") == broken) & (F.col("ContentReferenceEnum") == 0), F.lit("<eSocial><evtRemun></eSocial>")).otherwise(F.col("Content"))
    reconcile_and_write(t.worker_credit, t.declared_event, t.xml_content.withColumn("Content", text), str(tmp_path / "b"), 2025, 1)
    reasons = {r.EventId: r.Reason for r in spark.read.parquet(str(tmp_path / "b" / "rejected_documents")).collect()}
    assert reasons[broken] == "malformed"


def test_declared_pay_contracts_are_cut_to_their_width(spark):
    long = "C" * 60
    item = f"<itensRemun><codRubr>16965</codRubr><vrRubr>1</vrRubr><descFolha><nrDoc>{long}</nrDoc></descFolha></itensRemun>"
    end = f"<detVerbas><codRubr>16965</codRubr><descFolha><nrDoc>{long}</nrDoc></descFolha></detVerbas>"
    gone = f"<eSocial><evtDeslig><infoDeslig><verbasResc><dmDev><infoPerApur><ideEstabLot>{end}</ideEstabLot></infoPerApur></dmDev></verbasResc></infoDeslig></evtDeslig></eSocial>"
    docs = spark.createDataFrame([(1, 8, pay(item)), (2, 25, gone)], "EventId long, EventTypeEnum int, Content string")
    assert {r.EventId: len(r.Contrato) for r in shred.declaration_rows(docs).collect()} == {1: 50, 2: 60}

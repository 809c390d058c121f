"""Table edits: the keep-first repair on the tables' documents, event reset
and payroll-entry replacement on made-up rows (every name and number below
is made up for the test)."""

import datetime as dt
from decimal import Decimal

from folhacheck.plans import edits as Ed
from folhacheck.sources.tables import Tables

from .helpers import shuffled_bytes
from .test_reconciliation_bruteforce import parse


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _canon(el, first_only=False):
    kids, seen = [], False
    for c in el:
        if first_only and _local(el.tag) == "itensRemun" and _local(c.tag) == "descFolha":
            if seen:
                continue
            seen = True
        kids.append(_canon(c, first_only))
    return _local(el.tag), (el.text or "").strip(), sorted(el.attrib.items()), kids


def test_keep_first_deduction_laws_on_the_tables(spark, sf001):
    t = Tables(spark, sf001)
    repaired = Ed.keep_first_plan(t.declared_event, t.xml_content).collect()
    assert len(repaired) > 0
    assert {(r.EventStatusEnum, r.ToAnalyze) for r in repaired} == {(0, False)}
    old = {r.ReferenceId: r.Content for r in t.xml_content.filter("ContentReferenceEnum = 0").collect()}
    for r in repaired:
        a, b = parse(old[r.EventId]), parse(r.Content)
        assert _canon(b) == _canon(a, first_only=True)
        assert _canon(b, first_only=True) == _canon(b)


EVENTS = ("Id long, EventTypeEnum int, EventStatusEnum int, EntityCode string, BusinessKey string, "
          "RelatedYear int, RelatedMonth int, ClientReceivedDate timestamp, LegalEntityDocument string, "
          "OriginLegalDocument string, ToAnalyze boolean")


def test_reset_only_listed_rejected_events(spark):
    t = dt.datetime(2025, 1, 1)
    ev = spark.createDataFrame([
        (1, 8, 7, "E", "M", 2025, 1, t, "1", "1", True), (2, 8, 6, "E", "M", 2025, 1, t, "1", "1", True),
        (3, 25, 7, "E", "M", 2025, 1, t, "1", "1", None), (4, 8, 7, "E", "M", 2025, 1, t, "1", "1", True)], EVENTS)
    new, changed = Ed.reset_events_plan(spark, ev, " 1, 1 ,2, 3, 99, x")
    rows = {r.Id: (r.EventStatusEnum, r.ToAnalyze) for r in new.collect()}
    assert rows == {1: (0, False), 2: (6, True), 3: (0, False), 4: (7, True)}
    assert sorted(r.Id for r in changed.collect()) == [1, 3]
    keep = [c for c in new.columns if c not in ("EventStatusEnum", "ToAnalyze")]
    assert new.select(*keep).exceptAll(ev.select(*keep)).count() == 0
    contents = spark.createDataFrame([(1, 0, "doc"), (1, 1, "receipt"), (1, 1, "receipt"), (2, 1, "receipt"),
                                      (3, 2, "return")], "ReferenceId long, ContentReferenceEnum int, Content string")
    left = Ed.edited_contents(contents, purged=changed.select("Id"))
    assert sorted(tuple(r) for r in left.collect()) == [(1, 0, "doc"), (2, 1, "receipt")]


def test_replace_payroll_loan_entries(spark):
    loans = spark.createDataFrame(
        [("M1", 2025, 1, "16965", Decimal("10.00")), ("M1", 2025, 1, "16966", Decimal("20.00")),
         ("M2", 2025, 1, "16965", Decimal("30.00")), ("M3", 2025, 1, "16965", Decimal("40.00")),
         ("M1", 2024, 12, "16965", Decimal("99.00")), ("M2", 2025, 1, None, Decimal("1.00")),
         ("M1", 2025, 1, "16965", Decimal("1000000.00"))],  # more than an entry can hold
        "Matricula string, Year int, Month int, Rubrica string, ValorParcela decimal(15,2)")
    employees = spark.createDataFrame([(100, "M1"), (200, "M2")], "id_enrollment long, matricula string")
    allowances = spark.createDataFrame([(1, "16965"), (2, "16966"), (3, "500")], "id_allowance int, code string")
    objects = spark.createDataFrame([(7, "ENROLLMENT_EMPLOYEE"), (8, "OTHER")], "id_object int, object string")
    kinds = spark.createDataFrame([(11, "CONTRA_CHEQUE"), (12, "RESCISAO"), (13, "FERIAS")],
                                  "id_type_payment int, object string")
    entries = spark.createDataFrame([
        (1000, 100, 1, 7, 11, None, None, Decimal("5.00"), None, None),    # M1 loan entry: replaced
        (1001, 100, 3, 7, 11, 1, None, Decimal("7.00"), None, None),       # M1 other rubric: kept
        (1002, 300, 1, 7, 11, None, None, Decimal("8.00"), None, None),    # enrolment outside the batch: kept
        (1003, 200, 1, 7, 13, None, None, Decimal("9.00"), None, None)],   # M2 loan entry: replaced
        "id_allowance_object long, pk long, id_allowance int, id_object int, id_type_payment int, type int, "
        "money_1 decimal(8,2), money_2 decimal(8,2), datetime_1 timestamp, char_1 string")
    new, report = Ed.replace_payroll_loan_entries(loans, employees, allowances, objects, kinds, entries, 2025, 1)
    rows = new.collect()
    ids = [r.id_allowance_object for r in rows]
    assert len(ids) == len(set(ids))
    assert {1001, 1002} <= set(ids) and not ({1000, 1003} & set(ids))
    added = sorted((r.pk, r.id_allowance, r.id_type_payment, r.money_2, r.char_1) for r in rows
                   if r.id_allowance_object not in (1001, 1002))
    assert added == [(100, 1, 11, Decimal("10.00"), "ABM"), (100, 1, 12, Decimal("10.00"), "ABM"),
                     (100, 2, 11, Decimal("20.00"), "ABM"), (100, 2, 12, Decimal("20.00"), "ABM"),
                     (200, 1, 11, Decimal("30.00"), "ABM"), (200, 1, 12, Decimal("30.00"), "ABM")]
    assert all(r.id_allowance_object > 1003 for r in rows if r.id_allowance_object not in (1001, 1002))
    hits = {(r.pk, r.id_allowance, r.id_type_payment): r.ExistingId for r in report.collect()}
    assert hits[(100, 1, 11)] == 1000 and hits[(200, 1, 11)] is None and len(hits) == 6
    aside = Ed.oversized_instalments(loans.selectExpr("*", "1 as Id"), 2025, 1).collect()
    assert [(r.Matricula, r.ValorParcela) for r in aside] == [("M1", Decimal("1000000.00"))]


def test_rewritten_documents_keep_one_row_per_row(spark):
    # Event 1 has two different event documents stored; each is replaced by its own rewrite.
    contents = spark.createDataFrame([(1, 0, "a"), (1, 0, "b"), (1, 1, "receipt"), (2, 0, "c"), (2, 0, "c")],
                                     "ReferenceId long, ContentReferenceEnum int, Content string")
    rewritten = spark.createDataFrame([(1, "a", "a2"), (1, "b", "b2"), (2, "c", "c2"), (2, "c", "c2")], "ReferenceId long, was string, Content string")
    got = sorted(tuple(r) for r in Ed.edited_contents(contents, rewritten.withColumn("Old", Ed.text_hash("was"))).collect())
    assert got == [(1, 0, "a2"), (1, 0, "b2"), (1, 1, "receipt"), (2, 0, "c2"), (2, 0, "c2")]


def _long_documents(spark):
    """Event documents and receipts of 500 events, 2 MB of text in all."""
    return spark.range(500).selectExpr("id as ReferenceId", "explode(array(0, 1)) as ContentReferenceEnum", "repeat('text', 500) as Content")


def test_texts_of_other_events_are_not_shuffled(spark):
    contents = _long_documents(spark)
    events = spark.range(500).selectExpr("id as Id", "8 as EventTypeEnum", "if(id % 100 = 0, 0, 6) as EventStatusEnum", "2025 as RelatedYear", "1 as RelatedMonth")
    rows, size = shuffled_bytes(Ed._target_docs(spark, events, contents, None))
    assert sorted(r.EventId for r in rows) == [0, 100, 200, 300, 400] and size < 200_000
    new = spark.range(0, 500, 100).selectExpr("id as ReferenceId", "'new' as Content", "xxhash64(repeat('text', 500)) as Old")
    rows, size = shuffled_bytes(Ed.edited_contents(contents, new))
    assert len(rows) == 1000 and sum(r.Content == "new" for r in rows) == 5 and size < 200_000


def test_purge_shuffles_only_what_goes(spark):
    gone = spark.range(0, 500, 100).withColumnRenamed("id", "Id")
    rows, size = shuffled_bytes(Ed.edited_contents(_long_documents(spark), purged=gone))
    assert len(rows) == 995 and sum(r.ContentReferenceEnum for r in rows) == 495 and size < 200_000

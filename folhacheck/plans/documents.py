"""Jobs over declared XML documents: shredding per document kind, counts and
checks on pay documents, transfers and contribution totals.

Event filters (type, status, period) are applied to the event table first and
a cheap text test to the content table, so only candidate documents are
joined and parsed; each document is parsed once per job with the smallest
schema it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folhacheck.functions import documents as D
from folhacheck.functions.text import blank_to_null, period_text
from folhacheck.operators import shred
from folhacheck.operators.keys import first_per_group

EVENT_COLS = ("Id", "EntityCode", "BusinessKey", "RelatedYear", "RelatedMonth")

# Text each document kind must contain to yield anything (used before joins).
PAY_TAG = "evtRemun"
TERMINATION_TAG = "evtDeslig"
FUND_BASE_TAG = "evtBasesFGTS"


def select_events(events: DataFrame, event_type: int, statuses: list[int] | None = None,
                  max_status: int | None = None, year: int | None = None, month: int | None = None) -> DataFrame:
    e = events.filter(F.col("EventTypeEnum") == event_type)
    if statuses is not None:
        e = e.filter(F.col("EventStatusEnum").isin(statuses))
    if max_status is not None:
        e = e.filter(F.col("EventStatusEnum") <= max_status)
    if year is not None:
        e = e.filter(F.col("RelatedYear") == year)
    if month is not None:
        e = e.filter(F.col("RelatedMonth") == month)
    return e


PARTITION_COLUMNS = ("RelatedYear", "RelatedMonth", "EventTypeEnum")


def prune_by_partition(contents: DataFrame, event_types, year: int | None = None,
                       month: int | None = None) -> DataFrame:
    """Restrict a content table to event types and a period when it carries
    them as columns (the layout ``ingest_event_documents`` writes, partitioned
    by period and type), so the scan reads only those partitions; a content
    table keyed by ReferenceId alone is returned unchanged."""
    if not set(PARTITION_COLUMNS) <= set(contents.columns):
        return contents
    c = contents.filter(F.col("EventTypeEnum").isin(list(event_types)))
    if year is not None:
        c = c.filter(F.col("RelatedYear") == year)
    if month is not None:
        c = c.filter(F.col("RelatedMonth") == month)
    return c.drop(*PARTITION_COLUMNS)


def documents_of(events: DataFrame, contents: DataFrame, hint: str | None, cols=EVENT_COLS,
                 types=None, year: int | None = None, month: int | None = None) -> DataFrame:
    """Type-0 documents of ``events`` with ``EventId`` and the chosen event columns
    (see ``event_documents`` for ``hint``). ``types``,
    ``year`` and ``month`` say which event types and period the events can
    have, so a content table partitioned by them is pruned."""
    if types is not None:
        contents = prune_by_partition(contents, types, year, month)
    e = events.select(*cols)
    return D.event_documents(e, contents, hint).withColumnRenamed("Id", "EventId")


def _period(filters: dict) -> dict:
    return {"year": filters.get("year"), "month": filters.get("month")}


def shred_pay_deductions(events: DataFrame, contents: DataFrame, keep: list[str] | None = None, strict: bool = False,
                         **filters) -> DataFrame:
    """One row per deduction entry of pay documents (type 8).

    With ``strict`` every document is read, and the job stops at the first that
    does not parse, naming its event; else such documents are left out.
    """
    docs = documents_of(select_events(events, 8, **filters), contents, None if strict else "descFolha", types=[8], **_period(filters))
    return shred.pay_deductions(docs, keep, strict=strict)


def shred_termination_items(events: DataFrame, contents: DataFrame, keep: list[str] | None = None, strict: bool = False,
                            **filters) -> DataFrame:
    """One row per loan-rubric severance item of termination documents (type 25); ``strict`` as for pay deductions."""
    docs = documents_of(select_events(events, 25, **filters), contents, None if strict else "detVerbas", types=[25], **_period(filters))
    return shred.termination_items(docs, keep=keep, strict=strict)


def shred_fund_base_credits(events: DataFrame, contents: DataFrame, keep: list[str] | None = None, strict: bool = False,
                            **filters) -> DataFrame:
    """One row per declared loan credit of fund-base documents (type 47); ``strict`` as for pay deductions."""
    docs = documents_of(select_events(events, 47, **filters), contents, None if strict else "eConsignado", types=[47],
                        **_period(filters))
    return shred.fund_base_credits(docs, keep, strict=strict)


def _totals_docs(events: DataFrame, contents: DataFrame, **filters) -> DataFrame:
    # No text pre-filter: these shredders are outer, so every document that
    # parses yields at least one row, even one without the totals element.
    return documents_of(select_events(events, 43, **filters), contents, None, types=[43], **_period(filters))


def shred_contribution_bases(events: DataFrame, contents: DataFrame, **filters) -> DataFrame:
    """One row per contribution base; documents without bases keep one null row."""
    return shred.contribution_bases(_totals_docs(events, contents, **filters))


def shred_contribution_credits(events: DataFrame, contents: DataFrame, **filters) -> DataFrame:
    """One row per contribution code entry; documents without entries keep one null row."""
    return shred.contribution_credits(_totals_docs(events, contents, **filters))


def namespace_strict_pay_rows(events: DataFrame, contents: DataFrame) -> DataFrame:
    """Pay deductions only from documents whose root has no namespace."""
    docs = documents_of(select_events(events, 8), contents, "descFolha", types=[8])
    docs = docs.filter(~D.root_has_namespace("Content") & (D.root_tag("Content") == "eSocial"))
    rows = shred.pay_deductions(docs)
    return rows.select("EventId", "BusinessKey", "Rubrica", "ValorParcela", "Financeira", "Contrato")


ITEM_COUNTS = """
aggregate(coalesce(doc.evtRemun.dmDev, array()), named_struct('items', 0, 'with', 0, 'desc', 0), (acc, d) ->
  aggregate(coalesce(d.infoPerApur.ideEstabLot, array()), acc, (a2, e) ->
    aggregate(coalesce(e.remunPerApur, array()), a2, (a3, r) ->
      aggregate(coalesce(r.itensRemun, array()), a3, (a4, i) ->
        named_struct('items', a4.items + 1,
                     'with', a4.with + IF(size(coalesce(i.descFolha, array())) > 0, 1, 0),
                     'desc', a4.desc + size(coalesce(i.descFolha, array())))))))
"""


def deduction_item_counts(events: DataFrame, contents: DataFrame) -> DataFrame:
    """Per pay event: items, items with a deduction, deductions and payments (dmDev) of its document.

    Where an event has several documents, the one with the most items counts.
    """
    docs = documents_of(select_events(events, 8), contents, None, ("Id",), types=[8])
    p = D.with_parsed(docs, D.PAY_SCHEMA)
    c = p.select("EventId", F.expr(ITEM_COUNTS).alias("c"),
                 F.size(F.coalesce(F.col("doc.evtRemun.dmDev"), F.array())).alias("Payments"))
    counts = c.select("EventId", F.struct(
        F.col("c.items").cast("int").alias("Items"), F.col("c.with").cast("int").alias("ItemsWithDeduction"),
        F.col("c.desc").cast("int").alias("Deductions"), F.col("Payments").cast("int")).alias("n"))
    return counts.groupBy("EventId").agg(F.max("n").alias("n")).select("EventId", "n.*")


# The most deductions in one item of a parsed pay document.
MAX_DEDUCTIONS = """
array_max(flatten(transform(coalesce(doc.evtRemun.dmDev, array()), d ->
  flatten(transform(coalesce(d.infoPerApur.ideEstabLot, array()), e ->
    flatten(transform(coalesce(e.remunPerApur, array()), r ->
      transform(coalesce(r.itensRemun, array()), i -> size(coalesce(i.descFolha, array()))))))))))
"""


def repeated_deduction_documents(events: DataFrame, contents: DataFrame, any_child: bool = False) -> DataFrame:
    """The pay documents with an item of two or more deduction entries, with their event's columns and ``MaxDeductions``."""
    docs = documents_of(select_events(events, 8), contents, "descFolha", ("Id", "EntityCode", "RelatedYear", "RelatedMonth"), types=[8])
    p = D.with_parsed(docs, D.WELLFORMED_SCHEMA if any_child else D.PAY_SCHEMA)
    most = D.most_within_a_child("Content", "remunPerApur", "descFolha") if any_child else F.expr(MAX_DEDUCTIONS)
    return p.withColumn("MaxDeductions", most.cast("int")).drop("doc").filter(F.col("MaxDeductions") >= 2)


def find_repeated_deductions(events: DataFrame, contents: DataFrame, any_child: bool = False) -> DataFrame:
    """Pay events whose document holds an item with two or more deduction entries.

    Items are the ``itensRemun`` of a worker's pay, or with ``any_child`` all of its
    direct children, whatever their names.
    """
    return (repeated_deduction_documents(events, contents, any_child)
            .groupBy("EventId", "EntityCode", "RelatedYear", "RelatedMonth").agg(F.max("MaxDeductions").alias("MaxDeductions")))


def transfer_terminations(events: DataFrame, contents: DataFrame) -> DataFrame:
    """Accepted terminations whose document records a succession of employment."""
    ev = select_events(events, 25, statuses=[6])
    docs = documents_of(ev, contents, "sucessaoVinc", types=[25])
    found = D.with_parsed(docs, D.WELLFORMED_SCHEMA).withColumn("element", F.get(D.elements_named("Content", "sucessaoVinc"), F.lit(0)))
    successor = blank_to_null(D.parse("element", f"nrInsc string, {D.CORRUPT} string")["nrInsc"])
    return found.filter("element is not null").select("EventId", "EntityCode", "BusinessKey", "RelatedYear", "RelatedMonth",
                                                      successor.alias("SuccessorInsc")).groupBy(
                        "EventId", "EntityCode", "BusinessKey", "RelatedYear", "RelatedMonth").agg(F.max("SuccessorInsc").alias("SuccessorInsc"))


# Contribution entries and bases of a parsed totals document, and one row of neither, so that every document counts.
TOTALS_ROWS = f"""
concat(array(named_struct('base', true, 'tpCR', '', 'vrCR', '', 'vrCRSusp', '', 'vrSalFam', '', 'vrSalMat', '')),
  transform(coalesce(doc.evtCS.infoCS.infoCRContrib, array()), c ->
    named_struct('base', false, 'tpCR', c.tpCR, 'vrCR', c.vrCR, 'vrCRSusp', c.vrCRSusp, 'vrSalFam', '', 'vrSalMat', '')),
  transform({shred.BASES_ROWS}, b ->
    named_struct('base', true, 'tpCR', '', 'vrCR', '', 'vrCRSusp', '', 'vrSalFam', b.vrSalFam, 'vrSalMat', b.vrSalMat)))
"""


def contribution_totals_per_entity(events: DataFrame, contents: DataFrame, year: int,
                                   month: int | None = None) -> DataFrame:
    """Social-security totals per entity and kind of period: contributions plus
    suspended amounts, and family plus maternity pay.

    Each document is read and parsed once. Contribution entries are made
    distinct per entity first, as the totals report always did, so that equal
    entries repeated across documents of one entity count once. Blank elements
    count as absent.
    """
    ev = select_events(events, 43, statuses=[6], year=year, month=month)
    docs = documents_of(ev, contents, None, ("Id", "EntityCode"), types=[43], year=year, month=month)
    rows = D.with_parsed(docs, D.TOTALS_SCHEMA).select(
        "EntityCode", blank_to_null("doc.evtCS.ideEvento.indApuracao").alias("indApuracao"), F.explode(F.expr(TOTALS_ROWS)).alias("r"))
    amounts = ("vrCR", "vrCRSusp", "vrSalFam", "vrSalMat")
    rows = rows.select("EntityCode", "indApuracao", "r.base", blank_to_null("r.tpCR").alias("tpCR"),
                       *[F.col(f"r.{c}").try_cast("decimal(18,2)").alias(c) for c in amounts])
    distinct = rows.groupBy("EntityCode", "indApuracao", "base", "tpCR", "vrCR", "vrCRSusp").agg(
        F.sum("vrSalFam").alias("vrSalFam"), F.sum("vrSalMat").alias("vrSalMat"))
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in amounts}
    return distinct.groupBy("EntityCode", "indApuracao").agg(
        (total["vrCR"] + total["vrCRSusp"]).cast("decimal(28,2)").alias("Contributions"),
        (total["vrSalFam"] + total["vrSalMat"]).cast("decimal(28,2)").alias("FamilyMaternity"))


# Every itensRemun of a parsed pay document, in document order, with its
# worker's enrolment and the lender and contract of its first descFolha.
PAY_ITEMS = """
flatten(transform(coalesce(doc.evtRemun.dmDev, array()), d ->
  flatten(transform(coalesce(d.infoPerApur.ideEstabLot, array()), e ->
    flatten(transform(coalesce(e.remunPerApur, array()), r ->
      transform(coalesce(r.itensRemun, array()), i ->
        named_struct('matricula', r.matricula, 'codRubr', i.codRubr,
                     'instFinanc', try_element_at(i.descFolha, 1).instFinanc,
                     'nrDoc', try_element_at(i.descFolha, 1).nrDoc))))))))
"""


def pay_items(frame: DataFrame, items: Column | None = None) -> DataFrame:
    """One row per pay item of ``frame`` (EventId, RelatedYear, RelatedMonth and
    a parsed ``doc``, or the ``items`` array built by ``PAY_ITEMS``).

    Columns: EventId, Competencia ('MM/YYYY' of the event), Pos (place of the
    item in its document), DocMatricula, Rubrica, instFinanc, nrDoc.
    """
    arr = F.expr(PAY_ITEMS) if items is None else items
    x = frame.select("EventId", period_text("RelatedYear", "RelatedMonth").alias("Competencia"),
                     F.posexplode(arr).alias("Pos", "i"))
    return x.select("EventId", "Competencia", "Pos", F.col("i.matricula").alias("DocMatricula"),
                    F.col("i.codRubr").alias("Rubrica"), F.col("i.instFinanc").alias("instFinanc"),
                    F.col("i.nrDoc").alias("nrDoc"))


def match_items_to_loans(items: DataFrame, loans: DataFrame) -> DataFrame:
    """Pay items joined to the loans with the same enrolment (case ignored),
    rubric and period text; one row per (item, loan). Adds LoanId, Matricula,
    IfConcessoraCodigo, Contrato."""
    keyed = items.withColumn("_mkey", F.upper("DocMatricula"))
    credit = loans.filter(F.col("Rubrica").isNotNull()).select(
        F.col("Id").alias("LoanId"), "Matricula", F.upper("Matricula").alias("_mkey"),
        "Rubrica", "Competencia", "IfConcessoraCodigo", "Contrato")
    return keyed.join(credit, ["_mkey", "Rubrica", "Competencia"]).drop("_mkey")


def pay_items_with_loans(events: DataFrame, contents: DataFrame, loans: DataFrame) -> DataFrame:
    """Pay items (itensRemun) that match a loan by enrolment (case ignored),
    rubric and period text, one row per (event, item, loan).

    Columns: EventId, Competencia, Pos, DocMatricula, Rubrica, instFinanc,
    nrDoc (first descFolha of the item), LoanId, Matricula,
    IfConcessoraCodigo, Contrato.
    """
    docs = documents_of(select_events(events, 8), contents, PAY_TAG, ("Id", "RelatedYear", "RelatedMonth"), types=[8])
    return match_items_to_loans(pay_items(D.with_parsed(docs, D.PAY_SCHEMA)), loans)


def events_to_enrich(events: DataFrame, contents: DataFrame, loans: DataFrame, year: int, month: int) -> DataFrame:
    """Pay events of a period whose deduction items match a loan (so would be enriched).

    One row per (event, enrolment, rubric, period); when several items of a
    document match, the lender and contract shown are those of the first in
    document order.
    """
    ev = select_events(events, 8, year=year, month=month)
    matched = pay_items_with_loans(ev, contents, loans)
    keys = ["EventId", "Matricula", "Rubrica", "Competencia"]
    first = first_per_group(matched.select(*keys, "Pos", "instFinanc", "nrDoc"), keys, ("Pos",))
    return first.select(*keys, "instFinanc", "nrDoc")


def rejection_reasons(events: DataFrame, contents: DataFrame) -> DataFrame:
    """Per entity, event type, period and rejection code: events that had it, and those still rejected.

    The codes come from the ``ocorrencia`` elements, at any depth, of rejection
    returns that parse. An event counts once per code; a blank code is null.
    """
    returns = contents.filter((F.col("ContentReferenceEnum") == 2) & F.col("Content").contains("ocorrencia"))
    sound = D.with_parsed(returns.select("ReferenceId", "Content"), D.WELLFORMED_SCHEMA)
    found = D.elements_named("Content", "ocorrencia")
    one = D.with_parsed(sound.select("ReferenceId", F.explode(found).alias("Content")), f"codigo string, descricao string, {D.CORRUPT} string")
    codes = one.select(F.col("ReferenceId").alias("Id"), blank_to_null(F.trim("doc.codigo")).alias("Codigo"), F.col("doc.descricao").alias("Descricao"))
    codes = codes.groupBy("Id", "Codigo").agg(F.max("Descricao").alias("Descricao"))
    group = ["EntityCode", "EventTypeEnum", "RelatedYear", "RelatedMonth"]
    return (events.select("Id", "EventStatusEnum", *group).join(codes, "Id").groupBy(*group, "Codigo")
            .agg(F.count(F.lit(1)).alias("Events"), F.count(F.when(F.col("EventStatusEnum") == 7, 1)).alias("StillRejected"),
                 F.max("Descricao").alias("Descricao")))


def duplicate_contents(contents: DataFrame) -> DataFrame:
    """Content rows stored more than once for one event and kind, before a purge
    or a rewrite: Rows stored and Texts, the number of different texts among them.

    Texts are told apart by a 64-bit hash, so no text crosses the shuffle; the
    count is partially aggregated per task.
    """
    return (contents.groupBy("ReferenceId", "ContentReferenceEnum")
            .agg(F.count(F.lit(1)).alias("Rows"), F.countDistinct(F.xxhash64("Content")).alias("Texts"))
            .filter(F.col("Rows") >= 2))


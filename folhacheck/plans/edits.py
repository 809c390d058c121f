"""Table edits expressed as new table states.

Instead of updating rows in place, every edit computes the new state of the
table (or the changed rows) as a DataFrame; ``write_table`` then writes it as
a new table folder. Applying an edit twice gives the same state as once.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folhacheck.functions import documents as D
from folhacheck.functions.text import LOAN_RUBRICS, lender_code, period_text
from folhacheck.operators import docedit
from folhacheck.operators.keys import id_list, value_list, with_group_size, with_near
from folhacheck.plans import documents as docs_
from folhacheck.session import run_folder
from folhacheck.sources.table_state import write_state


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write a table state as Parquet and return it read back from storage.

    Reading back cuts the lineage: later steps and retries start from the
    written files rather than recomputing the edit. The frame's own schema is
    used to read back, so an empty result reads back as an empty table.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_period(df: DataFrame, path: str, year: int | None, month: int | None, period: Sequence[str]) -> DataFrame:
    """Write the rows of one period as its partition of a table and return them read back.

    ``period`` names the year and month columns. Only that partition is
    replaced, even by no rows at all. Without a year and month ``df`` holds
    every period and becomes the whole table.
    """
    if (year is None) != (month is None):
        raise ValueError("give both year and month, or neither")
    if year is None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*period).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    folder = os.path.join(path, f"{period[0]}={year}", f"{period[1]}={month}")
    back = write_table(df.drop(*period), folder)
    return back.withColumns({period[0]: F.lit(year), period[1]: F.lit(month)}).select(*df.columns)


# ---------------------------------------------------------------- documents

def ids_frame(spark, ids: str | DataFrame) -> DataFrame:
    """Ids as a one-column frame ``Id``: from comma-separated text or a frame."""
    return id_list(spark, ids) if isinstance(ids, str) else ids.select("Id").distinct()


def listed(spark, events: DataFrame, ids: str | DataFrame | None) -> DataFrame:
    """The events named by ``ids``; ``None`` means every event (no join at all)."""
    return events if ids is None else events.join(ids_frame(spark, ids), "Id", "left_semi")


def _target_docs(spark, events: DataFrame, contents: DataFrame, ids: str | DataFrame | None) -> DataFrame:
    """Listed pay events (type 8) still to process (status 0) with their document.

    Few events are pending, so the texts of most others are left out before the join.
    """
    ev = listed(spark, events, ids)
    ev = ev.filter((F.col("EventTypeEnum") == 8) & (F.col("EventStatusEnum") == 0))
    near = with_near(contents, ev.select(F.col("Id").alias("ReferenceId")), ["ReferenceId"]).filter("_near").drop("_near")
    return docs_.documents_of(ev, near, None, ("Id", "RelatedYear", "RelatedMonth"), types=[8])


def edit_lists(matched: DataFrame) -> DataFrame:
    """Per event, the credits to write: array of struct(matricula, rubric, lender, contract) by credit Id.

    ``matched`` holds pay items joined to their loans. The list of one
    document is bounded by its own items times the credits of one worker,
    so grouping by event stays small per group.
    """
    items = matched.dropDuplicates(["EventId", "LoanId", "Rubrica"]).select(
        "EventId", F.struct(F.col("LoanId"), F.upper("DocMatricula").alias("matricula"),
                            F.col("Rubrica").alias("rubric"), lender_code("IfConcessoraCodigo").alias("lender"),
                            F.col("Contrato").alias("contract")).alias("e"))
    grouped = items.groupBy("EventId").agg(F.sort_array(F.collect_list("e")).alias("edits"))
    return grouped.select("EventId", F.expr(
        "transform(edits, x -> named_struct('matricula', x.matricula, 'rubric', x.rubric, "
        "'lender', x.lender, 'contract', x.contract))").alias("edits"))


def enrich_plan(spark, events: DataFrame, contents: DataFrame, loans: DataFrame, ids: str | DataFrame | None,
                mode: str = "enrich") -> DataFrame:
    """Pay-document enrichment of the listed events: ReferenceId, Content, Old, Reason.

    Rows with a null Reason carry the new text of a target whose document
    changes (in ``enrich`` mode, targets with at least one matching item; in
    ``reference`` mode every target, as the original procedure rewrote them
    all). Rows with a Reason are targets whose document does not parse, with
    a null Content.

    ``Old`` is a hash of the text that the new one replaces. The content table is
    read once: the targets' texts are parsed as they are read and written with
    their items, and every later step starts from there.
    """
    docs = _target_docs(spark, events, contents, ids)
    staged = _parsed_targets(docs, F.expr(docs_.PAY_ITEMS))
    good = staged.filter("_ok")
    matched = docs_.match_items_to_loans(docs_.pay_items(good, F.col("_items")), loans)
    how = "inner" if mode == "enrich" else "left"
    return _rewritten(staged, good.join(edit_lists(matched), "EventId", how), mode)


def _parsed_targets(docs: DataFrame, items: Column) -> DataFrame:
    """The target documents with ``_ok`` (well formed) and ``_items`` (read from the parsed document), written once."""
    ok = D.parsed_ok(F.col("doc"))
    parsed = D.with_parsed(docs, D.PAY_SCHEMA, keep_bad=True).select(
        "EventId", "RelatedYear", "RelatedMonth", "Content", ok.alias("_ok"), F.when(ok, items).alias("_items"))
    return write_table(parsed, run_folder(docs.sparkSession, "edit-targets"))


def _rewritten(staged: DataFrame, todo: DataFrame, mode: str) -> DataFrame:
    """Rows (ReferenceId, Content, Old, Reason): the new texts of ``todo``, and the targets that do not parse."""
    name = F.col("EventId").alias("ReferenceId")
    out = todo.select(name, docedit.rewrite(F.col("Content"), F.col("edits"), mode).alias("Content"), text_hash("Content").alias("Old"))
    bad = staged.filter(~F.col("_ok")).select(name, F.lit(None).cast("string").alias("Content"), text_hash("Content").alias("Old"))
    return out.unionByName(bad).withColumn("Reason", F.when(F.col("Content").isNull(), F.lit("document does not parse")))


DEDUCTION_ITEMS = """
flatten(transform(coalesce(doc.evtRemun.dmDev, array()), d ->
  flatten(transform(coalesce(d.infoPerApur.ideEstabLot, array()), e ->
    flatten(transform(coalesce(e.remunPerApur, array()), r ->
      transform(filter(coalesce(r.itensRemun, array()), i -> size(i.descFolha) > 0), i ->
        named_struct('matricula', upper(coalesce(r.matricula, '')), 'rubric', coalesce(i.codRubr, '')))))))))
"""


def warning_plan(spark, events: DataFrame, contents: DataFrame, loans: DataFrame, ids: str | DataFrame | None) -> DataFrame:
    """Pending pay documents with a warning at each loan deduction for which no loan exists.

    Columns as in ``enrich_plan``; Reason is set, with a null Content, where a
    target's document does not parse. A deduction has a
    loan if enrolment (case ignored), rubric and the event's period agree.
    """
    staged = _parsed_targets(_target_docs(spark, events, contents, ids), F.array_distinct(F.expr(DEDUCTION_ITEMS)))
    items = staged.select("EventId", period_text("RelatedYear", "RelatedMonth").alias("Competencia"), F.explode("_items").alias("i")).select(
        "EventId", "Competencia", "i.*")
    known = loans.select(F.upper("Matricula").alias("matricula"), F.col("Rubrica").alias("rubric"), "Competencia")
    none = F.lit(None).cast("string")
    lacking = (items.join(known, ["matricula", "rubric", "Competencia"], "left_anti").groupBy("EventId")
               .agg(F.sort_array(F.collect_set(F.struct("matricula", "rubric", none.alias("lender"), none.alias("contract")))).alias("edits")))
    return _rewritten(staged, staged.filter("_ok").join(lacking, "EventId"), "warn")


def one_per_event(documents: DataFrame, key: str = "ReferenceId") -> DataFrame:
    """One row per event: of several rewritten documents, the one whose text sorts last."""
    others = [c for c in documents.columns if c not in (key, "Content", "Old", "Reason")]
    return documents.groupBy(key, *others).agg(F.max("Content").alias("Content")).select(
        *[c for c in documents.columns if c not in ("Old", "Reason")])


def text_hash(content: str) -> Column:
    """What tells several documents of one event apart."""
    return F.xxhash64(content)


def edited_contents(contents: DataFrame, rewritten: DataFrame | None = None, purged: DataFrame | None = None) -> DataFrame:
    """New content table: event documents (type 0) with their new texts, and by-products of some events removed.

    ``rewritten`` holds ReferenceId, Content and ``Old``, the ``text_hash`` of the
    document that gives way, so another document of the same event stays.
    ``purged`` (column Id) names the events whose receipts and returns go. All
    other rows are unchanged. An anti join with the list of keys drops what
    goes; rows that surely stay pass it by, so their texts are not shuffled.
    """
    is_doc = F.coalesce(F.col("ContentReferenceEnum") == 0, F.lit(False))
    keyed = contents.withColumns({"_doc": is_doc, "_old": F.when(is_doc, text_hash("Content")).otherwise(0)})
    gone = []
    if rewritten is not None:
        gone.append(rewritten.select("ReferenceId", F.lit(True).alias("_doc"), F.col("Old").alias("_old")))
    if purged is not None:
        gone.append(purged.select(F.col("Id").alias("ReferenceId"), F.lit(False).alias("_doc"), F.lit(0).cast("long").alias("_old")))
    for keys in [reduce(DataFrame.unionByName, gone)] if gone else []:
        key = ["ReferenceId", "_doc", "_old"]
        marked = with_near(keyed, keys, key)
        keyed = marked.filter("not _near").unionByName(marked.filter("_near").join(keys.distinct(), key, "left_anti"))
    kept = keyed.select(*contents.columns)
    if rewritten is None:
        return kept
    others = [c for c in contents.columns if c not in ("ReferenceId", "ContentReferenceEnum", "Content")]
    if others:  # such as the period of a partitioned table: taken from the document that gives way
        before = contents.filter(is_doc).select("ReferenceId", text_hash("Content").alias("Old"), *others).distinct()
        rewritten = rewritten.join(before, ["ReferenceId", "Old"])
    return kept.unionByName(rewritten.select("ReferenceId", F.lit(0).cast("int").alias("ContentReferenceEnum"), "Content", *others).select(*contents.columns))


def write_contents(contents: DataFrame, path: str, rewritten: DataFrame | None = None, purged: DataFrame | None = None) -> DataFrame:
    """Write the content table of ``edited_contents`` as a table state (see ``table_state``), rewriting only files with a changed row.

    Finding those files reads the ids and kinds of all rows, but no text.
    """
    def touched(rows: DataFrame) -> DataFrame:
        is_doc = F.coalesce(F.col("ContentReferenceEnum") == 0, F.lit(False))
        hits = []
        if rewritten is not None:
            hits.append(rewritten.select("ReferenceId", F.lit(True).alias("_doc")))
        if purged is not None:
            hits.append(purged.select(F.col("Id").alias("ReferenceId"), F.lit(False).alias("_doc")))
        keys, key = reduce(DataFrame.unionByName, hits), ["ReferenceId", "_doc"]
        near = with_near(rows.withColumn("_doc", is_doc), keys, key).filter("_near")
        return near.join(keys.distinct(), key, "left_semi").select("_file")

    return write_state(contents, path, touched, lambda rows: edited_contents(rows, rewritten, purged))


def keep_first_plan(events: DataFrame, contents: DataFrame) -> DataFrame:
    """Repaired documents of events with repeated deduction entries.

    Columns: EventId, Content (only the first descFolha of each item kept),
    Old (as in ``edited_contents``), EventStatusEnum 0, ToAnalyze false.
    """
    docs = docs_.repeated_deduction_documents(events, contents)
    out = docs.select("EventId", docedit.rewrite(F.col("Content"), docedit.no_edits(), "keep_first").alias("Content"), text_hash("Content").alias("Old"))
    return out.filter(F.col("Content").isNotNull()).withColumns({"EventStatusEnum": F.lit(0), "ToAnalyze": F.lit(False)})


def reset_status(events: DataFrame, ids: DataFrame | None, only_status: int | None = None) -> DataFrame:
    """New event table: listed events (``ids``, column Id; ``None``: every
    event), optionally only those with ``only_status``, back to status 0 with
    ToAnalyze false; all other rows unchanged. Without a list the change is a
    projection, so the event table is not shuffled."""
    if ids is None:
        j, change = events, F.lit(True)
    else:
        hit = ids.select(F.col("Id").alias("_rid"), F.lit(True).alias("_hit")).distinct()
        j, change = events.join(hit, events["Id"] == F.col("_rid"), "left"), F.col("_hit").isNotNull()
    if only_status is not None:
        change = change & (F.col("EventStatusEnum") == only_status)
    cols = []
    for c in events.columns:
        if c == "EventStatusEnum":
            cols.append(F.when(change, F.lit(0)).otherwise(F.col(c)).cast("int").alias(c))
        elif c == "ToAnalyze":
            cols.append(F.when(change, F.lit(False)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def reset_events_plan(spark, events: DataFrame, ids: str | DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(new events table, ids of changed events): listed (``None``: all) rejected
    events (status 7) back to pending."""
    changed = listed(spark, events, ids).filter(F.col("EventStatusEnum") == 7).select("Id", "EventTypeEnum")
    if ids is None:
        return reset_status(events, None, only_status=7), changed
    return reset_status(events, changed.select("Id")), changed


# ---------------------------------------------------------------- loans

def delete_loan_rows(loans: DataFrame, enrolment: str, year: int, month: int) -> DataFrame:
    """New loan table without the rows of one enrolment and period."""
    hit = (F.col("Matricula") == F.lit(enrolment)) & (F.col("Year") == year) & (F.col("Month") == month)
    return loans.filter(~F.coalesce(hit, F.lit(False)))


def set_rubric_for_keys(loans: DataFrame, rubric: str, enrolments: Sequence[str], months: Sequence[int],
                        year: int) -> DataFrame:
    """New loan table with Rubrica set for the listed enrolments in the given months of a year."""
    hit = F.col("Matricula").isin(list(enrolments)) & (F.col("Year") == year) & F.col("Month").isin(list(months))
    return loans.withColumn("Rubrica", F.when(F.coalesce(hit, F.lit(False)), F.lit(rubric)).otherwise(F.col("Rubrica")))


def rubric_assignment_by_multiplicity(loans: DataFrame, default: str = "16965") -> tuple[DataFrame, DataFrame]:
    """(new loan table, changed rows): clear the rubric where an enrolment has
    several loans in a month, set ``default`` where it has exactly one."""
    sized = with_group_size(loans, ["Matricula", "Year", "Month"], "_n")
    new_rub = F.when(F.col("_n") > 1, F.lit(None).cast("string")).otherwise(F.lit(default))
    staged = sized.withColumn("_old", F.col("Rubrica")).withColumn("Rubrica", new_rub).drop("_n")
    new = staged.drop("_old")
    changed = staged.filter(~F.col("_old").eqNullSafe(F.col("Rubrica"))).drop("_old")
    return new, changed


# ---------------------------------------------------------------- payroll entries

LOAN_OBJECT = "ENROLLMENT_EMPLOYEE"
LOAN_PAYMENT_TYPES = ("RESCISAO", "CONTRA_CHEQUE")


#: Payroll entries hold amounts below a million.
ENTRY_AMOUNT = "decimal(8,2)"


def instalment_batch(loans: DataFrame, year: int, month: int) -> DataFrame:
    """The distinct (Matricula, Rubrica, money_2) of a period's loans with a rubric, as far as an entry can hold their amount."""
    period = loans.filter((F.col("Year") == year) & (F.col("Month") == month) & F.col("Rubrica").isNotNull())
    return period.select("Matricula", "Rubrica", F.col("ValorParcela").try_cast(ENTRY_AMOUNT).alias("money_2")).filter("money_2 is not null").distinct()


def oversized_instalments(loans: DataFrame, year: int, month: int) -> DataFrame:
    """Loans of a period that ``instalment_batch`` leaves out, with the reason."""
    large = F.col("ValorParcela").try_cast(ENTRY_AMOUNT).isNull()
    return loans.filter((F.col("Year") == year) & (F.col("Month") == month) & F.col("Rubrica").isNotNull() & large).select(
        "Id", "Matricula", "Rubrica", "ValorParcela", F.lit("amount too large for a payroll entry").alias("Reason"))


def resolved_batch(loans: DataFrame, employees: DataFrame, allowances: DataFrame, objects: DataFrame,
                   payment_types: DataFrame, year: int, month: int) -> DataFrame:
    """Batch rows of a period resolved to payroll ids, one per payment type.

    Columns: pk, id_allowance, id_object, id_type_payment, money_2. Rows that
    do not resolve (unknown enrolment or rubric) are dropped.
    """
    batch = instalment_batch(loans, year, month)
    emp = employees.select(F.col("matricula").alias("Matricula"), F.col("id_enrollment").alias("pk"))
    alw = allowances.select(F.col("code").alias("Rubrica"), "id_allowance")
    obj = objects.filter(F.col("object") == LOAN_OBJECT).select("id_object")
    pts = payment_types.filter(F.col("object").isin(list(LOAN_PAYMENT_TYPES))).select("id_type_payment")
    r = batch.join(emp, "Matricula").join(alw, "Rubrica")
    # The object and payment-type lookups are one and two rows of fixed
    # tables, so broadcasting them is safe; each batch row gets one row per
    # payment type.
    one = F.lit(1).alias("_j")
    r = (r.select("*", one).join(F.broadcast(obj.select("*", one)), "_j")
         .join(F.broadcast(pts.select("*", one)), "_j").drop("_j"))
    return r.select("pk", "id_allowance", "id_object", "id_type_payment", "money_2")


def _loan_entry_mask(entries: DataFrame, allowances: DataFrame) -> DataFrame:
    """Entries with ``_loan``: whether their rubric is one of the loan rubrics, the only ones that are joined."""
    codes = allowances.filter(F.col("code").isin(list(LOAN_RUBRICS))).select("id_allowance", F.lit(True).alias("_loan")).distinct()
    return entries.join(codes, "id_allowance", "left").withColumn("_loan", F.coalesce("_loan", F.lit(False)))


def _with_new_ids(df: DataFrame, entries: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ids above the largest existing id.

    Rows are sorted by ``order`` (range-partitioned, so no single task holds
    the batch) and numbered with ``monotonically_increasing_id``: unique,
    increasing in sort order, and above every existing id. A rerun of a lost
    task reads the same sorted shuffle output and so gets the same ids.
    """
    base = entries.agg(F.coalesce(F.max("id_allowance_object"), F.lit(0)).alias("_b"), F.lit(1).alias("_j"))
    ordered = df.orderBy(*order).withColumn("_idx", F.monotonically_increasing_id()).withColumn("_j", F.lit(1))
    return (ordered.join(F.broadcast(base), "_j")
            .withColumn("id_allowance_object", (F.col("_b") + F.col("_idx") + 1).cast("bigint"))
            .drop("_b", "_idx", "_j"))


def replace_payroll_loan_entries(loans, employees, allowances, objects, payment_types, entries,
                                 year: int, month: int) -> tuple[DataFrame, DataFrame]:
    """(new entry table, resolved batch with existing entry id).

    Loan entries (loan rubrics) of the enrolments in the batch are replaced by
    one entry per batch row and payment type; other entries are unchanged.
    """
    batch = resolved_batch(loans, employees, allowances, objects, payment_types, year, month)
    keys = ["pk", "id_allowance", "id_object", "id_type_payment"]
    existing = entries.select(*keys, F.col("id_allowance_object").alias("ExistingId"))
    report = batch.join(existing, keys, "left")
    scope = batch.select("pk").distinct().withColumn("_scope", F.lit(True))
    marked = _loan_entry_mask(entries, allowances).join(scope, "pk", "left")
    kept = marked.filter(~(F.col("_loan") & F.col("_scope").isNotNull())).select(*entries.columns)
    new = _with_new_ids(batch, entries, keys + ["money_2"])
    added = new.select(
        "id_allowance_object", "pk", "id_allowance", "id_object", "id_type_payment",
        F.lit(None).cast("int").alias("type"), F.lit(None).cast("decimal(8,2)").alias("money_1"), "money_2",
        F.lit(None).cast("timestamp_ntz").alias("datetime_1"), F.lit("ABM").alias("char_1"))
    return kept.unionByName(added.select(*entries.columns)), report


def replace_payroll_loan_entries_reference(loans, employees, allowances, objects, payment_types, entries,
                                           year: int, month: int) -> DataFrame:
    """The original batch replace: loan entries of every enrolment are deleted
    and only batch rows that had no entry are inserted."""
    batch = resolved_batch(loans, employees, allowances, objects, payment_types, year, month)
    keys = ["pk", "id_allowance", "id_object", "id_type_payment"]
    missing = batch.join(entries.select(*keys), keys, "left_anti")
    kept = _loan_entry_mask(entries, allowances).filter(~F.col("_loan")).select(*entries.columns)
    new = _with_new_ids(missing, entries, keys + ["money_2"]).withColumn("char_1", F.lit("ABM"))
    cols = ["id_allowance_object", "pk", "id_allowance", "id_object", "id_type_payment", "money_2", "char_1"]
    return kept.select(*cols).unionByName(new.select(*cols))


SLOT = ("pk", "id_allowance", "id_object", "id_type_payment")


def update_changed_payroll_entries(loans, employees, allowances, objects, payment_types, entries,
                                   year: int, month: int) -> tuple[DataFrame, DataFrame]:
    """(new entry table with ``Change``, resolved batch with existing entry ids and amounts).

    A slot is one enrolment, rubric, object and payment type. Amounts of the
    batch that an entry of their slot already holds are met. The others, in
    ascending order, replace the amounts of the slot's remaining entries by
    ascending id, and what is left over becomes new entries. Nothing is
    deleted, and a second run changes nothing.
    """
    slot = list(SLOT)
    batch = resolved_batch(loans, employees, allowances, objects, payment_types, year, month).distinct()
    held = entries.select(*slot, "id_allowance_object", F.col("money_2").alias("held"))
    report = batch.join(held.withColumnsRenamed({"id_allowance_object": "ExistingId", "held": "ExistingAmount"}), slot, "left")
    inside = held.join(batch.select(*slot).distinct(), slot, "left_semi")
    same = held.withColumnRenamed("held", "money_2")
    met = batch.join(same, [*slot, "money_2"]).groupBy(*slot, "money_2").agg(F.min("id_allowance_object").alias("id_allowance_object"))

    def ranked(df: DataFrame, by: str) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(*slot).orderBy(by)))

    amounts = ranked(batch.join(met, [*slot, "money_2"], "left_anti"), "money_2")
    free = ranked(inside.join(met, "id_allowance_object", "left_anti"), "id_allowance_object").drop("held")
    dealt = amounts.join(free, [*slot, "rank"], "left").drop("rank")
    updates = dealt.filter(F.col("id_allowance_object").isNotNull()).select("id_allowance_object", F.col("money_2").alias("amount"))
    changed = F.col("amount").isNotNull()
    kept = (entries.join(updates, "id_allowance_object", "left")
            .withColumns({"money_2": F.coalesce("amount", "money_2"), "Change": F.when(changed, F.lit("updated"))})
            .select(*entries.columns, "Change"))
    new = dealt.filter(F.col("id_allowance_object").isNull()).drop("id_allowance_object")
    added = _with_new_ids(new, entries, [*slot, "money_2"]).withColumns({"char_1": F.lit("ABM"), "Change": F.lit("inserted")})
    return kept.unionByName(added, allowMissingColumns=True), report


def replace_payroll_entries_keep_unresolved(loans, employees, allowances, objects, payment_types, entries,
                                            year: int, month: int) -> tuple[DataFrame, DataFrame]:
    """(new entry table, unresolved batch rows) of a pay-slip replacement that drops no batch row.

    Loan entries of the enrolments in the batch give way to one entry per
    batch row and employee. A row whose enrolment or rubric is unknown is kept
    with null ids and its own ``Matricula`` and ``Rubrica``, for later repair.
    """
    batch = instalment_batch(loans, year, month).withColumn("_j", F.lit(1))
    emp = employees.select(F.col("matricula").alias("Matricula"), F.col("id_enrollment").alias("pk"))
    codes = allowances.select(F.col("code").alias("Rubrica"), "id_allowance")
    # One row each of two fixed tables; their ids are null if the name is missing.
    fixed = (objects.filter(F.col("object") == LOAN_OBJECT).agg(F.min("id_object").alias("id_object"), F.lit(1).alias("_j"))
             .join(payment_types.filter(F.col("object") == "CONTRA_CHEQUE").agg(F.min("id_type_payment").alias("id_type_payment"), F.lit(1).alias("_j")), "_j"))
    rows = batch.join(emp, "Matricula", "left").join(codes, "Rubrica", "left").join(F.broadcast(fixed), "_j", "left").drop("_j")
    named = emp.join(batch, "Matricula", "left_semi").select("pk").distinct().withColumn("_scope", F.lit(True))
    marked = _loan_entry_mask(entries, allowances).join(named, "pk", "left")
    kept = marked.filter(~(F.col("_loan") & F.col("_scope").isNotNull())).select(*entries.columns)
    added = _with_new_ids(rows, entries, ["Matricula", "Rubrica", "pk", "money_2"]).withColumn("char_1", F.lit("ABM"))
    unresolved = rows.filter(F.col("pk").isNull() | F.col("id_allowance").isNull()).select("Matricula", "Rubrica", "money_2", "pk", "id_allowance")
    new = kept.unionByName(added, allowMissingColumns=True)
    return new.select(*entries.columns, "Matricula", "Rubrica"), unresolved


# ---------------------------------------------------------------- access

def revoke_access_links(spark: SparkSession, links: DataFrame, users: DataFrame, entities: DataFrame,
                        fragment: str, codes: Sequence[str]) -> DataFrame:
    """New link table without links of users whose name contains ``fragment``
    to entities whose code is in ``codes``."""
    u = users.select(F.col("Id").alias("UserId"), "UserName")
    code_list = value_list(spark, codes, "Code").withColumn("_listed", F.lit(True))
    e = entities.select(F.col("Id").alias("EntityId"), "Code").join(code_list, "Code", "left")
    j = links.join(u, "UserId", "left").join(e, "EntityId", "left")
    hit = F.coalesce(F.col("UserName").contains(fragment), F.lit(False)) & F.coalesce(F.col("_listed"), F.lit(False))
    return j.filter(~hit).select("UserId", "EntityId")

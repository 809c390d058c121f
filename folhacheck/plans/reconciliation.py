"""Reconciliation of loan instalments against what employers declared.

Loans (worker_credit) are compared with deductions declared in pay documents,
credits declared in fund-base documents and loan items of termination
documents, by full outer join on enrolment and contract, and every row gets a
status that explains the difference.

The pipelines are written once for any set of periods: the period is part of
every join key, so reconciling all months is one job rather than a loop, and
a single month is the same plan with the period filter pushed into the scans.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folhacheck.functions import documents as D
from folhacheck.functions.text import period_index
from folhacheck.operators import reconcile as R
from folhacheck.operators import shred
from folhacheck.operators.keys import first_per_group, latest_per_key, suffix_join
from folhacheck.plans import documents as docs_
from folhacheck.plans.edits import write_period, write_table
from folhacheck.plans.events import employer_root, establishments_of_root
from folhacheck.session import workspace

SIX_STATUS_COLUMNS = ("EventId", "MainEntityCode", "EntityCode", "RelatedYear", "RelatedMonth", "NomeTrabalhador",
                      "EmployeeDocument", "BusinessKey", "Rubrica", "A_Financeira", "A_Contrato", "A_Parcela",
                      "E_Financeira", "E_Contrato", "E_Parcela", "DiferencaValor", "Status")
ALL_PERIODS_COLUMNS = ("EventId", "MainEntityCode", "EntityCode", "RelatedYear", "RelatedMonth", "BusinessKey",
                       "A_Contrato", "E_Contrato", "A_Parcela", "E_Parcela", "Status")
THREE_STATUS_COLUMNS = ("EventId", "LoanId", "BusinessKey", "A_Financeira", "E_Financeira", "A_Contrato",
                        "E_Contrato", "A_Parcela", "E_Parcela", "StatusFinanceira", "StatusContrato", "StatusValor")


def _period_events(events: DataFrame, event_type: int, year, month, statuses=None, max_status=None) -> DataFrame:
    return docs_.select_events(events, event_type, statuses=statuses, max_status=max_status, year=year, month=month)


def _for_loan_entities(ev: DataFrame, w: DataFrame, by_period: bool = True) -> DataFrame:
    """Events of the entities that hold loans in the same period (semi join)."""
    keys = ["Year", "Month", "EntityCode"] if by_period else ["EntityCode"]
    ent = w.select(*keys).distinct()
    if by_period:
        ent = ent.withColumnRenamed("Year", "RelatedYear").withColumnRenamed("Month", "RelatedMonth")
        return ev.join(ent, ["RelatedYear", "RelatedMonth", "EntityCode"], "left_semi")
    return ev.join(ent, "EntityCode", "left_semi")


EVENT_ROW_COLS = ("EventId", "EntityCode", "RelatedYear", "RelatedMonth", "Cpf", "BusinessKey", "CnpjCno",
                  "Rubrica", "ValorParcela", "Financeira", "Contrato")
_KEEP = ["EntityCode", "RelatedYear", "RelatedMonth"]


def pay_event_rows(events, contents, w, year, month, statuses=None, max_status=7) -> DataFrame:
    """Deductions of the period's pay documents for the entities holding loans in ``w``."""
    ev = _for_loan_entities(_period_events(events, 8, year, month, statuses, max_status), w)
    d = docs_.documents_of(ev, contents, "descFolha", types=[8], year=year, month=month)
    return shred.pay_deductions(d, keep=_KEEP).select(*EVENT_ROW_COLS)


def fund_base_event_rows(events, contents, w, year, month, statuses=None, max_status=7, latest=True,
                         entity_scope=True) -> DataFrame:
    """Credits of the period's fund-base documents (latest per enrolment and
    period unless ``latest`` is false), for the entities holding loans in ``w``
    unless ``entity_scope`` is false."""
    ev = _period_events(events, 47, year, month, statuses, max_status)
    if entity_scope:
        ev = _for_loan_entities(ev, w)
    if latest:
        ev = latest_per_key(ev.select("Id", "EntityCode", "BusinessKey", "RelatedYear", "RelatedMonth",
                                      "ClientReceivedDate"),
                            ["BusinessKey", "RelatedYear", "RelatedMonth"], ("ClientReceivedDate", "Id"))
    # Only texts that name a credit are joined; the parser takes element names in any case.
    named = contents.filter(F.lower("Content").contains("econsignado"))
    d = docs_.documents_of(ev, named, None, types=[47], year=year, month=month)
    rows = shred.fund_base_credits(d, keep=_KEEP)
    return rows.withColumn("Rubrica", F.lit("")).select(*EVENT_ROW_COLS)


def _six_status_output(j: DataFrame, entity_from_event: bool, rubric: str, transfer: bool) -> DataFrame:
    has_event = F.col("e_EventId").isNotNull()
    inactive = R.inactive_label(F.col("w_InactiveYear"), F.col("w_InactiveMonth"))
    t = F.coalesce(F.col("w_Transfer"), F.lit(False)) if transfer else F.lit(False)
    status = R.six_status(t, has_event, inactive, F.col("w_Financeira"), F.col("e_Financeira"),
                          F.col("w_Contrato"), F.col("e_Contrato"), F.col("w_ValorParcela"), F.col("e_ValorParcela"))
    entity = F.coalesce("w_EntityCode", "e_EntityCode") if entity_from_event else F.col("w_EntityCode")
    rub = {"prefer_event": F.coalesce("e_Rubrica", "w_Rubrica"), "loan": F.col("w_Rubrica"),
           "event": F.col("e_Rubrica")}[rubric]
    return j.select(
        F.col("e_EventId").alias("EventId"),
        F.col("w_MainEntityCode").alias("MainEntityCode"),
        entity.alias("EntityCode"),
        F.coalesce("e_RelatedYear", "w_Year").alias("RelatedYear"),
        F.coalesce("e_RelatedMonth", "w_Month").alias("RelatedMonth"),
        F.col("w_NomeTrabalhador").alias("NomeTrabalhador"),
        F.coalesce("e_Cpf", "w_Cpf").alias("EmployeeDocument"),
        F.coalesce("e_BusinessKey", "w_BusinessKey").alias("BusinessKey"),
        rub.alias("Rubrica"),
        F.col("w_Financeira").alias("A_Financeira"), F.col("w_Contrato").alias("A_Contrato"),
        F.col("w_ValorParcela").alias("A_Parcela"),
        F.col("e_Financeira").alias("E_Financeira"), F.col("e_Contrato").alias("E_Contrato"),
        F.col("e_ValorParcela").alias("E_Parcela"),
        (F.col("e_ValorParcela") - F.col("w_ValorParcela")).cast("decimal(16,2)").alias("DiferencaValor"),
        status.alias("Status"),
    )


def _with_each_termination(w: DataFrame, events: DataFrame) -> DataFrame:
    """Loan rows with the accepted terminations of their enrolment, a row for each.

    Terminations of any period count, if declared by an entity that holds
    loans in the loan's own period; ``InactiveYear`` and ``InactiveMonth`` name
    the termination's period where it lies before the loan's, else they are null.
    """
    terms = docs_.select_events(events, 25, statuses=[6]).select(
        F.col("BusinessKey").alias("_tk"), F.col("EntityCode").alias("_te"), F.col("RelatedYear").alias("_ty"),
        F.col("RelatedMonth").alias("_tm"))
    scope = w.select(F.col("Year").alias("_sy"), F.col("Month").alias("_sm"), F.col("EntityCode").alias("_se")).distinct()
    found = (w.select("LoanId", "BusinessKey", "Year", "Month").join(terms, F.col("BusinessKey") == F.col("_tk"))
             .join(scope, (F.col("Year") == F.col("_sy")) & (F.col("Month") == F.col("_sm")) & (F.col("_te") == F.col("_se")),
                   "left_semi"))
    before = period_index("_ty", "_tm") < period_index("Year", "Month")
    found = found.select("LoanId", F.when(before, F.col("_ty")).alias("InactiveYear"),
                         F.when(before, F.col("_tm")).alias("InactiveMonth"))
    return w.join(found, "LoanId", "left")


#: The collation of ordinary text: equal bytes only.
EXACT = "UTF8_BINARY"
_HINTS = {8: "descFolha", 47: "eConsignado"}


def _declaration_docs(events, contents, w, year, month, source: str, require_tags: bool,
                      keep_bad: bool, collation: str | None = None) -> DataFrame:
    """Event documents a six-status reconciliation reads, from one pass over the content table.

    Pay (type 8, status <= 7) or fund-base (type 47, status <= 7, latest per
    enrolment and period) events of the period, and accepted terminations
    (type 25) of the period, all for the entities holding loans. A literal
    test per kind keeps only text that can yield rows; the union of those tests
    is pushed into the scan, so other documents are never shuffled. With
    ``keep_bad`` every document is kept, since the damaged part of a text may
    have held the literal.
    """
    main_type = {"pay": 8, "fund_base": 47}[source]
    main = _for_loan_entities(_period_events(events, main_type, year, month, max_status=7), w)
    cols = ["Id", "EventTypeEnum", "EntityCode", "BusinessKey", "RelatedYear", "RelatedMonth"]
    if source == "fund_base":
        main = latest_per_key(R.compared_as(main.select(*cols, "ClientReceivedDate"), collation),
                              ["BusinessKey", "RelatedYear", "RelatedMonth"], ("ClientReceivedDate", "Id"))
        main = R.compared_as(main, collation and EXACT)
    terms = _for_loan_entities(_period_events(events, 25, year, month, statuses=[6]), w)
    ev = main.select(*cols).unionByName(terms.select(*cols)).withColumnRenamed("BusinessKey", "EventKey")

    content = F.col("Content")
    main_hint = content.contains(_HINTS[main_type])
    term_hint = (content.contains("descFolha") | content.contains("sucessaoVinc")) if require_tags else F.lit(True)
    # Pushed into the scan: what any wanted document contains (a termination
    # document yields nothing without its evtDeslig element).
    literals = [_HINTS[main_type]] + (["descFolha", "sucessaoVinc"] if require_tags else ["evtDeslig"])
    scan = None
    for lit in dict.fromkeys(literals):
        scan = content.contains(lit) if scan is None else scan | content.contains(lit)
    docs = contents.filter(F.col("ContentReferenceEnum") == 0)
    docs = docs if keep_bad else docs.filter(scan)
    docs = docs_.prune_by_partition(docs, [main_type, 25], year, month)
    docs = docs.select(F.col("ReferenceId").alias("Id"), "Content")
    j = ev.join(docs, "Id").withColumnRenamed("Id", "EventId")
    wanted = F.when(F.col("EventTypeEnum") == 25, term_hint).otherwise(main_hint)
    # _hinted: the document passes its literal test; the others are read only
    # to report them when they do not parse, and contribute no rows.
    return (j if keep_bad else j.filter(wanted)).withColumn("_hinted", wanted)


def declaration_inputs(loans, events, contents, year=None, month=None, main_entity=None, entity=None,
                       source: str = "pay", transfer_status: bool = True, keep_bad: bool = False):
    """The two sides of a six-status reconciliation: (loan rows, declaration rows).

    Declaration rows (``shred.declaration_rows``) hold the deductions of pay
    documents (``source='pay'``) or the credits of the latest fund-base
    documents (``'fund_base'``), loan-rubric items of the period's accepted
    terminations and, with ``transfer_status``, a ``transfer`` row per
    termination that records a succession of employment, keyed by the
    event's enrolment. With ``keep_bad`` each document that does not parse
    adds one row with a ``ParseError`` instead of being skipped silently.
    """
    if source not in ("pay", "fund_base"):
        raise ValueError(f"unknown source: {source}")
    w = R.loan_side(loans, events, year, month, main_entity, entity)
    return w, declaration_rows_of(w, events, contents, year, month, source, transfer_status, keep_bad)


def declaration_rows_of(w, events, contents, year, month, source: str = "pay", transfer_status: bool = True,
                        keep_bad: bool = False, collation: str | None = None) -> DataFrame:
    """Declaration rows for the loan rows ``w`` (see ``declaration_inputs``)."""
    docs = _declaration_docs(events, contents, w, year, month, source, transfer_status, keep_bad, collation)
    rows = shred.declaration_rows(docs, keep=_KEEP + ["EventKey", "_hinted"], keep_bad=keep_bad)
    if keep_bad:
        rows = rows.filter(F.col("_hinted") | F.col("ParseError").isNotNull())
    rows = rows.drop("_hinted")
    transfer = F.col("Kind") == "transfer"
    rows = rows.withColumn("BusinessKey", F.when(transfer, F.col("EventKey")).otherwise(F.col("BusinessKey")))
    if not transfer_status:
        rows = rows.filter(~transfer | F.col("Kind").isNull())
    return rows.drop("EventKey")


def reconcile_rows(w: DataFrame, rows: DataFrame, events: DataFrame, source: str = "pay",
                   transfer_status: bool = True, collation: str | None = None) -> DataFrame:
    """Join loan rows ``w`` with declaration rows (without parse errors) and give each row its status.

    ``collation`` decides which enrolments and contracts are equal, in joins and
    statuses alike; the result's texts are ordinary ones again.
    """
    w, rows, events = (R.compared_as(df, collation) for df in (w, rows, events))
    w = _with_each_termination(w, events)
    if transfer_status:
        tk = (rows.filter(F.col("Kind") == "transfer")
              .select(F.col("RelatedYear").alias("Year"), F.col("RelatedMonth").alias("Month"), "BusinessKey")
              .filter(F.col("BusinessKey").isNotNull()).distinct().withColumn("Transfer", F.lit(True)))
        w = w.join(tk, ["Year", "Month", "BusinessKey"], "left")
    else:
        w = w.withColumn("Transfer", F.lit(False))
    e = rows.filter(F.col("Kind") != "transfer").select(*EVENT_ROW_COLS)
    j = R.full_outer(w, e, collation=collation)
    rubric = "loan" if source != "pay" else "prefer_event" if transfer_status else "event"
    out = _six_status_output(j, entity_from_event=source == "pay", rubric=rubric, transfer=transfer_status)
    return R.compared_as(out, collation and EXACT)


def reconcile_declarations(loans, events, contents, year=None, month=None, main_entity=None, entity=None,
                           source: str = "pay", transfer_status: bool = True, collation: str | None = None) -> DataFrame:
    """Six-status reconciliation of loans against declared deductions.

    ``source='pay'`` compares with pay-document deductions (status <= 7),
    ``'fund_base'`` with credits of the latest fund-base document per
    enrolment; both add loan-rubric items of the period's terminations. With
    ``transfer_status`` a loan whose enrolment has a period termination that
    records a transfer is marked so first. ``year``/``month`` None means every
    period, each reconciled on its own. Documents that do not parse are
    skipped; ``reconcile_and_write`` also reports them. Enrolments and contracts
    must be equal as written, unless a ``collation`` is given (see ``reconcile_rows``).

    The loan rows and the declaration rows are each used by several steps, so
    both are checkpointed (to the session's checkpoint folder) once computed:
    every document is parsed and the registrations are reduced a single time.
    """
    if source not in ("pay", "fund_base"):
        raise ValueError(f"unknown source: {source}")
    workspace(loans.sparkSession)
    w = R.loan_side(loans, events, year, month, main_entity, entity).checkpoint()
    rows = declaration_rows_of(w, events, contents, year, month, source, transfer_status, collation=collation).checkpoint()
    return reconcile_rows(w, rows, events, source, transfer_status, collation)


def reconcile_and_write(loans, events, contents, out_dir: str, year=None, month=None, main_entity=None,
                        entity=None, source: str = "pay", transfer_status: bool = True, collation: str | None = None) -> DataFrame:
    """Run a six-status reconciliation as a job that leaves three tables in ``out_dir``.

    ``loan_rows``: the loans keyed like the declarations, with their entity;
    ``declared_rows``: the shredded declarations, written once so that each
    document is parsed a single time and a retry restarts from them;
    ``rejected_documents``: event id, entity, period and reason of every
    read document that does not parse; ``results``: the reconciliation,
    partitioned, like the others, by period. A run of one period replaces
    just that period in all four tables, also where it yields no rows; a run
    of every period replaces them whole. Returns the run's results read back.
    ``collation`` is that of ``reconcile_declarations``.
    """
    if source not in ("pay", "fund_base"):
        raise ValueError(f"unknown source: {source}")

    def written(df: DataFrame, name: str, period=("RelatedYear", "RelatedMonth")) -> DataFrame:
        return write_period(df, os.path.join(out_dir, name), year, month, period)

    w = written(R.loan_side(loans, events, year, month, main_entity, entity), "loan_rows", ("Year", "Month"))
    rows = written(declaration_rows_of(w, events, contents, year, month, source, transfer_status, True, collation), "declared_rows")
    bad = F.col("ParseError").isNotNull()
    written(rows.filter(bad).select("EventId", "EntityCode", "RelatedYear", "RelatedMonth",
                                    F.col("ParseError").alias("Reason")).distinct(), "rejected_documents")
    out = written(reconcile_rows(w, rows.filter(~bad).drop("ParseError"), events, source, transfer_status, collation), "results")
    return out.select(*SIX_STATUS_COLUMNS)


def explain_divergent_rows(rows: DataFrame) -> DataFrame:
    """Rows of a six-status reconciliation that diverge, with the values at fault in ``Detalhe``.

    Values missing on the loan side are named first, then values missing in
    the declaration, and only where all are present those that differ. Empty
    text is a value.
    """
    names = {"financeira": "Financeira", "contrato": "Contrato", "valor": "Parcela"}

    def named(test) -> Column:
        return F.concat_ws(", ", *[F.when(test(c), F.lit(name)) for name, c in names.items()])

    loan = named(lambda c: F.col(f"A_{c}").isNull())
    declared = named(lambda c: F.col(f"E_{c}").isNull())
    differ = named(lambda c: F.abs(F.col(f"A_{c}") - F.col(f"E_{c}")) > R.TOLERANCE if c == "Parcela" else F.col(f"A_{c}") != F.col(f"E_{c}"))
    detail = (F.when(loan != "", F.concat(F.lit("Consignado sem ("), loan, F.lit(")")))
              .when(declared != "", F.concat(F.lit("eSocial sem ("), declared, F.lit(")")))
              .otherwise(F.concat(F.lit("Divergente ("), differ, F.lit(")"))))
    return rows.filter(F.col("Status") == R.DIVERGENT).select(
        "EventId", "EntityCode", "BusinessKey", "A_Financeira", "E_Financeira", "A_Contrato", "E_Contrato", "A_Parcela",
        "E_Parcela", detail.alias("Detalhe"))


def reconcile_pay_vs_loans(loans, events, contents, year, month, main_entity=None, entity=None) -> DataFrame:
    return reconcile_declarations(loans, events, contents, year, month, main_entity, entity, "pay", True)


def reconcile_fund_bases_vs_loans(loans, events, contents, year, month, main_entity=None, entity=None) -> DataFrame:
    return reconcile_declarations(loans, events, contents, year, month, main_entity, entity, "fund_base", True)


def reconcile_pay_without_transfer(loans, events, contents, year, month, main_entity=None, entity=None) -> DataFrame:
    return reconcile_declarations(loans, events, contents, year, month, main_entity, entity, "pay", False)


def _three_status_output(j: DataFrame, inactive=None) -> DataFrame:
    fin = R.side_status(F.col("w_Financeira"), F.col("e_Financeira"))
    con = R.side_status(F.col("w_Contrato"), F.col("e_Contrato"))
    val = R.value_status(F.col("w_ValorParcela"), F.col("e_ValorParcela"))
    if inactive is not None:
        fin, con, val = (F.coalesce(inactive, s) for s in (fin, con, val))
    return j.select(
        F.col("e_EventId").alias("EventId"), F.col("w_LoanId").alias("LoanId"),
        F.coalesce("e_BusinessKey", "w_BusinessKey").alias("BusinessKey"),
        F.col("w_Financeira").alias("A_Financeira"), F.col("e_Financeira").alias("E_Financeira"),
        F.col("w_Contrato").alias("A_Contrato"), F.col("e_Contrato").alias("E_Contrato"),
        F.col("w_ValorParcela").alias("A_Parcela"), F.col("e_ValorParcela").alias("E_Parcela"),
        fin.alias("StatusFinanceira"), con.alias("StatusContrato"), val.alias("StatusValor"))


def reconcile_three_status_pay(loans, events, contents, year, month) -> DataFrame:
    """Separate lender, contract and amount statuses against pay-document deductions."""
    w = R.loan_side(loans, events, year, month)
    e = pay_event_rows(events, contents, w, year, month, statuses=[0, 6, 7], max_status=None)
    return _three_status_output(R.full_outer(w, e))


def reconcile_three_status_fund_bases(loans, events, contents, year, month, entity_code: str | None = None) -> DataFrame:
    """Three statuses against fund-base credits of enrolments that hold loans.

    With ``entity_code`` only the loans of that head office, or of that
    entity's establishments, and the credits of their enrolments are compared,
    whichever entity declared them.
    """
    main, own = (None, None) if entity_code is None else (entity_code, None) if _is_head_office(loans, entity_code) else (None, entity_code)
    w = R.loan_side(loans, events, year, month, main, own)
    ev = _period_events(events, 47, year, month, statuses=[0, 6, 7])
    # Every loan in scope counts here; only an entity's scope needs its establishment registered.
    held = w if own else R.loan_side(loans, events, year, month, main, map_entity=False)
    holders = held.select(F.col("Year").alias("RelatedYear"), F.col("Month").alias("RelatedMonth"), "BusinessKey").distinct()
    ev = ev.join(holders, ["RelatedYear", "RelatedMonth", "BusinessKey"], "left_semi")
    d = docs_.documents_of(ev, contents, None, types=[47], year=year, month=month)
    e = shred.fund_base_credits(d, keep=_KEEP).withColumn("Rubrica", F.lit("")).select(*EVENT_ROW_COLS)
    return _three_status_output(R.full_outer(w, e))


def _is_head_office(loans: DataFrame, entity_code: str) -> bool:
    """Whether some loan of any period names the entity as its head office (reads until the first one)."""
    return not loans.filter(F.col("MainEntityCode") == F.lit(entity_code)).select("MainEntityCode").isEmpty()


def reconcile_entity_scope_inactivity(loans, events, contents, entity_code: str, year: int,
                                      month: int) -> DataFrame:
    """Three-status pay reconciliation for one entity or head office; an earlier
    termination of the enrolment overrides all three statuses."""
    if _is_head_office(loans, entity_code):
        w = R.loan_side(loans, events, year, month, main_entity=entity_code)
        root = employer_root(events, entity_code)
        scoped = events.join(root, events["LegalEntityDocument"] == root["Root"], "left_semi")
    else:
        w = R.loan_side(loans, events, year, month, entity=entity_code)
        scoped = events.filter(F.col("EntityCode") == F.lit(entity_code))
    ev = _period_events(scoped, 8, year, month, statuses=[0, 6, 7])
    d = docs_.documents_of(ev, contents, "descFolha", types=[8], year=year, month=month)
    e = shred.pay_deductions(d, keep=_KEEP).select(*EVENT_ROW_COLS)
    terms = docs_.select_events(events, 25, statuses=[6])
    w = w.join(R.earliest_earlier_termination(w, terms), "LoanId", "left")
    j = R.full_outer(w, e)
    inactive = R.inactive_label(F.col("w_InactiveYear"), F.col("w_InactiveMonth"))
    return _three_status_output(j, inactive)


VALIDATION_COLUMNS = ("Year", "Month", "BusinessKey", "A_Financeira", "E_Financeira", "A_Contrato", "E_Contrato",
                      "A_Parcela", "E_Parcela")


def _with_terminations(w: DataFrame, events: DataFrame) -> DataFrame:
    """Loan rows with each accepted termination (type 25, status 6) of their
    enrolment: a row per termination, null columns when there is none.

    Attached before the full outer join, so the joined rows need no second
    shuffle by enrolment; a loan row and the declarations it matches then
    appear once per termination, and declarations without a loan carry none.
    """
    t = docs_.select_events(events, 25, statuses=[6]).select(
        F.col("BusinessKey").alias("_tk"), F.col("RelatedYear").alias("TerminationYear"),
        F.col("RelatedMonth").alias("TerminationMonth"))
    return w.join(t, w["BusinessKey"] == t["_tk"], "left").drop("_tk")


def _joined_with_terminations(w: DataFrame, e: DataFrame, events: DataFrame) -> DataFrame:
    j = R.full_outer(_with_terminations(w, events), e)
    return (j.withColumnRenamed("w_TerminationYear", "TerminationYear")
            .withColumnRenamed("w_TerminationMonth", "TerminationMonth"))


def _validation_join(loans, events, contents, year=None, month=None) -> DataFrame:
    """Loans and latest fund-base credits of every period, full outer joined on
    enrolment, contract and period, with the loans' terminations attached."""
    w = R.loan_side(loans, events, year, month, map_entity=False)
    declared = events.filter(F.col("BusinessKey").isNotNull())
    e = fund_base_event_rows(declared, contents, w, year, month, statuses=[6], max_status=None, entity_scope=False)
    return _joined_with_terminations(w, e, events)


def _validation_base(j: DataFrame) -> list:
    return [
        F.coalesce("w_Year", "e_RelatedYear").alias("Year"),
        F.coalesce("w_Month", "e_RelatedMonth").alias("Month"),
        F.coalesce("e_BusinessKey", "w_BusinessKey").alias("BusinessKey"),
        F.col("w_Financeira").alias("A_Financeira"), F.col("e_Financeira").alias("E_Financeira"),
        F.col("w_Contrato").alias("A_Contrato"), F.col("e_Contrato").alias("E_Contrato"),
        F.col("w_ValorParcela").alias("A_Parcela"), F.col("e_ValorParcela").alias("E_Parcela"),
    ]


def reconcile_validation_fund_bases(loans, events, contents) -> DataFrame:
    """All periods: one validation status (lender and contract) and an amount status."""
    j = _validation_join(loans, events, contents)
    same = (F.col("w_Financeira") == F.col("e_Financeira")) & (F.col("w_Contrato") == F.col("e_Contrato"))
    validacao = (F.when(same, F.lit("OK")).when(F.col("e_EventId").isNull(), F.lit(R.NO_DECLARATION))
                 .otherwise(F.lit("Divergente ABM")))
    valor = (F.when(F.col("w_ValorParcela").isNull(), F.lit("Consignado sem valor"))
             .when(F.col("e_ValorParcela").isNull(), F.lit("eSocial sem valor"))
             .when(F.abs(F.col("e_ValorParcela") - F.col("w_ValorParcela")) <= R.TOLERANCE, F.lit("OK"))
             .when(F.col("w_ValorParcela") > F.col("e_ValorParcela"), F.lit("Valor maior no consignado"))
             .otherwise(F.lit("Valor maior no eSocial")))
    return j.select(*_validation_base(j), "TerminationYear", "TerminationMonth", validacao.alias("Validacao"),
                    valor.alias("StatusValor"))


def _validation_with_inactivity(j: DataFrame) -> DataFrame:
    same = (F.col("w_Financeira") == F.col("e_Financeira")) & (F.col("w_Contrato") == F.col("e_Contrato"))
    before = period_index("TerminationYear", "TerminationMonth") < period_index("w_Year", "w_Month")
    return (F.when(same, F.lit("OK"))
            .when(F.col("e_EventId").isNotNull(), F.lit("Divergente ABM"))
            .when(F.col("TerminationYear").isNull(), F.lit(R.NO_DECLARATION))
            .when(before, R.inactive_label(F.col("TerminationYear"), F.col("TerminationMonth"), "-"))
            .otherwise(F.lit("?????")))


def reconcile_validation_inactivity(loans, events, contents) -> DataFrame:
    """Validation status where a missing declaration is explained by an earlier termination."""
    j = _validation_join(loans, events, contents)
    return j.select(*_validation_base(j), _validation_with_inactivity(j).alias("Validacao"))


def reconcile_head_office_fund_bases(loans, events, contents, main_entity: str, year: int, month: int) -> DataFrame:
    """Validation reconciliation of every establishment of one head office against fund-base credits."""
    est = establishments_of_root(events, employer_root(events, main_entity))
    w0 = R.loan_side(loans, events, year, month, main_entity, map_entity=False)
    raw = loans.filter((F.col("Year") == year) & (F.col("Month") == month)).select(
        F.col("Id").alias("LoanId"), "NumeroInscricaoEstabelecimento")
    w1 = w0.join(raw, "LoanId")
    matched = suffix_join(w1.drop("CnpjCno"), "NumeroInscricaoEstabelecimento",
                          est.withColumnRenamed("CnpjCno", "_est"), "_est")
    # A number that is the tail of two keys keeps one loan row: the smallest
    # (entity, key), so reruns give the same entity.
    w = first_per_group(matched, ["LoanId"], ("EntityCode", "_est")).drop("_est", "NumeroInscricaoEstabelecimento")
    ev = _period_events(events, 47, year, month, max_status=7)
    ev = ev.join(est.select("EntityCode").distinct(), "EntityCode", "left_semi")
    ev = latest_per_key(ev.select("Id", "EntityCode", "BusinessKey", "RelatedYear", "RelatedMonth",
                                  "ClientReceivedDate"),
                        ["BusinessKey", "RelatedYear", "RelatedMonth"], ("ClientReceivedDate", "Id"))
    holders = w.select("BusinessKey").distinct()
    ev = ev.join(holders, "BusinessKey", "left_semi")
    d = docs_.documents_of(ev, contents, None, types=[47], year=year, month=month)
    e = shred.fund_base_credits(d, keep=_KEEP).withColumn("Rubrica", F.lit("")).select(*EVENT_ROW_COLS)
    e = e.join(holders, "BusinessKey", "left_semi")
    j = _joined_with_terminations(w, e, events)
    base = _validation_base(j)
    return j.select(base[0], base[1], F.coalesce("e_EntityCode", "w_EntityCode").alias("EntityCode"), *base[2:],
                    _validation_with_inactivity(j).alias("Validacao"))


def reconcile_all_periods(loans, events, contents, out_dir: str, periods_per_job: int = 12) -> DataFrame:
    """Pay reconciliation of every period present in the loans, in one table
    partitioned by period.

    Periods are processed in groups; each group is one write job that
    overwrites only its own period partitions, and is then recorded in a
    ``_done`` table. A rerun after a stop skips recorded periods, and a
    group interrupted mid-write is simply written again. Terminations of any
    period count as earlier-period terminations for every group.
    """
    from pyspark.errors import AnalysisException

    spark = loans.sparkSession
    results = os.path.join(out_dir, "results")
    done_path = os.path.join(out_dir, "_done")
    # One row per month present: a small, bounded list.
    periods = [(r["Year"], r["Month"]) for r in
               loans.select("Year", "Month").distinct().orderBy("Year", "Month").collect()]
    try:
        done = {(r["Year"], r["Month"]) for r in spark.read.parquet(done_path).collect()}
    except AnalysisException:
        done = set()
    todo = [p for p in periods if p not in done]
    for i in range(0, len(todo), periods_per_job):
        group = todo[i:i + periods_per_job]
        sel = spark.createDataFrame(group, "Year int, Month int")
        part = loans.join(F.broadcast(sel), ["Year", "Month"], "left_semi")
        docs = contents
        if set(docs_.PARTITION_COLUMNS) <= set(contents.columns):  # then only the group's partitions are read
            docs = contents.filter(period_index("RelatedYear", "RelatedMonth").isin([y * 12 + m for y, m in group]))
        rows = reconcile_declarations(part, events, docs, None, None, None, None, "pay", True)
        rows = rows.select(*ALL_PERIODS_COLUMNS)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("RelatedYear", "RelatedMonth").parquet(results))
        sel.write.mode("append").parquet(done_path)
    out = spark.read.parquet(results)
    return out.select(*ALL_PERIODS_COLUMNS)


def reconciliation_status_counts(loans, events, contents) -> DataFrame:
    """Pay reconciliation rows of every period counted per entity, period and
    status, split into matched, loan-only and declaration-only rows.

    All periods are reconciled in one plan (period is a join key), then
    counted with a partial aggregation.
    """
    r = reconcile_declarations(loans, events, contents, None, None, None, None, "pay", True)
    loan_only = F.col("EventId").isNull()
    event_only = F.col("A_Contrato").isNull() & F.col("A_Parcela").isNull()
    return (r.groupBy("RelatedYear", "RelatedMonth", "EntityCode", "Status")
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.count(F.when(~loan_only & ~event_only, 1)).alias("Matched"),
                 F.count(F.when(loan_only, 1)).alias("LoanOnly"),
                 F.count(F.when(event_only & ~loan_only, 1)).alias("EventOnly")))


def loans_without_declaration(loans, events, contents, year: int, month: int) -> DataFrame:
    """Loans of a period with no deduction declared for their enrolment and
    contract in any pay or fund-base document of the period (status <= 7)."""
    pay = docs_.shred_pay_deductions(events, contents, year=year, month=month, max_status=7)
    fgts = docs_.shred_fund_base_credits(events, contents, year=year, month=month, max_status=7)
    declared = (pay.select("BusinessKey", "Contrato").unionByName(fgts.select("BusinessKey", "Contrato"))
                .filter(F.col("Contrato").isNotNull() & F.col("BusinessKey").isNotNull()).distinct()
                .withColumnRenamed("BusinessKey", "Matricula"))
    period = loans.filter((F.col("Year") == year) & (F.col("Month") == month))
    return (period.join(declared, ["Matricula", "Contrato"], "left_anti")
            .select("Id", "MainEntityCode", "Matricula", "Contrato", "ValorParcela"))


def declarations_without_loan(loans, events, contents, year: int, month: int) -> DataFrame:
    """Declared loan deductions of a period (pay documents, status <= 7) that
    match no loan of the period by enrolment and contract."""
    pay = docs_.shred_pay_deductions(events, contents, year=year, month=month, max_status=7)
    held = (loans.filter((F.col("Year") == year) & (F.col("Month") == month))
            .select(F.col("Matricula").alias("BusinessKey"), "Contrato").distinct())
    return (pay.join(held, ["BusinessKey", "Contrato"], "left_anti")
            .select("EventId", "BusinessKey", "Rubrica", "Contrato", "Financeira", "ValorParcela"))

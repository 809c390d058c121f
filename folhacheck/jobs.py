"""Runnable jobs: each takes a SparkSession and the folder holding the tables
(``<name>.parquet`` per table) and returns the job's result DataFrame.

Parameters that a report is run for (a period, a head office, an enrolment)
default to the values below and can be passed as keyword arguments. Jobs that
edit a table, the written reconciliations and ingestion write their tables
under a new folder of the session's shared work folder
(``spark.checkpoint.dir``) unless given one, and return what they wrote,
read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhacheck.plans import closing as Cl
from folhacheck.plans import documents as Dc
from folhacheck.plans import edits as Ed
from folhacheck.plans import events as Ev
from folhacheck.plans import listings as Li
from folhacheck.plans import loans as Lo
from folhacheck.plans import monthly as Mo
from folhacheck.plans import reconciliation as Rc
from folhacheck.session import run_folder
from folhacheck.sources import event_documents as Se
from folhacheck.sources.tables import Tables

YEAR, MONTH = 2025, 1
HEAD_OFFICE = "10007"
ENROLMENT = "WUV00000001R0001"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ------------------------------------------------------------------ loans

def first_loan_per_contract(spark, root):
    return Lo.first_loan_per_contract(_t(spark, root).worker_credit).select(
        "Id", "MainEntityCode", "Cpf", "Year", "Month", "Contrato", "ValorParcela")


def repeated_loan_imports(spark, root):
    return Lo.repeated_loan_imports(_t(spark, root).worker_credit)


def loan_group_sequence(spark, root):
    return Lo.loan_group_sequence(_t(spark, root).worker_credit.select("Id", "Matricula", "Year", "Month"))


def approx_workers_per_entity_month(spark, root):
    return Lo.approx_workers_per_entity_month(_t(spark, root).worker_credit)


def approx_instalment_quantiles(spark, root):
    return Lo.approx_instalment_quantiles(_t(spark, root).worker_credit)


def loan_portfolio_summary(spark, root):
    return Lo.loan_portfolio_summary(_t(spark, root).worker_credit)


def loan_portfolio_summary_ptbr(spark, root):
    return Lo.loan_portfolio_summary_ptbr(_t(spark, root).worker_credit)


def loan_summary_monthly(spark, root):
    return Lo.loan_summary_monthly(_t(spark, root).worker_credit)


def is_head_office(spark, root):
    t = _t(spark, root)
    return Lo.is_head_office(t.worker_credit, t.entity)


def loan_termination_status(spark, root, rule: str = "chronological"):
    t = _t(spark, root)
    return Lo.loan_termination_status(t.worker_credit, t.declared_event, rule)


def period_rule_disagreements(spark, root):
    t = _t(spark, root)
    return Lo.period_rule_disagreements(t.worker_credit, t.declared_event)


def loans_missing_payroll_entry(spark, root, year=YEAR, month=MONTH):
    t = _t(spark, root)
    return Lo.loans_missing_payroll_entry(t.worker_credit, t.employee, t.allowance_object, t.allowance, year, month)


# ------------------------------------------------------------------ events

def event_status_counts(spark, root):
    return Ev.event_status_counts(_t(spark, root).declared_event)


def late_events(spark, root, days: int = 30):
    return Ev.late_events(_t(spark, root).declared_event, days)


def latest_establishment_entity(spark, root):
    return Ev.latest_establishment_entity(_t(spark, root).declared_event)


def padded_key_collisions(spark, root):
    return Ev.padded_key_collisions(_t(spark, root).declared_event)


def latest_fund_base_per_key(spark, root):
    return Ev.latest_fund_base_per_key(_t(spark, root).declared_event)


def entities_under_head_office(spark, root, employer_root: str | None = None):
    """Entities under the employer root of ``HEAD_OFFICE`` unless a root is given."""
    ev = _t(spark, root).declared_event
    return Ev.entities_under_head_office(ev, employer_root if employer_root else Ev.employer_root(ev, HEAD_OFFICE))


def entity_document_listing(spark, root, year=YEAR, month=MONTH, types=(0, 1, 8, 47)):
    return Ev.entity_document_listing(_t(spark, root).declared_event, year, month, types)


def establishments_of_head_office(spark, root, entity=HEAD_OFFICE):
    return Ev.establishments_of_head_office(_t(spark, root).declared_event, entity)


def loans_of_head_office(spark, root, entity=HEAD_OFFICE, year=YEAR, month=MONTH):
    t = _t(spark, root)
    return Ev.loans_of_head_office(t.worker_credit, t.declared_event, entity, year, month)


def loans_of_entity_list(spark, root, entities=None):
    """Defaults to every entity of the entity table."""
    t = _t(spark, root)
    if entities is None:
        entities = t.entity.select(F.col("Code").alias("EntityCode"))
    return Ev.loans_of_entity_list(spark, t.worker_credit, t.declared_event, entities)


def events_from_id_texts(spark, root, texts: DataFrame) -> DataFrame:
    """Events named in a frame of comma-separated id texts (column ``ids``)."""
    ev = _t(spark, root).declared_event
    pieces = texts.select(F.explode(F.split("ids", ",")).alias("_p")).select(F.trim("_p").alias("_p"))
    ids = (pieces.filter(F.col("_p").rlike(r"^[+-]?[0-9]+$")).select(F.col("_p").try_cast("bigint").alias("Id"))
           .filter(F.col("Id").isNotNull()).distinct())
    return ev.join(ids, "Id", "left_semi").select(
        "Id", "EventTypeEnum", "EventStatusEnum", "EntityCode", "BusinessKey", "RelatedYear", "RelatedMonth")


def events_from_id_list(spark, root, ids_text: str):
    return events_from_id_texts(spark, root, spark.range(1).select(F.lit(ids_text).alias("ids")))


# ------------------------------------------------------------------ documents

def shred_pay_deductions(spark, root, strict: bool = False):
    t = _t(spark, root)
    return Dc.shred_pay_deductions(t.declared_event, t.xml_content, strict=strict)


def shred_termination_items(spark, root, strict: bool = False):
    t = _t(spark, root)
    return Dc.shred_termination_items(t.declared_event, t.xml_content, strict=strict)


def shred_fund_base_credits(spark, root, strict: bool = False):
    t = _t(spark, root)
    return Dc.shred_fund_base_credits(t.declared_event, t.xml_content, strict=strict)


def shred_contribution_bases(spark, root):
    t = _t(spark, root)
    return Dc.shred_contribution_bases(t.declared_event, t.xml_content)


def shred_contribution_credits(spark, root):
    t = _t(spark, root)
    return Dc.shred_contribution_credits(t.declared_event, t.xml_content)


def namespace_strict_pay_rows(spark, root):
    t = _t(spark, root)
    return Dc.namespace_strict_pay_rows(t.declared_event, t.xml_content)


def deduction_item_counts(spark, root):
    t = _t(spark, root)
    return Dc.deduction_item_counts(t.declared_event, t.xml_content)


def find_repeated_deductions(spark, root, any_child: bool = False):
    t = _t(spark, root)
    return Dc.find_repeated_deductions(t.declared_event, t.xml_content, any_child)


def transfer_terminations(spark, root):
    t = _t(spark, root)
    return Dc.transfer_terminations(t.declared_event, t.xml_content)


def contribution_totals_per_entity(spark, root, year=YEAR, month=None):
    t = _t(spark, root)
    return Dc.contribution_totals_per_entity(t.declared_event, t.xml_content, year, month)


def rejection_reasons(spark, root):
    t = _t(spark, root)
    return Dc.rejection_reasons(t.declared_event, t.xml_content)


def duplicate_contents(spark, root):
    return Dc.duplicate_contents(_t(spark, root).xml_content)


def events_to_enrich(spark, root, year=YEAR, month=MONTH):
    t = _t(spark, root)
    return Dc.events_to_enrich(t.declared_event, t.xml_content, t.worker_credit, year, month)


# ------------------------------------------------------------------ reconciliation

def reconcile_pay_vs_loans(spark, root, year=YEAR, month=MONTH, main_entity="", entity="",
                           out_dir: str | None = None, collation: str | None = None):
    """Pay reconciliation of one period, written under ``out_dir`` (default: a new
    run folder) with the declared rows and the documents that do not parse."""
    t = _t(spark, root)
    out = out_dir or run_folder(spark, "reconcile_pay_vs_loans")
    return Rc.reconcile_and_write(t.worker_credit, t.declared_event, t.xml_content, out, year, month, main_entity,
                                  entity, "pay", True, collation)


def explain_divergent_rows(spark, root, year=YEAR, month=MONTH, main_entity="", entity=""):
    """Which of lender, contract and amount is missing or differs in each divergent row of the pay reconciliation."""
    return Rc.explain_divergent_rows(reconcile_pay_vs_loans(spark, root, year, month, main_entity, entity))


def reconcile_fund_bases_vs_loans(spark, root, year=YEAR, month=MONTH, main_entity="", entity="",
                                  out_dir: str | None = None, collation: str | None = None):
    """Fund-base reconciliation of one period, written like ``reconcile_pay_vs_loans``."""
    t = _t(spark, root)
    out = out_dir or run_folder(spark, "reconcile_fund_bases_vs_loans")
    return Rc.reconcile_and_write(t.worker_credit, t.declared_event, t.xml_content, out, year, month, main_entity,
                                  entity, "fund_base", True, collation)


def reconcile_pay_without_transfer(spark, root, year=YEAR, month=MONTH, main_entity="", entity=""):
    t = _t(spark, root)
    return Rc.reconcile_pay_without_transfer(t.worker_credit, t.declared_event, t.xml_content, year, month,
                                             main_entity, entity)


def reconcile_three_status_pay(spark, root, year=YEAR, month=MONTH):
    t = _t(spark, root)
    return Rc.reconcile_three_status_pay(t.worker_credit, t.declared_event, t.xml_content, year, month)


def reconcile_three_status_fund_bases(spark, root, year=YEAR, month=MONTH):
    t = _t(spark, root)
    return Rc.reconcile_three_status_fund_bases(t.worker_credit, t.declared_event, t.xml_content, year, month)


def reconcile_fund_bases_three_status_by_entity(spark, root, entity=HEAD_OFFICE, year=YEAR, month=MONTH):
    t = _t(spark, root)
    return Rc.reconcile_three_status_fund_bases(t.worker_credit, t.declared_event, t.xml_content, year, month, entity)


def reconcile_entity_scope_inactivity(spark, root, entity=HEAD_OFFICE, year=YEAR, month=MONTH):
    t = _t(spark, root)
    return Rc.reconcile_entity_scope_inactivity(t.worker_credit, t.declared_event, t.xml_content, entity,
                                                year, month)


def reconcile_validation_fund_bases(spark, root):
    t = _t(spark, root)
    return Rc.reconcile_validation_fund_bases(t.worker_credit, t.declared_event, t.xml_content)


def reconcile_validation_inactivity(spark, root):
    t = _t(spark, root)
    return Rc.reconcile_validation_inactivity(t.worker_credit, t.declared_event, t.xml_content)


def reconcile_head_office_fund_bases(spark, root, main_entity=HEAD_OFFICE, year=YEAR, month=MONTH):
    t = _t(spark, root)
    return Rc.reconcile_head_office_fund_bases(t.worker_credit, t.declared_event, t.xml_content, main_entity,
                                               year, month)


def reconciliation_status_counts(spark, root):
    t = _t(spark, root)
    return Rc.reconciliation_status_counts(t.worker_credit, t.declared_event, t.xml_content)


def loans_without_declaration(spark, root, year=YEAR, month=MONTH):
    t = _t(spark, root)
    return Rc.loans_without_declaration(t.worker_credit, t.declared_event, t.xml_content, year, month)


def declarations_without_loan(spark, root, year=YEAR, month=MONTH):
    t = _t(spark, root)
    return Rc.declarations_without_loan(t.worker_credit, t.declared_event, t.xml_content, year, month)


def reconcile_all_periods(spark, root, out_dir: str | None = None, periods_per_job: int = 12):
    """Pay reconciliation of every period in the loans, written partitioned by period.

    Periods are written in groups, each group one atomic write job; a rerun
    with the same ``out_dir`` skips periods already written.
    """
    t = _t(spark, root)
    out = out_dir or run_folder(spark, "reconcile_all_periods")
    return Rc.reconcile_all_periods(t.worker_credit, t.declared_event, t.xml_content, out, periods_per_job)


# ------------------------------------------------------------------ monthly work

def trace_loan_month(spark, root, year=YEAR, month=MONTH):
    t = _t(spark, root)
    return Mo.trace_loan_month(t.worker_credit, t.declared_event, t.xml_content, t.allowance_object, t.allowance, t.employee, year, month)


def lender_settlement(spark, root):
    t = _t(spark, root)
    return Mo.lender_settlement(t.worker_credit, t.declared_event, t.xml_content)


def process_loan_month(spark, root, year=YEAR, month=MONTH, out_dir: str | None = None):
    """Payroll entries, pending pay documents and reconciliation of one month, written under ``out_dir``."""
    t = _t(spark, root)
    return Mo.process_loan_month(t.worker_credit, t.declared_event, t.xml_content, t.employee, t.allowance, t.payroll_object,
                                 t.payment_type, t.allowance_object, out_dir or run_folder(spark, "process_loan_month"), year, month)


# ------------------------------------------------------------------ listings

def payroll_entry_listing(spark, root, since="2024-01-01 00:00:00"):
    t = _t(spark, root)
    return Li.payroll_entry_listing(t.allowance_object, t.allowance, t.employee, t.payment_type, since)


def payroll_entries_of_enrolment(spark, root, matricula=ENROLMENT):
    t = _t(spark, root)
    return Li.payroll_entries_of_enrolment(t.allowance_object, t.allowance, t.employee, t.payment_type,
                                           t.payroll_object, matricula)


def user_access_listing(spark, root, fragment="|"):
    t = _t(spark, root)
    return Li.user_access_listing(t.user_entity, t.app_user, t.entity, fragment)


# ------------------------------------------------------------------ edits

def enrich_pay_documents(spark, root, ids: DataFrame | None = None, mode: str = "enrich", out_dir: str | None = None):
    """Enrich the listed pay events (default: every event, of which the pending
    pay events are the targets); writes the new content table (only its files
    with a changed row, see ``table_state``) and a report of targets whose
    document does not parse."""
    t = _t(spark, root)
    out = out_dir or run_folder(spark, f"enrich_pay_documents_{mode}")
    result = Ed.write_table(Ed.enrich_plan(spark, t.declared_event, t.xml_content, t.worker_credit, ids, mode),
                            os.path.join(out, "result"))
    written = result.filter(F.col("Reason").isNull())
    Ed.write_contents(t.xml_content, os.path.join(out, "xml_content"), written)
    return Ed.one_per_event(written)


def enrich_reference_mode(spark, root, ids: DataFrame | None = None, out_dir: str | None = None):
    return enrich_pay_documents(spark, root, ids, mode="reference", out_dir=out_dir)


def warn_deductions_without_credit(spark, root, ids: DataFrame | None = None, out_dir: str | None = None):
    """Write a warning into pending pay documents at each deduction without a loan; targets are chosen as in ``enrich_pay_documents``."""
    t = _t(spark, root)
    out = out_dir or run_folder(spark, "warn_deductions_without_credit")
    result = Ed.write_table(Ed.warning_plan(spark, t.declared_event, t.xml_content, t.worker_credit, ids), os.path.join(out, "result"))
    written = result.filter(F.col("Reason").isNull())
    Ed.write_contents(t.xml_content, os.path.join(out, "xml_content"), written)
    return Ed.one_per_event(written)


def keep_first_deduction(spark, root, out_dir: str | None = None):
    """Repair documents with repeated deduction entries and reset their events."""
    t = _t(spark, root)
    out = out_dir or run_folder(spark, "keep_first_deduction")
    repaired = Ed.write_table(Ed.keep_first_plan(t.declared_event, t.xml_content), os.path.join(out, "repaired"))
    ids = repaired.select(F.col("EventId").alias("Id"))
    Ed.write_contents(t.xml_content, os.path.join(out, "xml_content"), repaired.withColumnRenamed("EventId", "ReferenceId"), purged=ids)
    Ed.write_table(Ed.reset_status(t.declared_event, ids), os.path.join(out, "declared_event"))
    return Ed.one_per_event(repaired, "EventId")


def reset_events(spark, root, ids: DataFrame | None = None, out_dir: str | None = None):
    """Reset rejected events (default: all listed = every event) for reprocessing."""
    t = _t(spark, root)
    out = out_dir or run_folder(spark, "reset_events")
    new_events, changed = Ed.reset_events_plan(spark, t.declared_event, ids)
    new_events = Ed.write_table(new_events, os.path.join(out, "declared_event"))
    changed = Ed.write_table(changed, os.path.join(out, "changed"))
    pay_ids = changed.filter(F.col("EventTypeEnum") == 8).select("Id")
    result = Ed.write_table(Ed.enrich_plan(spark, new_events, t.xml_content, t.worker_credit, pay_ids, "enrich"),
                            os.path.join(out, "enrich_result"))
    Ed.write_contents(t.xml_content, os.path.join(out, "xml_content"), result.filter(F.col("Reason").isNull()), purged=changed)
    return new_events


def purge_byproduct_contents(spark, root, ids: DataFrame | None = None, out_dir: str | None = None):
    """Remove receipts and returns of the given events (default: every rejected event)."""
    t = _t(spark, root)
    if ids is None:
        ids = t.declared_event.filter(F.col("EventStatusEnum") == 7).select("Id")
    out = out_dir or run_folder(spark, "purge_byproduct_contents")
    return Ed.write_contents(t.xml_content, os.path.join(out, "xml_content"), purged=ids)


def delete_loan_rows(spark, root, enrolment=ENROLMENT, year=2024, month=1, out_dir: str | None = None):
    t = _t(spark, root)
    out = out_dir or run_folder(spark, "delete_loan_rows")
    new = Ed.write_table(Ed.delete_loan_rows(t.worker_credit, enrolment, year, month), os.path.join(out, "worker_credit"))
    return new.select("Id", "Matricula", "Year", "Month")


def set_rubric_for_keys(spark, root, rubric="16966", enrolments=(ENROLMENT,), months=(1, 2, 3), year=2024, out_dir: str | None = None):
    t = _t(spark, root)
    out = out_dir or run_folder(spark, "set_rubric_for_keys")
    new = Ed.write_table(Ed.set_rubric_for_keys(t.worker_credit, rubric, enrolments, months, year),
                         os.path.join(out, "worker_credit"))
    return new.select("Id", "Matricula", "Year", "Month", "Rubrica")


def rubric_assignment_by_multiplicity(spark, root, default="16965", out_dir: str | None = None):
    t = _t(spark, root)
    out = out_dir or run_folder(spark, "rubric_assignment_by_multiplicity")
    new, changed = Ed.rubric_assignment_by_multiplicity(t.worker_credit, default)
    new = Ed.write_table(new, os.path.join(out, "worker_credit"))
    Ed.write_table(changed, os.path.join(out, "changed"))
    return new.select("Id", "Matricula", "Year", "Month", "Contrato", "Rubrica")


def replace_payroll_loan_entries(spark, root, year=YEAR, month=MONTH, out_dir: str | None = None):
    return _payroll_edit(Ed.replace_payroll_loan_entries, "resolved_batch", spark, root, year, month, out_dir)


def replace_payroll_loan_entries_reference(spark, root, year=YEAR, month=MONTH, out_dir: str | None = None):
    t = _t(spark, root)
    out = out_dir or run_folder(spark, "replace_payroll_loan_entries_reference")
    new = Ed.replace_payroll_loan_entries_reference(t.worker_credit, t.employee, t.allowance, t.payroll_object,
                                                    t.payment_type, t.allowance_object, year, month)
    return Ed.write_table(new, os.path.join(out, "allowance_object"))


def _payroll_edit(plan, report: str, spark, root, year, month, out_dir):
    """Write the new entry table, a report of the batch, and the instalments that no entry can hold."""
    t = _t(spark, root)
    out = out_dir or run_folder(spark, plan.__name__)
    new, rows = plan(t.worker_credit, t.employee, t.allowance, t.payroll_object, t.payment_type, t.allowance_object, year, month)
    Ed.write_table(rows, os.path.join(out, report))
    Ed.write_table(Ed.oversized_instalments(t.worker_credit, year, month), os.path.join(out, "set_aside"))
    return Ed.write_table(new, os.path.join(out, "allowance_object"))


def update_changed_payroll_entries(spark, root, year=YEAR, month=MONTH, out_dir: str | None = None):
    return _payroll_edit(Ed.update_changed_payroll_entries, "resolved_batch", spark, root, year, month, out_dir)


def replace_payroll_entries_keep_unresolved(spark, root, year=YEAR, month=MONTH, out_dir: str | None = None):
    return _payroll_edit(Ed.replace_payroll_entries_keep_unresolved, "unresolved_batch", spark, root, year, month, out_dir)


def revoke_access_links(spark, root, fragment="|", codes=None, out_dir: str | None = None):
    """Defaults: users whose name holds '|', entities of the first half of the entity codes."""
    t = _t(spark, root)
    out = out_dir or run_folder(spark, "revoke_access_links")
    codes = list(codes) if codes is not None else ["10007", "12335", "16711", "21289", "25934"]
    new = Ed.revoke_access_links(spark, t.user_entity, t.app_user, t.entity, fragment, codes)
    return Ed.write_table(new, os.path.join(out, "user_entity"))


# ------------------------------------------------------------------ month end

def resubmit_rejected_month(spark, root, year=YEAR, month=MONTH, strict: bool = False, out_dir: str | None = None):
    """Make a month's rejected pay events ready to be sent again."""
    t = _t(spark, root)
    out = out_dir or run_folder(spark, "resubmit_rejected_month")
    return Mo.resubmit_rejected_month(t.worker_credit, t.declared_event, t.xml_content, out, year, month, strict)


def month_closing_check(spark, root, year=YEAR, month=MONTH, out_dir: str | None = None):
    """Whether each entity's payroll month can be closed; writes the list of missing enrolments."""
    t = _t(spark, root)
    out = out_dir or run_folder(spark, "month_closing_check")
    missing = Ed.write_table(Cl.missing_workers(t.declared_event, year, month), os.path.join(out, "missing_workers"))
    return Cl.month_closing_check(t.declared_event, missing, year, month)


def loan_month_changes(spark, root, year=YEAR, month=MONTH):
    return Cl.loan_month_changes(_t(spark, root).worker_credit, year, month)


def instalment_forecast(spark, root, year=YEAR, month=MONTH, out_dir: str | None = None):
    """Instalments still due after a month; writes the running loans, and those set aside because their end is unknown."""
    t = _t(spark, root)
    out = out_dir or run_folder(spark, "instalment_forecast")
    running = Ed.write_table(Cl.running_loans(t.worker_credit, t.declared_event, year, month), os.path.join(out, "running_loans"))
    Ed.write_table(running.filter(F.col("last").isNull()), os.path.join(out, "set_aside"))
    return Cl.instalment_forecast(running, year, month)


def respelled_declarations(spark, root, year=YEAR, month=MONTH):
    t = _t(spark, root)
    return Cl.respelled_declarations(t.worker_credit, t.declared_event, t.xml_content, year, month)


# ------------------------------------------------------------------ sources

def ingest_event_documents(spark, root):
    t = _t(spark, root)
    return Se.ingest_event_documents(t.declared_event, t.xml_content, run_folder(spark, "ingest_event_documents"))


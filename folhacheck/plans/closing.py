"""Questions around the end of a payroll month: can it be closed, what changed in the loan file, what falls due next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folhacheck.functions.text import lender_code, pad_left_keep, period_index
from folhacheck.operators.keys import latest_per_key
from folhacheck.plans.loans import first_loan_per_contract
from folhacheck.plans.reconciliation import declarations_without_loan


def _month(text: str) -> Column:
    """The number year*12+month of 'MM/YYYY' text; null for anything else."""
    c = F.col(text)
    return F.when(c.rlike("^(0[1-9]|1[0-2])/[0-9]{4}$"), F.substring(c, 4, 4).cast("int") * 12 + F.substring(c, 1, 2).cast("int"))


def last_month() -> Column:
    """The month of a loan's last instalment as year*12+month: the one it states, else the first month and the number of instalments; null if unknown."""
    return F.coalesce(_month("CompetenciaFimDesconto"), _month("CompetenciaInicioDesconto") + F.col("TotalParcelas") - 1)


def loan_month_changes(loans: DataFrame, year: int, month: int) -> DataFrame:
    """Each contract of a month's loan file or the one before, and what became of it.

    A contract is a worker's tax id and the contract number without outer
    blanks; of repeated imports the first counts. Both months are reduced to
    one row a contract in one grouping.
    """
    now, period = year * 12 + month, period_index("Year", "Month")
    rows = loans.filter(period.isin(now, now - 1) & (F.trim("Contrato") != "")).withColumns(
        {"period": period, "last": last_month(), "Cpf": pad_left_keep("Cpf", 11), "Contrato": F.trim("Contrato")})
    held = F.struct("Id", "MainEntityCode", "Matricula", "ValorParcela", "last")
    both = rows.groupBy("Cpf", "Contrato").agg(*[F.min(F.when(F.col("period") == p, held)).alias(n) for p, n in ((now - 1, "old"), (now, "new"))])
    moved = ~(F.col("old.MainEntityCode").eqNullSafe(F.col("new.MainEntityCode")) & F.col("old.Matricula").eqNullSafe(F.col("new.Matricula")))
    change = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull() & (F.col("old.last") <= now - 1), "ended").when(F.col("new").isNull(), "missing")
              .when(moved, "moved").when(~F.col("old.ValorParcela").eqNullSafe(F.col("new.ValorParcela")), "changed").otherwise("same"))
    return both.select("Cpf", "Contrato", change.alias("Change"), F.col("old.Id").alias("PreviousId"), F.col("new.Id").alias("Id"),
                       F.col("old.ValorParcela").alias("PreviousParcela"), F.col("new.ValorParcela").alias("Parcela"))


def running_loans(loans: DataFrame, events: DataFrame, year: int, month: int) -> DataFrame:
    """A month's loans, first imports only, of workers who have not left by then; with ``last``, see ``last_month``."""
    start = first_loan_per_contract(loans.filter((F.col("Year") == year) & (F.col("Month") == month)))
    gone = events.filter((F.col("EventTypeEnum") == 25) & (F.col("EventStatusEnum") == 6)
                         & (period_index("RelatedYear", "RelatedMonth") <= year * 12 + month)).select(F.col("BusinessKey").alias("Matricula"))
    return start.join(gone, "Matricula", "left_anti").withColumn("last", last_month())


def instalment_forecast(running: DataFrame, year: int, month: int) -> DataFrame:
    """Instalments due after a month, per head office, lender and month, from ``running_loans``; loans with an unknown end are left out.

    Loans and workers are first counted by the month in which they end, so it
    is these few counts that are spread over the coming months, not the loans.
    """
    start = year * 12 + month
    loans = running.filter(F.col("last") > start).withColumn("Lender", lender_code("IfConcessoraCodigo"))
    group = ["MainEntityCode", "Lender"]
    ends = loans.groupBy(*group, "last").agg(F.count("*").alias("Loans"), F.sum("ValorParcela").alias("Amount"))
    workers = loans.groupBy(*group, "Cpf").agg(F.max("last").alias("last")).groupBy(*group, "last").agg(F.count("*").alias("Workers"))
    due = ends.unionByName(workers, allowMissingColumns=True).withColumn("p", F.explode(F.sequence(F.lit(start), F.col("last") - 1)))
    return due.groupBy(*group, F.floor(F.col("p") / 12).cast("int").alias("Year"), (F.col("p") % 12 + 1).cast("int").alias("Month")).agg(
        F.sum("Loans").alias("Loans"), F.sum("Workers").alias("Workers"), F.sum("Amount").cast("decimal(25,2)").alias("Amount"))


def _counted_pay(events: DataFrame, period: int) -> DataFrame:
    """The latest pay event of each enrolment in a period."""
    pay = events.filter((F.col("EventTypeEnum") == 8) & F.col("BusinessKey").isNotNull() & (period_index("RelatedYear", "RelatedMonth") == period))
    return latest_per_key(pay.select("Id", "EntityCode", "BusinessKey", "EventStatusEnum", "ClientReceivedDate"), ["BusinessKey"])


def missing_workers(events: DataFrame, year: int, month: int) -> DataFrame:
    """Enrolments (EntityCode, BusinessKey) paid in the month before, but neither in the month nor known to have left."""
    now, period = year * 12 + month, period_index("RelatedYear", "RelatedMonth")
    paid = (F.col("EventTypeEnum") == 8) & (period == now)
    left = (F.col("EventTypeEnum") == 25) & (F.col("EventStatusEnum") == 6) & (period <= now)
    return _counted_pay(events, now - 1).select("EntityCode", "BusinessKey").join(events.filter(paid | left).select("BusinessKey"), "BusinessKey", "left_anti").select(
        "EntityCode", "BusinessKey")


def month_closing_check(events: DataFrame, missing: DataFrame, year: int, month: int) -> DataFrame:
    """Whether each entity's month can be closed: no pay event rejected or open, nobody ``missing_workers``, contribution totals accepted."""
    now = year * 12 + month
    status = F.col("EventStatusEnum")
    counts = _counted_pay(events, now).groupBy("EntityCode").agg(
        F.count_if(status == 6).alias("Accepted"), F.count_if(status == 7).alias("Rejected"), F.count_if(~status.isin(6, 7)).alias("Open"))
    before = _counted_pay(events, now - 1).select("EntityCode").distinct()
    totals = events.filter((F.col("EventTypeEnum") == 43) & (status == 6) & (period_index("RelatedYear", "RelatedMonth") == now))
    parts = [counts, before, missing.groupBy("EntityCode").agg(F.count("*").alias("Missing")), totals.select("EntityCode", F.lit(True).alias("Totals")).distinct()]
    known = counts.select("EntityCode").union(before).distinct()
    for part in parts:
        known = known.join(part, "EntityCode", "left")
    numbers = {c: F.coalesce(c, F.lit(0)) for c in ("Accepted", "Rejected", "Open", "Missing")}
    out = known.withColumns({**numbers, "Totals": F.coalesce("Totals", F.lit(False))})
    ready = F.col("Totals") & (F.col("Rejected") + F.col("Open") + F.col("Missing") == 0)
    return out.select("EntityCode", *numbers, "Totals", ready.alias("Ready"))


def respelled_declarations(loans: DataFrame, events: DataFrame, contents: DataFrame, year: int, month: int) -> DataFrame:
    """Declared deductions without a loan that would have one if case and outer blanks of enrolment and contract were ignored."""
    def key(c: str) -> Column:
        return F.upper(F.trim(c))

    declared = declarations_without_loan(loans, events, contents, year, month).select(
        "EventId", F.col("BusinessKey").alias("DeclaredMatricula"), F.col("Contrato").alias("DeclaredContrato")).distinct()
    declared = declared.withColumns({"_m": key("DeclaredMatricula"), "_c": key("DeclaredContrato")}).filter("_m <> '' and _c <> ''")
    held = loans.filter((F.col("Year") == year) & (F.col("Month") == month)).select("Id", "Matricula", "Contrato", key("Matricula").alias("_m"), key("Contrato").alias("_c"))
    other = [F.col(f"Declared{c}") != F.col(c) for c in ("Matricula", "Contrato")]
    differs = F.when(other[0] & other[1], "both").when(other[0], "matricula").when(other[1], "contrato")
    return declared.join(held, ["_m", "_c"]).select("EventId", "Id", "DeclaredMatricula", "DeclaredContrato", "Matricula", "Contrato", differs.alias("Differs"))

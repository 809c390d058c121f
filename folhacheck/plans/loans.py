"""Loan-side jobs: deduplication, group sizes, portfolio summaries, approximate
statistics and checks against terminations and payroll entries.

All functions take DataFrames and return DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folhacheck.functions.text import format_ptbr, inactive_since, month_first_number, period_index
from folhacheck.operators.keys import first_per_group, with_group_size_and_sequence

CONTRACT_KEY = ("MainEntityCode", "Cpf", "Year", "Month", "Contrato")


def first_loan_per_contract(loans: DataFrame) -> DataFrame:
    """Drop repeated imports: per worker, contract and month keep the smallest Id."""
    return first_per_group(loans, CONTRACT_KEY, ("Id",))


def repeated_loan_imports(loans: DataFrame) -> DataFrame:
    """Contracts imported more than once for the same month, with their amounts."""
    return (loans.filter(F.col("Contrato").isNotNull())
            .groupBy("Contrato", "Year", "Month")
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.countDistinct("ValorParcela").alias("Amounts"),
                 F.min("Id").alias("FirstId"),
                 F.max("Id").alias("LastId"))
            .filter(F.col("Rows") >= 2))


def loan_group_sequence(loans: DataFrame) -> DataFrame:
    """Each loan with the size of its (enrolment, month) group and its place in it by Id."""
    return with_group_size_and_sequence(loans, ["Matricula", "Year", "Month"], "Id", "GroupSize", "Seq")


def approx_workers_per_entity_month(loans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct workers (Cpf) per head office and month.

    HyperLogLog++ sketches are merged map-side, so the shuffle carries one
    small sketch per group and task whatever the number of workers.
    """
    return (loans.groupBy("MainEntityCode", "Year", "Month")
            .agg(F.approx_count_distinct("Cpf", rsd).alias("Workers")))


def approx_instalment_quantiles(loans: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of instalments per lender and month.

    Computed over first-imported rows; the quantile sketch's rank error is
    1/accuracy of the group size.
    """
    base = first_loan_per_contract(loans).filter(F.col("ValorParcela").isNotNull())
    q = F.percentile_approx("ValorParcela", [0.5, 0.9], accuracy)
    out = (base.groupBy("IfConcessoraCodigo", "Year", "Month")
           .agg(F.count(F.lit(1)).alias("Rows"), q.alias("_q")))
    return out.select("IfConcessoraCodigo", "Year", "Month", "Rows",
                      F.col("_q")[0].cast("decimal(15,2)").alias("P50"),
                      F.col("_q")[1].cast("decimal(15,2)").alias("P90"))


def _round2(num, den, precision: int = 18):
    """num/den rounded half up to 2 places; 0 when den is 0 or null.

    Computed in whole hundredths, (200 * num + den) div (2 * den), because a
    decimal quotient is itself rounded and would then be rounded twice.
    """
    above = F.abs(num.cast("decimal(24,2)") * 200).cast("decimal(30,0)") + den.cast("decimal(20,0)")
    below = (den.cast("decimal(20,0)") * 2).cast("decimal(22,0)")
    q = F.signum(num) * ((above - above % below) / below).cast("decimal(20,0)").cast("decimal(22,2)") / 100
    return F.when(F.coalesce(den, F.lit(0)) == 0, F.lit(0)).otherwise(q).cast(f"decimal({precision},2)")


def loan_portfolio_summary(loans: DataFrame) -> DataFrame:
    """Portfolio per head office and month: workers by number of loans, totals,
    extremes and averages, after dropping repeated imports.

    Two aggregation levels (worker, then head office and month); both are
    partially aggregated before their shuffle, so a head office holding a
    large share of workers costs no more than its rows.
    """
    dedup = first_loan_per_contract(loans)
    per_worker = (dedup.groupBy("MainEntityCode", "Competencia", "Cpf")
                  .agg(F.countDistinct("Contrato").alias("Loans"),
                       F.sum("ValorLiberado").alias("SumReleased"),
                       F.min("ValorLiberado").alias("MinReleased"),
                       F.max("ValorLiberado").alias("MaxReleased"),
                       F.sum("ValorParcela").alias("SumInstalment"),
                       F.min("ValorParcela").alias("MinInstalment"),
                       F.max("ValorParcela").alias("MaxInstalment"),
                       F.sum("TotalParcelas").alias("SumTerm")))
    g = (per_worker.groupBy("MainEntityCode", "Competencia")
         .agg(F.count(F.when(F.col("Loans") == 1, 1)).alias("Workers1"),
              F.count(F.when(F.col("Loans") == 2, 1)).alias("Workers2"),
              F.count(F.when(F.col("Loans") >= 3, 1)).alias("Workers3Plus"),
              # One row per worker here, so counting rows counts distinct workers.
              F.count("Cpf").alias("Workers"),
              F.sum("Loans").alias("TotalLoans"),
              F.sum("SumReleased").alias("TotalReleased"),
              F.min("MinReleased").alias("MinReleased"),
              F.max("MaxReleased").alias("MaxReleased"),
              F.sum("SumInstalment").alias("TotalInstalments"),
              F.min("MinInstalment").alias("MinInstalment"),
              F.max("MaxInstalment").alias("MaxInstalment"),
              F.sum("SumTerm").alias("SumTerm")))
    return g.select(
        "MainEntityCode", "Competencia",
        F.col("Workers1").cast("bigint").alias("Workers1"),
        F.col("Workers2").cast("bigint").alias("Workers2"),
        F.col("Workers3Plus").cast("bigint").alias("Workers3Plus"),
        F.col("Workers").cast("bigint").alias("Workers"),
        F.coalesce(F.col("TotalLoans"), F.lit(0)).cast("bigint").alias("TotalLoans"),
        F.col("TotalReleased").cast("decimal(25,2)").alias("TotalReleased"),
        F.col("MinReleased").cast("decimal(15,2)").alias("MinReleased"),
        F.col("MaxReleased").cast("decimal(15,2)").alias("MaxReleased"),
        F.col("TotalInstalments").cast("decimal(25,2)").alias("TotalInstalments"),
        F.col("MinInstalment").cast("decimal(15,2)").alias("MinInstalment"),
        F.col("MaxInstalment").cast("decimal(15,2)").alias("MaxInstalment"),
        _round2(F.col("SumTerm"), F.col("TotalLoans")).alias("AvgTerm"),
        _round2(F.col("TotalInstalments"), F.col("Workers")).alias("AvgInstalmentPerWorker"),
    )


SUMMARY_COUNTS = ("Workers1", "Workers2", "Workers3Plus", "Workers", "TotalLoans")
SUMMARY_MONEY = ("TotalReleased", "MinReleased", "MaxReleased", "TotalInstalments", "MinInstalment",
                 "MaxInstalment", "AvgTerm", "AvgInstalmentPerWorker")


def loan_portfolio_summary_ptbr(loans: DataFrame) -> DataFrame:
    """The portfolio summary with every figure as Brazilian-formatted text."""
    s = loan_portfolio_summary(loans)
    cols = [F.col("MainEntityCode"), F.col("Competencia")]
    cols += [format_ptbr(c, 0).alias(c) for c in SUMMARY_COUNTS]
    cols += [format_ptbr(c, 2).alias(c) for c in SUMMARY_MONEY]
    return s.select(*cols).orderBy("MainEntityCode", "Competencia")


def loan_summary_monthly(loans: DataFrame) -> DataFrame:
    """The portfolio summary rolled up to one row per month over all head offices."""
    s = loan_portfolio_summary(loans)
    s = s.withColumn("Year", F.substring("Competencia", 4, 4).cast("int")) \
         .withColumn("Month", F.substring("Competencia", 1, 2).cast("int"))
    return (s.groupBy("Year", "Month")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in SUMMARY_COUNTS],
                 F.sum("TotalReleased").cast("decimal(25,2)").alias("TotalReleased"),
                 F.sum("TotalInstalments").cast("decimal(25,2)").alias("TotalInstalments"),
                 F.min("MinInstalment").alias("MinInstalment"),
                 F.max("MaxInstalment").alias("MaxInstalment")))


def is_head_office(loans: DataFrame, entities: DataFrame) -> DataFrame:
    """Per entity: a head office when some loan names it as MainEntityCode.

    The loan side is reduced to its distinct head-office codes (a small set)
    before the existence join.
    """
    heads = loans.select(F.col("MainEntityCode").alias("Code")).distinct().withColumn("_h", F.lit(True))
    out = entities.select("Code").join(heads, "Code", "left")
    flag = F.coalesce(F.col("_h"), F.lit(False))
    return out.select("Code", flag.alias("IsHeadOffice"),
                      F.when(flag, F.lit("document")).otherwise(F.lit("entity")).alias("Scope"))


def terminations(events: DataFrame) -> DataFrame:
    """Accepted termination events (type 25, status 6) with their period."""
    return (events.filter((F.col("EventTypeEnum") == 25) & (F.col("EventStatusEnum") == 6))
            .select(F.col("Id").alias("TerminationEventId"), F.col("BusinessKey").alias("TermKey"),
                    F.col("RelatedYear").alias("TermYear"), F.col("RelatedMonth").alias("TermMonth")))


def termination_before(rule: str, term_year, term_month, year, month):
    """Whether a termination period counts as before the loan's period, given the four columns' names.

    Rules: ``chronological``; ``month_first_number`` (month digits followed by the
    year, as a number); ``month_first_text`` (the same digits as text);
    ``year_and_month`` (each compared by itself); ``none`` (always).
    """
    if rule == "chronological":
        return period_index(term_year, term_month) < period_index(year, month)
    if rule == "month_first_number":
        return month_first_number(term_year, term_month) < month_first_number(year, month)
    if rule == "month_first_text":
        return F.concat(*[F.col(c).cast("string") for c in (term_month, term_year)]) < F.concat(*[F.col(c).cast("string") for c in (month, year)])
    if rule == "year_and_month":
        return (F.col(year) >= F.col(term_year)) & (F.col(month) > F.col(term_month))
    if rule == "none":
        return F.lit(True)
    raise ValueError(f"unknown period rule: {rule}")


def loan_termination_status(loans: DataFrame, events: DataFrame, rule: str = "chronological") -> DataFrame:
    """Each loan with its enrolment's termination(s) and an inactivity label.

    A loan with two accepted terminations appears twice (left join).
    """
    t = terminations(events)
    j = loans.join(t, loans["Matricula"] == t["TermKey"], "left")
    holds = F.col("TerminationEventId").isNotNull() & termination_before(
        rule, "TermYear", "TermMonth", "Year", "Month")
    label = F.when(holds, inactive_since("TermYear", "TermMonth")).otherwise(F.lit(None).cast("string"))
    return j.select("Id", "Matricula", "Year", "Month", "TerminationEventId", label.alias("Label"))


def period_rule_disagreements(loans: DataFrame, events: DataFrame) -> DataFrame:
    """Loans and accepted terminations of their enrolment on which four period rules disagree.

    Each rule says whether the termination period counts as before the loan's:
    in time order; by the number of month digits followed by the year; by the
    same digits compared as text; or by year and month apart. Terminations
    without a year or month are left out.
    """
    t = terminations(events).filter(F.col("TermYear").isNotNull() & F.col("TermMonth").isNotNull())
    j = loans.join(t, loans["Matricula"] == t["TermKey"])
    names = {"Chronological": "chronological", "MonthFirstNumber": "month_first_number", "MonthFirstText": "month_first_text",
             "YearAndMonth": "year_and_month"}
    rules = {name: termination_before(rule, "TermYear", "TermMonth", "Year", "Month") for name, rule in names.items()}
    out = j.select("Id", "TerminationEventId", "Matricula", "Year", "Month", F.col("TermYear").alias("TerminationYear"),
                   F.col("TermMonth").alias("TerminationMonth"), *[rule.alias(name) for name, rule in rules.items()])
    return out.filter(F.greatest(*rules) != F.least(*rules))


def loans_missing_payroll_entry(loans: DataFrame, employees: DataFrame, entries: DataFrame,
                                allowances: DataFrame, year: int, month: int) -> DataFrame:
    """Loans of a period whose enrolment has no payroll entry for the loan's rubric.

    Reason 'no enrolment' when no employee has the loan's enrolment, else
    'no entry'. Matching is on exact text.
    """
    period = loans.filter((F.col("Year") == year) & (F.col("Month") == month) & F.col("Rubrica").isNotNull())
    emp = employees.select(F.col("matricula").alias("Matricula"), F.col("id_enrollment").alias("pk"))
    # Only entries whose rubric some loan of the period carries can cover a
    # loan; that rubric set is small, so entries are cut down before joining.
    rubrics = period.select("Rubrica").distinct()
    codes = allowances.select("id_allowance", F.col("code").alias("Rubrica")).join(rubrics, "Rubrica", "left_semi")
    coded = entries.select("pk", "id_allowance").join(codes, "id_allowance")
    covered = emp.join(coded, "pk").select("Matricula", "Rubrica").distinct()
    known = emp.select("Matricula").distinct()
    missing = period.join(covered, ["Matricula", "Rubrica"], "left_anti")
    flagged = missing.join(known.withColumn("_known", F.lit(True)), "Matricula", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("no enrolment")).otherwise(F.lit("no entry"))
    return flagged.select("Id", "Matricula", "Rubrica", "ValorParcela", reason.alias("Reason"))

"""Reconciliation building blocks: the loan side keyed like the declarations,
a skew-safe full outer join, and the status rules.

Status rules are plain ``CASE`` expressions (``F.when`` chains) evaluated in
generated code after the join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folhacheck.functions.text import inactive_since, lender_code, pad_left_keep, period_index
from folhacheck.plans.events import latest_establishment_entity

TRANSFER = "Inativo – Transferência"
NO_DECLARATION = "Sem informação do APS"
OK = "OK"
LOAN_LARGER = "OK com diferença de valor"
LOAN_SMALLER = "Erro no valor parcela"
DIVERGENT = "Dados Divergente"
TOLERANCE = Decimal("0.01")


def loan_side(loans: DataFrame, events: DataFrame, year: int | None = None, month: int | None = None,
              main_entity: str | None = None, entity: str | None = None, map_entity: bool = True) -> DataFrame:
    """Loan instalments keyed like the declarations.

    Establishment padded to 14, Cpf to 11, lender as 3-digit text. With
    ``map_entity`` each loan takes the entity of its establishment's latest
    accepted registration and loans without one are dropped. Blank or None
    filters mean "all".
    """
    w = loans
    if year is not None:
        w = w.filter(F.col("Year") == year)
    if month is not None:
        w = w.filter(F.col("Month") == month)
    if main_entity:
        w = w.filter(F.col("MainEntityCode") == F.lit(main_entity))
    w = w.select(
        F.col("Id").alias("LoanId"), "MainEntityCode",
        pad_left_keep("NumeroInscricaoEstabelecimento", 14).alias("CnpjCno"),
        "Year", "Month", "Competencia", F.col("Matricula").alias("BusinessKey"),
        pad_left_keep("Cpf", 11).alias("Cpf"), "NomeTrabalhador", "Rubrica",
        lender_code("IfConcessoraCodigo").alias("Financeira"), "Contrato", "ValorParcela")
    if map_entity:
        est = latest_establishment_entity(events).select("CnpjCno", "EntityCode")
        w = w.join(est, "CnpjCno")
        if entity:
            w = w.filter(F.col("EntityCode") == F.lit(entity))
    return w


def join_keys(df: DataFrame, key: str, contract: str, tag: str, uid: Column, collation: str | None = None) -> DataFrame:
    """Add ``_k1``/``_k2`` join keys that never match when key or contract is null.

    A null key would otherwise send every such row of a full outer join to
    one partition; a unique marker per row spreads them and still matches nothing.
    """
    missing = F.col(key).isNull() | F.col(contract).isNull()
    marker = F.concat(F.lit(f"\u0000{tag}"), uid.cast("string"))
    marker = F.collate(marker, collation) if collation else marker
    return (df.withColumn("_k1", F.when(missing, marker).otherwise(F.col(key)))
              .withColumn("_k2", F.when(missing, marker).otherwise(F.col(contract))))


def compared_as(df: DataFrame, collation: str | None) -> DataFrame:
    """Compare enrolments and contracts by a collation, such as ``UTF8_LCASE_RTRIM``, which ignores case and blanks at the end."""
    keys = [c for c in ("BusinessKey", "Contrato", "A_Contrato", "E_Contrato") if c in df.columns]
    return df.withColumns({c: F.collate(c, collation) for c in keys}) if collation else df


def full_outer(w: DataFrame, e: DataFrame, by_period: bool = True, collation: str | None = None) -> DataFrame:
    """Full outer join of loan rows (prefixed ``w_``) and event rows (``e_``) on
    enrolment and contract (and period when ``by_period``); ``collation`` is the one these have by ``compared_as``."""
    w = join_keys(w, "BusinessKey", "Contrato", "w", F.col("LoanId"), collation)
    e = join_keys(e, "BusinessKey", "Contrato", "e",
                  F.concat_ws("-", F.col("EventId").cast("string"), F.xxhash64(*e.columns).cast("string")), collation)
    wp = w.select([F.col(c).alias(f"w_{c}") for c in w.columns])
    ep = e.select([F.col(c).alias(f"e_{c}") for c in e.columns])
    cond = (F.col("w__k1") == F.col("e__k1")) & (F.col("w__k2") == F.col("e__k2"))
    if by_period:
        cond = cond & (F.col("w_Year") == F.col("e_RelatedYear")) & (F.col("w_Month") == F.col("e_RelatedMonth"))
    return wp.join(ep, cond, "full")


def earliest_earlier_termination(w: DataFrame, terms: DataFrame) -> DataFrame:
    """Per loan (LoanId), the earliest accepted termination of its enrolment in
    a period chronologically before the loan's: columns LoanId, InactiveYear,
    InactiveMonth. ``terms`` has BusinessKey, RelatedYear, RelatedMonth."""
    t = terms.select(F.col("BusinessKey").alias("_tk"), F.col("RelatedYear").alias("_ty"),
                     F.col("RelatedMonth").alias("_tm"))
    j = w.select("LoanId", "BusinessKey", "Year", "Month").join(t, F.col("BusinessKey") == F.col("_tk"))
    j = j.filter(period_index("_ty", "_tm") < period_index("Year", "Month"))
    first = j.groupBy("LoanId").agg(F.min(F.struct(period_index("_ty", "_tm").alias("p"), F.col("_ty").alias("y"),
                                                   F.col("_tm").alias("m"))).alias("t"))
    return first.select("LoanId", F.col("t.y").alias("InactiveYear"), F.col("t.m").alias("InactiveMonth"))


def six_status(transfer: Column, has_event: Column, inactive: Column, a_fin: Column, e_fin: Column,
               a_con: Column, e_con: Column, a_val: Column, e_val: Column) -> Column:
    """Single reconciliation status, first rule that holds wins."""
    same = (a_fin == e_fin) & (a_con == e_con)
    return (F.when(transfer, F.lit(TRANSFER))
            .when(~has_event, F.coalesce(inactive, F.lit(NO_DECLARATION)))
            .when(same & (F.abs(a_val - e_val) <= TOLERANCE), F.lit(OK))
            .when(same & (a_val > e_val), F.lit(LOAN_LARGER))
            .when(same & (a_val < e_val), F.lit(LOAN_SMALLER))
            .otherwise(F.lit(DIVERGENT)))


def side_status(a: Column, e: Column) -> Column:
    """Lender or contract comparison: OK, SEM ABM (no loan value), SEM APS (no declared value), DIVERGENTE."""
    return (F.when(a == e, F.lit("OK"))
            .when(a.isNull(), F.lit("SEM ABM"))
            .when(e.isNull(), F.lit("SEM APS"))
            .otherwise(F.lit("DIVERGENTE")))


def value_status(a: Column, e: Column) -> Column:
    """Amount comparison within 0.01, else which side is larger."""
    return (F.when(F.abs(e - a) <= TOLERANCE, F.lit("OK"))
            .when(a.isNull(), F.lit("SEM ABM"))
            .when(e.isNull(), F.lit("SEM APS"))
            .when(a > e, F.lit("ABM MAIOR"))
            .otherwise(F.lit("APS MAIOR")))


def inactive_label(year: Column, month: Column, sep: str = "/") -> Column:
    return F.when(year.isNotNull(), inactive_since(year, month, sep))

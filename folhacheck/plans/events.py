"""Event-side jobs: status counts, late arrivals, current registration of each
establishment, head-office scoping and id-list selection.

Latest-version picks use ``latest_per_key`` (partial max over a struct), so
an entity holding a tenth of all events is reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folhacheck.functions.text import pad_left_keep
from folhacheck.operators.keys import id_list, latest_per_key, suffix_join, value_list

US_PER_DAY = 86_400_000_000


def event_status_counts(events: DataFrame) -> DataFrame:
    """Events per entity, period, type and status, with those flagged to analyse."""
    return (events.groupBy("EntityCode", "RelatedYear", "RelatedMonth", "EventTypeEnum", "EventStatusEnum")
            .agg(F.count(F.lit(1)).alias("Events"),
                 F.count(F.when(F.col("ToAnalyze"), 1)).alias("ToAnalyze"),
                 F.max("ClientReceivedDate").alias("LatestReceived"))
            .select("EntityCode", "RelatedYear", "RelatedMonth", "EventTypeEnum", "EventStatusEnum",
                    F.col("Events").cast("bigint"), F.col("ToAnalyze").cast("bigint"), "LatestReceived"))


def late_events(events: DataFrame, days: int = 30) -> DataFrame:
    """Events received more than ``days`` days after the first instant of the
    month following their period, per entity, type and period."""
    e = events.filter(F.col("RelatedYear").isNotNull() & F.col("RelatedMonth").isNotNull()
                      & F.col("ClientReceivedDate").isNotNull())
    closes = F.add_months(F.make_date("RelatedYear", "RelatedMonth", F.lit(1)), 1).cast("timestamp")
    delay = F.unix_micros(F.col("ClientReceivedDate").cast("timestamp")) - F.unix_micros(closes)
    e = e.withColumn("_delay", delay).withColumn("_late", F.col("_delay") > F.lit(days) * F.lit(US_PER_DAY))
    out = (e.groupBy("EntityCode", "EventTypeEnum", "RelatedYear", "RelatedMonth")
           .agg(F.count(F.when(F.col("_late"), 1)).cast("bigint").alias("Late"),
                F.count(F.lit(1)).cast("bigint").alias("Total"),
                F.max(F.when(F.col("_late"), F.floor(F.col("_delay") / F.lit(US_PER_DAY)))).cast("int")
                .alias("MaxDelayDays")))
    return out.filter(F.col("Late") > 0)


def registrations(events: DataFrame, accepted_only: bool = True) -> DataFrame:
    """Establishment registration events (type 1) with the padded 14-digit key."""
    e = events.filter((F.col("EventTypeEnum") == 1) & F.col("BusinessKey").isNotNull())
    if accepted_only:
        e = e.filter(F.col("EventStatusEnum") == 6)
    return e.withColumn("CnpjCno", pad_left_keep("BusinessKey", 14))


def latest_registrations(events: DataFrame) -> DataFrame:
    """Latest accepted registration per padded establishment key (all its columns)."""
    reg = registrations(events).select("CnpjCno", "EntityCode", "Id", "ClientReceivedDate", "LegalEntityDocument")
    return latest_per_key(reg, ["CnpjCno"], ("ClientReceivedDate", "Id"))


def latest_establishment_entity(events: DataFrame) -> DataFrame:
    """Map each padded establishment number to the entity of its latest accepted registration."""
    return latest_registrations(events).select("CnpjCno", "EntityCode", F.col("Id").alias("EventId"))


def padded_key_collisions(events: DataFrame) -> DataFrame:
    """Padded establishment keys reached from two or more raw forms."""
    reg = registrations(events, accepted_only=False)
    return (reg.groupBy("CnpjCno")
            .agg(F.countDistinct("BusinessKey").alias("RawForms"), F.countDistinct("EntityCode").alias("Entities"))
            .filter(F.col("RawForms") >= 2))


def latest_fund_base_per_key(events: DataFrame) -> DataFrame:
    """Latest fund-base event (type 47, status <= 7) per enrolment and period."""
    e = (events.filter((F.col("EventTypeEnum") == 47) & (F.col("EventStatusEnum") <= 7)
                       & F.col("BusinessKey").isNotNull())
         .select("BusinessKey", "RelatedYear", "RelatedMonth", "ClientReceivedDate", "Id"))
    best = latest_per_key(e, ["BusinessKey", "RelatedYear", "RelatedMonth"], ("ClientReceivedDate", "Id"))
    return best.select("BusinessKey", "RelatedYear", "RelatedMonth", F.col("Id").alias("EventId"),
                       "ClientReceivedDate")


def entities_under_head_office(events: DataFrame, root: str | DataFrame) -> DataFrame:
    """Entity codes whose latest event carries the given employer root (text,
    or a frame of roots in column ``Root``)."""
    e = events.select("EntityCode", "ClientReceivedDate", "Id", "LegalEntityDocument")
    latest = latest_per_key(e, ["EntityCode"], ("ClientReceivedDate", "Id"))
    if isinstance(root, str):
        return latest.filter(F.col("LegalEntityDocument") == F.lit(root)).select("EntityCode").distinct()
    return (latest.join(root, latest["LegalEntityDocument"] == root["Root"], "left_semi")
            .select("EntityCode").distinct())


def entity_document_listing(events: DataFrame, year: int, month: int, types: Sequence[int]) -> DataFrame:
    """Distinct (entity, employer document, origin document) in events of a period."""
    return (events.filter((F.col("RelatedYear") == year) & (F.col("RelatedMonth") == month)
                          & F.col("EventTypeEnum").isin(list(types)))
            .select("EntityCode", "LegalEntityDocument", "OriginLegalDocument").distinct())


def employer_root(events: DataFrame, entity_code: str) -> DataFrame:
    """One-row frame ``Root``: the employer root of the entity's latest event that has one."""
    e = (events.filter((F.col("EntityCode") == F.lit(entity_code)) & F.col("LegalEntityDocument").isNotNull())
         .select("EntityCode", "ClientReceivedDate", "Id", "LegalEntityDocument"))
    latest = latest_per_key(e, ["EntityCode"], ("ClientReceivedDate", "Id"))
    return latest.select(F.col("LegalEntityDocument").alias("Root"))


def establishments_of_root(events: DataFrame, root: DataFrame) -> DataFrame:
    """Latest registrations (CnpjCno, EntityCode) whose employer document is one of ``root``."""
    latest = latest_registrations(events)
    return (latest.join(root, latest["LegalEntityDocument"] == root["Root"], "left_semi")
            .select("CnpjCno", "EntityCode"))


def establishments_of_head_office(events: DataFrame, entity_code: str) -> DataFrame:
    """Establishments registered under the employer root of a head-office entity."""
    return establishments_of_root(events, employer_root(events, entity_code))


def loans_of_head_office(loans: DataFrame, events: DataFrame, entity_code: str, year: int, month: int) -> DataFrame:
    """Loans of a period whose establishment number is the tail of one of the
    head office's establishment keys; one row per (loan, matching key)."""
    est = establishments_of_head_office(events, entity_code)
    period = loans.filter((F.col("Year") == year) & (F.col("Month") == month)
                          & F.col("NumeroInscricaoEstabelecimento").isNotNull())
    j = suffix_join(period, "NumeroInscricaoEstabelecimento", est, "CnpjCno")
    return j.select("Id", "Matricula", "Contrato", "NumeroInscricaoEstabelecimento", "ValorParcela", "CnpjCno",
                    "EntityCode")


def loans_of_entity_list(spark, loans: DataFrame, events: DataFrame,
                         entity_codes: Sequence[str] | DataFrame) -> DataFrame:
    """Loans joined to the registered establishments of a list of entities
    (a list, or a frame with column ``EntityCode``), with the number of such
    loans per establishment."""
    codes = (entity_codes.select("EntityCode") if isinstance(entity_codes, DataFrame)
             else value_list(spark, entity_codes, "EntityCode"))
    est = latest_establishment_entity(events).join(codes, "EntityCode", "left_semi").select("CnpjCno", "EntityCode")
    keyed = loans.withColumn("CnpjCno", pad_left_keep("NumeroInscricaoEstabelecimento", 14))
    j = keyed.join(est, "CnpjCno")
    counts = j.groupBy("CnpjCno").agg(F.count(F.lit(1)).alias("GroupSize"))
    return j.join(counts, "CnpjCno").select("Id", "EntityCode", "CnpjCno", "Matricula", "GroupSize")


def events_from_id_list(spark, events: DataFrame, ids_text: str) -> DataFrame:
    """Events named by a comma-separated id list, once each."""
    ids = id_list(spark, ids_text)
    return events.join(ids, "Id", "left_semi")

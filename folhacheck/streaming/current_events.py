"""Continuous ingestion of declared events keeping the current version per key.

Events arrive as Parquet files in a folder. A Structured Streaming query keeps,
per (EventTypeEnum, BusinessKey, RelatedYear, RelatedMonth), the greatest
(ClientReceivedDate, Id) seen so far as aggregation state, so a late row
replaces an earlier one exactly when it is later. Documents arrive as
files in another folder; a second query checks each one once, as it
arrives, and the current table joins those results when it is read. Each micro-batch writes the
keys it changed under its batch id (overwriting that batch id on a retry), and
the current table is the latest version per key over all written batches.
Restarting from the checkpoint therefore neither loses nor repeats rows.

No watermark is set: a row of any age may still replace the current version,
so state holds one small struct per key; the RocksDB state store keeps that
state on executor disk rather than in memory.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhacheck.functions import documents as D
from folhacheck.operators.keys import latest_per_key

KEY = ["EventTypeEnum", "BusinessKey", "RelatedYear", "RelatedMonth"]
EVENT_SCHEMA = ("Id bigint, EventTypeEnum int, EventStatusEnum int, EntityCode string, BusinessKey string, "
                "RelatedYear int, RelatedMonth int, ClientReceivedDate timestamp_ntz, LegalEntityDocument string, "
                "OriginLegalDocument string, ToAnalyze boolean")


#: Most files that one micro-batch reads.
FILES_PER_BATCH = 1000
CONTENT_SCHEMA = "ReferenceId bigint, ContentReferenceEnum int, Content string"


def document_validity(contents: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per event id, whether its event document (type 0) parses; only for
    ``ids`` (column ``Id``) when given, so only those documents are parsed."""
    docs = contents.filter(F.col("ContentReferenceEnum") == 0)
    if ids is not None:
        docs = docs.join(ids.select(F.col("Id").alias("ReferenceId")), "ReferenceId", "left_semi")
    ok = D.well_formed("Content")
    return docs.groupBy(F.col("ReferenceId").alias("Id")).agg(F.max(ok).alias("DocumentValid"))


def current_versions_stream(spark: SparkSession, events_dir: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming frame of the current version per key (update mode)."""
    stream = (spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(events_dir))
    best = F.max(F.struct("ClientReceivedDate", "Id", "EventStatusEnum")).alias("v")
    return stream.filter(F.col("BusinessKey").isNotNull()).groupBy(*KEY).agg(best)


def document_checks_stream(spark: SparkSession, documents_dir: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming frame of (ReferenceId, Valid) for each arriving event document.

    Stateless: every document is parsed once, when it arrives, and the result
    is appended; nothing is kept in memory between micro-batches.
    """
    stream = (spark.readStream.schema(CONTENT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(documents_dir))
    ok = D.well_formed("Content")
    return stream.filter(F.col("ContentReferenceEnum") == 0).select("ReferenceId", ok.alias("Valid"))


def run(spark: SparkSession, events_dir: str, documents_dir: str, out_dir: str, checkpoint_dir: str,
        files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Process every file now in ``events_dir`` and ``documents_dir``, then return the current table.

    Two queries run: one keeps the current version per key as state and
    writes the keys each micro-batch changed under its batch id (overwriting
    that batch id on a retry); the other checks each arriving document once
    and appends the result through the file sink, whose log commits each
    batch exactly once. Safe to call again after a stop: each query's
    checkpoint records which files and state were committed.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    changes = os.path.join(out_dir, "changes")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*KEY, F.col("v.ClientReceivedDate").alias("ClientReceivedDate"), F.col("v.Id").alias("EventId"),
                      F.col("v.EventStatusEnum").alias("EventStatusEnum"))
         .write.mode("overwrite").parquet(os.path.join(changes, f"batch={batch_id}")))

    versions = (current_versions_stream(spark, events_dir, files_per_trigger)
                .writeStream.outputMode("update").option("checkpointLocation", os.path.join(checkpoint_dir, "events"))
                .foreachBatch(write_batch).trigger(availableNow=True).start())
    checks = (document_checks_stream(spark, documents_dir, files_per_trigger)
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", os.path.join(checkpoint_dir, "documents"))
              .option("path", os.path.join(out_dir, "document_checks")).trigger(availableNow=True).start())
    versions.awaitTermination()
    checks.awaitTermination()
    return current_table(spark, out_dir)


def _newest(table: DataFrame, column: str, after: int = -1) -> int | None:
    """The greatest number above ``after`` that a partition with rows has in ``column``.

    Read from the names of the files, so no partition is scanned for it; only
    the newest ones are opened, to pass over those without rows.
    """
    found = {int(m[1]) for f in table.inputFiles() if (m := re.match(rf".*/{column}=(\d+)/", f))}
    newest_first = sorted((n for n in found if n > after), reverse=True)
    return next((n for n in newest_first if not table.filter(F.col(column) == n).isEmpty()), None)


def _latest_snapshot(spark: SparkSession, out_dir: str) -> tuple[int, DataFrame | None]:
    """(last batch id folded in, snapshot frame) of the newest compaction, or (-1, None)."""
    from pyspark.errors import AnalysisException

    try:
        snaps = spark.read.parquet(os.path.join(out_dir, "snapshots"))
    except AnalysisException:
        return -1, None
    upto = _newest(snaps, "upto")
    if upto is None:
        return -1, None
    return upto, snaps.filter(F.col("upto") == upto).drop("upto")


def _current_versions(spark: SparkSession, out_dir: str) -> tuple[int, DataFrame]:
    """(newest batch id included, latest version per key) from the newest
    snapshot plus the batches written after it."""
    upto, snap = _latest_snapshot(spark, out_dir)
    changes = spark.read.parquet(os.path.join(out_dir, "changes"))
    last = _newest(changes, "batch", upto)
    if snap is not None and last is None:  # a snapshot has one version per key
        return upto, snap
    rows = changes.filter(F.col("batch") > upto).drop("batch")
    if snap is not None:
        rows = snap.unionByName(rows)
    best = latest_per_key(rows, KEY, ("ClientReceivedDate", "EventId"))
    return (upto if last is None else last), best


def compact(spark: SparkSession, out_dir: str) -> int:
    """Fold every written micro-batch into a new snapshot of the current versions.

    Reads of the current table then combine the newest snapshot with only the
    batches written after it (the batch column prunes the rest), so a long
    running stream does not make each read slower. Returns the last batch id
    folded in. Nothing is deleted; older snapshots stay readable.
    """
    upto, best = _current_versions(spark, out_dir)
    (best.withColumn("upto", F.lit(upto)).write.mode("overwrite").partitionBy("upto")
     .option("partitionOverwriteMode", "dynamic").parquet(os.path.join(out_dir, "snapshots")))
    return upto


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current version per key (newest snapshot plus later micro-batches), with
    whether its event document parses (null when none has arrived).

    The document checks were made as documents arrived, so reading the table
    joins small results and parses nothing.
    """
    _, best = _current_versions(spark, out_dir)
    checks = (spark.read.schema("ReferenceId bigint, Valid boolean").parquet(os.path.join(out_dir, "document_checks"))
              .groupBy(F.col("ReferenceId").alias("EventId")).agg(F.max("Valid").alias("DocumentValid")))
    out = best.join(checks, "EventId", "left")
    return out.select(*KEY, "EventId", "EventStatusEnum", "DocumentValid")

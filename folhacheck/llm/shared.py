"""Helpers the text operators share: tables written to the shared folder and size-checked joins."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folhacheck.session import run_folder

#: A table of at most this many narrow rows is sent to every task; a larger one is joined by shuffling.
SMALL_ROWS = 100_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under the session's shared folder and read it back.

    Later steps start from the files, so a lost executor costs no more than
    its own tasks, and steps that use the table twice compute it once.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def placed(df: DataFrame) -> DataFrame:
    """Rows (row, doc): each row of a table with a key of its own, also where ids repeat or are missing.

    The key is the row's file (its hash) and place there, which stay the same
    however often the table is read. A table that isn't read from files is
    written first.
    """
    try:
        key = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
        return df.select(key.alias("row"), F.struct("*").alias("doc"))
    except AnalysisException:
        return placed(saved(df, "placed-rows"))


def if_small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a saved table for a broadcast join, but only when its counted rows are few."""
    return F.broadcast(df) if df.count() <= rows else df


def sample_of(df: DataFrame, key: str, group: str, rows: int, seed: int = 11) -> DataFrame:
    """About ``rows`` rows of each value of ``group`` (all of them if there are fewer), chosen by a hash of the key.

    The values of ``group`` are class labels: few, and brought to the driver
    with their counts. Rows without a label are left out.
    """
    counts = df.filter(F.col(group).isNotNull()).groupBy(group).count().collect()
    if not counts:
        return df.filter(F.lit(False))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, rows / r["count"]))])
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) / 1_000_000
    return df.filter(F.col(group).isNotNull()).filter(draw < F.element_at(share, F.col(group)))

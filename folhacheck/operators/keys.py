"""Key-level operators: latest or first row per key, group sizes, padded and
suffix joins, id lists.

``latest_per_key`` and ``first_per_group`` use a max/min over a struct instead
of ``row_number()`` over a window. The aggregate is computed map-side first
(partial aggregation), so a hot key that holds a third of all rows is reduced
inside each task before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folhacheck.functions.text import pad_left_keep


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]).alias("_best")
    out = df.groupBy(*keys).agg(agg(packed).alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + payload]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("ClientReceivedDate", "Id")) -> DataFrame:
    """One row per key: the greatest by ``order`` (nulls count as oldest).

    With the default order, the latest by ClientReceivedDate and, among equal
    dates, the higher Id. All columns are kept; rows with null keys form one
    group per null combination, as in SQL grouping.
    """
    return _pick(df, keys, order, F.max)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("Id",)) -> DataFrame:
    """One row per key: the smallest by ``order`` (first imported)."""
    return _pick(df, keys, order, F.min)


def with_near(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add ``_near``: false only for rows whose columns ``on`` match none of ``keys``.

    For joins of wide rows, such as documents, with many keys that few of the
    rows have: only near rows need to be shuffled. The keys' hashes are
    broadcast as a bitmap of 2**20 words of 64 bits at most, however many keys
    there are; a million keys leave about one in sixty of the other rows near.
    """
    def place(frame: DataFrame) -> tuple[Column, Column]:
        # A hash depends on the type, so keys take that of the rows.
        h = F.xxhash64(*[frame[c].try_cast(rows.schema[c].dataType) for c in on])
        return F.shiftrightunsigned(h, 44), F.call_function("shiftleft", F.lit(1).cast("bigint"), h.bitwiseAND(F.lit(63)).cast("int"))

    word, bit = place(keys)
    bitmap = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    word, bit = place(rows)
    marked = rows.withColumns({"_at": word, "_bit": bit}).join(F.broadcast(bitmap), F.col("_at") == F.col("_word"), "left")
    return marked.select(*rows.columns, F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False)).alias("_near"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null (as grouping treats nulls)."""
    renamed = {k: f"_rk_{i}" for i, k in enumerate(keys)}
    r = right.select(*[F.col(c).alias(renamed.get(c, c)) for c in right.columns])
    cond = [left[k].eqNullSafe(r[renamed[k]]) for k in keys]
    return left.join(r, cond, how).drop(*renamed.values())


def with_group_size(df: DataFrame, keys: Sequence[str], size_name: str = "GroupSize") -> DataFrame:
    """Add the number of rows sharing ``keys`` (nulls form their own groups).

    Sizes come from a partially aggregated count (one row per group and task
    crosses the shuffle) joined back on the keys; a group holding a large
    share of the rows only makes one side of that join skewed, which adaptive
    execution splits across tasks.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(size_name))
    return _null_safe_join(df, sizes, keys).select(*df.columns, size_name)


def with_group_size_and_sequence(df: DataFrame, keys: Sequence[str], order: str = "Id",
                                 size_name: str = "GroupSize", seq_name: str = "Seq",
                                 partitions: int | None = None) -> DataFrame:
    """Add the group size and a 1-based sequence by ``order`` within each group.

    A window over the group keys would put each group in one task, so a group
    holding a third of all rows would be sorted by a single task. Instead the
    rows are range-partitioned on (keys, order): a large group spans several
    consecutive partitions, in order. The partition id is stored with each row
    (the frame is checkpointed, so the id stays fixed for the two uses below):
    a window numbers the rows of each (partition, group) piece, which is at
    most one partition large, and per-piece counts give each piece its offset
    (a running sum over at most one row per partition of the group) and the
    group size. Nulls in the keys form their own groups.
    """
    from folhacheck.session import workspace

    workspace(df.sparkSession)
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *keys, order)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(order)))
    pieces = ranged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(*keys)
    before = by_key.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (pieces.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .withColumn(size_name, F.sum("_n").over(by_key)))
    j = _null_safe_join(local, pieces.drop("_n"), ["_pid", *keys])
    return j.select(*df.columns, F.col(size_name).cast("bigint").alias(size_name),
                    (F.col("_rn") + F.col("_off")).cast("int").alias(seq_name))


def suffix_join(left: DataFrame, left_col: str, right: DataFrame, right_col: str, width: int = 14,
                how: str = "inner") -> DataFrame:
    """Join rows whose ``left_col`` equals the trailing characters of ``right_col``.

    The right side (establishment keys, a bounded set per head office) is
    expanded into each of its suffixes of length 1..``width``; the join is then
    an ordinary equi-join that Spark can hash or sort-merge. Blank or null left
    values never match.
    """
    suffixes = (right
                .withColumn("_len", F.explode(F.sequence(F.lit(1), F.lit(width))))
                .filter(F.length(F.col(right_col)) >= F.col("_len"))
                .withColumn("_suffix", F.expr(f"substring(`{right_col}`, -_len, _len)"))
                .drop("_len"))
    cond = (F.col(left_col) == F.col("_suffix")) & (F.trim(F.col(left_col)) != "")
    return left.join(suffixes, cond, how).drop("_suffix")


def padded(c: str | Column, width: int = 14) -> Column:
    return pad_left_keep(c, width)


def id_list(spark, text: str | None) -> DataFrame:
    """Ids named in a comma-separated text, once each, as a one-column frame ``Id``.

    Blanks around pieces are ignored, and so are pieces that are not whole
    numbers. The split runs in Spark, so very long lists need no driver loop.
    """
    base = spark.range(1).select(F.explode(F.split(F.lit(text or ""), ",")).alias("_p"))
    ids = base.select(F.trim(F.col("_p")).alias("_p")).filter(F.col("_p").rlike(r"^[+-]?[0-9]+$"))
    return ids.select(F.col("_p").try_cast("bigint").alias("Id")).filter(F.col("Id").isNotNull()).distinct()


def value_list(spark, values, name: str, dtype: str = "string") -> DataFrame:
    """A one-column frame from a list parameter (entity codes, enrolments...)."""
    vals = list(values or [])
    return spark.createDataFrame([(v,) for v in vals], f"{name} {dtype}").distinct()

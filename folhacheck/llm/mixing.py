"""Mixing sources to target weights by capped water-filling.

Every source gets a share of a total in proportion to its weight, but never
more than ``max_epochs`` times its own size; what a clamped source cannot take
is shared again among the others. Documents are then repeated: each one the
whole number of times its source's rate holds, and a seeded draw decides which
documents give the remaining fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folhacheck.llm.shared import if_small, placed, saved

#: The order of a source's documents is searched in steps of this many bits, so a source is summed in at most 65,536 rows a step.
STEP_BITS = 16


def word_count(text: str) -> Column:
    """Words of a text column, parted by the six ASCII white space characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, size, weight).

    Repeats "share the rest by weight, clamp who is above its cap" until
    nobody new is clamped; each turn brings three sums to the driver. A source
    of size 0, or with a null or non-positive weight, gets 0. When the caps of
    all weighted sources together stay under ``total``, every one is at its cap.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.when(weight > 0, F.col("size") * F.lit(float(max_epochs))).otherwise(0.0)
    level, clamped = 0.0, -1
    while True:
        full = cap <= weight * F.lit(level)
        n, taken, free = sources.agg(
            F.count(F.when(full, 1)),
            F.sum(F.when(full & (weight > 0), F.col("size"))),
            F.sum(F.when(~full, weight.cast("decimal(30,10)"))),
        ).first()
        if n == clamped or not free:
            break
        clamped, level = n, max(0.0, float(total) - max_epochs * (taken or 0)) / float(free)
    return sources.withColumn("target", F.when(full, cap).otherwise(weight * F.lit(level)))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 7,
        key: str = "doc_id", source: str = "source", size: str = "size", text: str | None = None) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` holds one row per document with its ``size``; ``weights`` holds
    (source, weight), one row per source, a null source included. The mix
    aims at ``share`` times the size of all documents.

    Returns ``key``, ``source``, ``size``, ``source_size``, ``target`` (of the
    source) and ``times``. The draw depends on the seed and the key, and among
    rows with one key or none on their ``text`` (or else their size), so reruns
    agree; rows equal in these are drawn one by one too. Within a source,
    documents are taken in the order of the draw as long as they fit the
    target, and the one document whose size best fits the remaining gap is
    then switched, twice. A null size counts as 0.
    """
    rows = saved(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                             _draw(seed, key, F.col(text or size)), _place(F.monotonically_increasing_id())), "mixing-sizes")
    drawn = _times(rows, *_plan(rows, weights, share, max_epochs))
    return drawn.select(F.col("key").alias(key), F.col("source").alias(source), F.col("size").alias(size), "source_size", "target", "times")


def _draw(seed: int, key: str, tie: Column) -> Column:
    """63 bits: a hash of the key, then one of what tells rows with one key apart."""
    first, second = F.xxhash64(F.lit(seed), F.col(key)), F.xxhash64(F.lit(seed), tie)
    return F.shiftleft(F.shiftrightunsigned(first, 33), 32).bitwiseOR(F.shiftrightunsigned(second, 32)).alias("draw")


def _place(row: Column) -> Column:
    """63 bits that tell equal rows apart."""
    return F.shiftrightunsigned(F.xxhash64(row), 1).alias("place")


def _plan(rows: DataFrame, weights: DataFrame, share: float, max_epochs: float) -> tuple[DataFrame, list[DataFrame]]:
    """A row per source that says up to where its rows are taken, and the documents to switch after that, at most one of each source a turn."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size"))
    named = weights.select(F.col("source").alias("weighted"), "weight")
    sizes = saved(sizes.join(named, F.col("source").eqNullSafe(F.col("weighted")), "left").drop("weighted"), "mixing-sources")
    total = share * (sizes.agg(F.sum("size")).first()[0] or 0)
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)
    rest = F.col("target") - F.col("whole") * F.col("size")
    cut = saved(fill_targets(sizes, total, max_epochs).withColumn("whole", F.floor(rate)).select(
        F.col("source").alias("of"), F.col("size").alias("source_size"), "target", "whole", rest.alias("gap"),
        F.lit(0).cast("long").alias("to_draw"), F.lit(0).cast("long").alias("to_place"), (rest > 0).alias("open")), "mixing-plan")
    for part in ("draw", "place"):
        for shift in range(64 - STEP_BITS, -1, -STEP_BITS):
            if not cut.filter("open").isEmpty():
                cut = _narrowed(rows, cut, part, shift)

    switches: list[DataFrame] = []
    for _ in range(2):
        switches.append(_best_fit(_taken(rows, cut, switches)))
    return cut, switches


def _narrowed(rows: DataFrame, cut: DataFrame, part: str, shift: int) -> DataFrame:
    """Move the end of each open source on by the next bits of its rows' order; it stays open while several rows share them."""
    near = F.lit(True) if part == "draw" else F.col("draw") == F.col("to_draw")
    if shift + STEP_BITS < 64:
        near &= F.shiftrightunsigned(part, shift + STEP_BITS) == F.shiftrightunsigned(f"to_{part}", shift + STEP_BITS)
    bins = (rows.join(if_small(cut.filter("open")), F.col("source").eqNullSafe(F.col("of"))).filter(near)
            .groupBy("of", "gap", F.shiftrightunsigned(part, shift).alias("bin")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
            .withColumn("after", F.sum("size").over(Window.partitionBy("of").orderBy("bin"))))
    ends = bins.groupBy(F.col("of").alias("ends")).agg(
        F.min(F.when(F.col("after") > F.col("gap"), F.struct("bin", (F.col("after") - F.col("size")).alias("before"), "n"))).alias("end"),
        F.max("after").alias("all"))
    # A source without an end is taken whole; only rounding leads there.
    moved = F.coalesce(F.shiftleft("end.bin", shift), F.lit(2**63 - 1))
    return saved(cut.join(ends, F.col("of").eqNullSafe(F.col("ends")) & F.col("open"), "left").withColumns({
        f"to_{part}": F.when(F.col("all").isNotNull(), moved).otherwise(F.col(f"to_{part}")),
        "gap": F.col("gap") - F.coalesce("end.before", "all", F.lit(0)),
        "open": F.coalesce(F.col("end.n") > 1, F.lit(False))}).drop("ends", "end", "all"), "mixing-plan")


def _taken(rows: DataFrame, cut: DataFrame, switches: list[DataFrame]) -> DataFrame:
    """Add the plan of its source to each row, and ``extra``: whether it gives a repetition beyond the whole ones."""
    before = (F.col("draw") < F.col("to_draw")) | ((F.col("draw") == F.col("to_draw")) & (F.col("place") < F.col("to_place")))
    drawn = rows.join(if_small(cut), F.col("source").eqNullSafe(F.col("of"))).withColumn("extra", before)
    for best in switches:
        here = F.coalesce((F.col("draw") == F.col("at_draw")) & (F.col("place") == F.col("at_place")), F.lit(False))
        drawn = (drawn.join(if_small(best), F.col("of").eqNullSafe(F.col("fits")), "left")
                 .withColumn("extra", F.col("extra") != here)
                 .withColumn("gap", F.col("gap") - F.signum("gap") * F.coalesce(F.col("by"), F.lit(0)))
                 .drop("fits", "at_draw", "at_place", "by"))
    return drawn


def _times(rows: DataFrame, cut: DataFrame, switches: list[DataFrame]) -> DataFrame:
    return _taken(rows, cut, switches).withColumn("times", (F.col("whole") + F.col("extra").cast("int")).cast("int"))


def _best_fit(drawn: DataFrame) -> DataFrame:
    """In each source, the one document that, added or taken back, brings its words nearest to the target."""
    misfit = F.abs(F.col("size") - F.abs("gap"))
    return saved(
        drawn.filter((F.col("extra") == (F.col("gap") < 0)) & (misfit < F.abs("gap")))
        .groupBy("of").agg(F.min(F.struct(misfit.alias("misfit"), "draw", "place", "size")).alias("best"))
        .select(F.col("of").alias("fits"), F.col("best.draw").alias("at_draw"), F.col("best.place").alias("at_place"),
                F.col("best.size").alias("by")), "mixing-switched")


def repeated(docs: DataFrame, weights: DataFrame, size: Column, share: float = 1.5, max_epochs: float = 2.0, seed: int = 7,
             key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The documents of the mix that ``mix`` describes, each as often as it enters; columns stay as they are.

    Only the plan of the sources is joined to the documents, so texts are not shuffled.
    """
    at = "placed"
    while at in docs.columns:  # a name that the documents don't use
        at += "_"
    docs = placed(docs).select(F.struct("row", "doc").alias(at), "doc.*")
    order = [F.col(source).alias("source"), _draw(seed, key, F.col(text)), _place(F.col(f"{at}.row"))]
    plan = _plan(saved(docs.select(F.coalesce(size, F.lit(0)).cast("long").alias("size"), *order), "mixing-sizes"), weights, share, max_epochs)
    taken = _times(docs.select(f"{at}.doc", *order), *plan).filter("times > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*")


def ranked_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), source: str = "source") -> DataFrame:
    """Give the distinct sources, in code point order and null last, the given weights in turn.

    The numbering runs over one row per source, never over documents.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    return docs.select(F.col(source).alias("source")).distinct().withColumn("weight", turn)

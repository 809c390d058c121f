"""Shards of documents that lie close together in several metadata dimensions.

Each dimension (language, source, size of the text) is quantised into cells
that hold about equally many rows. A row's cells give its place on a Hilbert
curve, which passes every combination of cells once and always steps to a
neighbour. Rows are sorted by that place and the order is cut into runs, one a
shard. So a shard covers a small range of every dimension, and a reader that
filters by any of them skips most files by the least and greatest values these
hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folhacheck.llm.shared import placed, saved

#: Bytes that a document takes in a shard beside its text.
OVERHEAD = 16


def curve_steps(n: int) -> tuple[list[int], list[int]]:
    """The steps of a Hilbert curve in ``n`` dimensions: which part of a cube comes when, and how the curve runs inside it.

    A cube has 2^n parts, named by one bit for each dimension. The curve runs
    through a cube in one of n * 2^n ways: from any corner, along any axis. Both
    lists are indexed by way * 2^n + part and give the part's turn and the way
    through it.
    """
    parts = 2**n

    def turned(x: int, by: int) -> int:
        return (x >> by | x << n - by) % parts

    def trailing(x: int) -> int:
        return (x ^ x + 1).bit_count() - 1

    turns, ways = [], []
    for way in range(n * parts):
        corner, axis = divmod(way, n)
        for part in range(parts):
            code = turned(part ^ corner, (axis + 1) % n)
            turn = code
            for shift in range(1, n):
                turn ^= code >> shift
            before = max(turn - 1, 0) // 2 * 2
            enters = turned(before ^ before >> 1, (n - 1 - axis) % n)
            leaves = trailing(turn - 1 + turn % 2) if turn else 0
            turns.append(turn)
            ways.append((corner ^ enters) * n + (axis + leaves + 1) % n)
    return turns, ways


def curve_place(cells: Sequence[Column], bits: int) -> Column:
    """The place on the Hilbert curve of a cell, given by a number of ``bits`` bits in each dimension."""
    n = len(cells)
    turns, ways = (F.expr(f"array({', '.join(map(str, steps))})") for steps in curve_steps(n))
    levels = [sum((F.shiftright(c, level) % 2 * 2**i for i, c in enumerate(cells)), F.lit(0)) for level in range(bits - 1, -1, -1)]
    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).alias("way"))
    return F.aggregate(F.array(*levels), start, lambda at, part: F.struct(
        (at["place"] * 2**n + F.get(turns, at["way"] * 2**n + part)).alias("place"), F.get(ways, at["way"] * 2**n + part).alias("way")))["place"]


def running(df: DataFrame, order: Sequence[str], weight: str) -> DataFrame:
    """Add ``place`` and ``before``: the rows, and the sum of their ``weight``, ahead of each row in ``order``; also ``total``, the sum of all.

    Rows are dealt out by ranges of the order and summed within each range, so
    a task holds no more than its range; across ranges only one sum each is
    added up.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ranged = saved(ranged.withColumn("range", F.shiftright("at", 33)), "ordered-rows")
    everything = Window.orderBy("range")
    ahead = everything.rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("range").agg(F.count("*").alias("n"), F.sum(weight).alias("sum")).select(
        "range", *[F.coalesce(F.sum(c).over(ahead), F.lit(0)).alias(f"{c}_ahead") for c in ("n", "sum")],
        F.sum("sum").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))
    inside = F.sum(weight).over(Window.partitionBy("range").orderBy("at")) - F.col(weight)
    # The offsets hold one row for each shuffle partition, however many rows the table has.
    return ranged.withColumn("inside", inside).join(F.broadcast(offsets), "range").withColumns({
        "place": F.col("at") - F.shiftleft("range", 33) + F.col("n_ahead"), "before": F.col("inside") + F.col("sum_ahead"),
    }).drop("at", "range", "inside", "n_ahead", "sum_ahead")


def cell_bounds(rows: DataFrame, names: Sequence[str], bits: int) -> list[list]:
    """For each column, the least value of every cell but the first, when its values are cut into 2^``bits`` cells of about equally many rows.

    Rows of one value share a cell, so a frequent value leaves cells unused. At
    most 2^``bits`` values of each column reach the driver.
    """
    # All columns are counted and put in order at once: a row of ``values`` has a value in the column ``dim`` only.
    kinds = {f.name: f.dataType for f in rows.schema}
    single = [F.struct(F.lit(i).alias("dim"), *[(F.col(c) if c == name else F.lit(None).cast(kinds[c])).alias(c) for c in names])
              for i, name in enumerate(names)]
    values = rows.select(F.explode(F.array(*single)).alias("v")).groupBy("v.dim", *[f"v.{c}" for c in names]).agg(F.count("*").alias("rows"))
    share = running(values, ["dim", *names], "rows").withColumn("cell", F.floor(F.col("before") / F.col("total") * len(names) * 2**bits) % 2**bits)
    cells = share.filter("cell > 0").groupBy("dim", "cell").agg(*[F.min(c).alias(c) for c in names]).orderBy("dim", "cell").collect()
    return [[r[name] for r in cells if r.dim == i and r[name] is not None] for i, name in enumerate(names)]


def _cell(value: Column, bounds: list) -> Column:
    """The number of the value's cell; nulls lie in the first."""
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda least: least <= value)) if bounds else F.lit(0)


def _size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def _on_curve(docs: DataFrame, dims: Sequence[str], bits: int, key: str, text: str) -> tuple[DataFrame, Column]:
    """The documents' facts without their texts, saved, and an expression over ``placed`` documents that gives their place on the curve."""
    values = [*[F.col("doc")[d] for d in dims], _size(F.col("doc")[text])]
    names = [f"dim{i}" for i in range(len(values))]
    data = F.coalesce(F.col("doc")[text], F.lit("")).cast("binary")
    facts = saved(placed(docs).select("row", F.col("doc")[key].alias("key"), F.crc32(data).alias("text_crc32"), *[v.alias(n) for v, n in zip(values, names)]),
                  "shard-facts")
    bounds = cell_bounds(facts, names, bits)
    on = facts.withColumn("size", F.col(names[-1])).withColumn("curve", curve_place([_cell(F.col(n), b) for n, b in zip(names, bounds)], bits))
    return on.drop(*names), curve_place([_cell(v, b) for v, b in zip(values, bounds)], bits)


def shards(docs: DataFrame, n: int = 40, balance: str = "rows", dims: Sequence[str] = ("lang", "source"), bits: int = 5,
           key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (``key``, size, text_crc32, shard, slot): the shard, 0 to ``n`` - 1, of every document and its place there from 0.

    The dimensions are the columns ``dims`` and the size: the UTF-8 bytes of the
    text, none for null, plus ``OVERHEAD``. With ``balance="rows"`` the shards'
    numbers of rows differ by at most one; with ``"bytes"`` their sizes differ
    by at most the largest document. Fewer rows than shards leave shards empty.

    Rows of one cell follow a hash of their key, so a cell that holds a large
    part of the table is cut like any other. Rows with one key or none are told
    apart by where they are stored; each gets a slot of its own.
    """
    facts, _ = _on_curve(docs, dims, bits, key, text)
    facts = facts.withColumns({"draw": F.xxhash64("key"), "weight": F.lit(1).cast("long") if balance == "rows" else F.col("size")})
    # A row belongs to the shard in which its middle lies; a single row of weight 1 begins there.
    cut = running(facts, ["curve", "draw", "row"], "weight").withColumn("shard", F.expr(f"(before + weight div 2) * {n} div total").cast("int"))
    first = cut.groupBy("shard").agg(F.min("place").alias("first"))
    return cut.join(F.broadcast(first), "shard").select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, n: int = 40, dims: Sequence[str] = ("lang", "source"), bits: int = 5,
                 key: str = "doc_id", text: str = "text") -> None:
    """Write the documents as up to ``n`` Parquet files, each a run of the curve.

    Files hold about equally many rows: Spark estimates where to cut, so texts
    are shuffled once and read twice. Within a file, rows stay in curve order,
    which lets readers skip row groups as well.
    """
    _, place = _on_curve(docs, dims, bits, key, text)
    order = [place.alias("curve"), F.xxhash64(F.col("doc")[key]).alias("draw"), "row"]
    rows = placed(docs).select("doc", *order).repartitionByRange(n, "curve", "draw", "row").sortWithinPartitions("curve")
    rows.select("doc.*").write.parquet(path)

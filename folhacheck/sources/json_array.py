"""Objects of large JSON arrays, each file read by many tasks.

Spark splits text at a separator, but gives a file with one JSON array to a
single task. Here the separator is the closing brace, so any file can be
split. Whether a piece begins within a quoted string, and how many objects are
open there, depends on everything before it. Each piece is therefore summed up
for both cases (begins outside or inside a string), the sums run along each
split of the file, and one row a split carries them on to the next split. The
objects found are left to Spark's own JSON functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folhacheck.session import workspace

#: An object with more closing braces than this counts as malformed, so that a stray quote can't join a whole file into one row.
MOST_PIECES = 10_000
_BETWEEN = r"^[\s,\[\x{FEFF}]+"


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between closing braces, with the running state along its split for both ways in which the split may begin.

    ``odd`` says whether an odd number of quotes lies before the end of the piece;
    ``step0`` and ``step1`` are the objects opened less those closed, and ``level0``
    and ``level1`` their sums, if the split begins outside or inside a string.
    """
    read = spark.read.option("lineSep", "}").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    plain = F.regexp_replace("value", r"(?s)\\.", "")  # an escape never spans a brace
    strings = r'"[^"]*(?:"|$)'
    read = read.withColumns({
        "quotes": _count(plain, '"') % 2,
        "outside": _count(F.regexp_replace(plain, strings, ""), "{"),
        "inside": _count(F.regexp_replace(F.concat(F.lit('"'), plain), strings, ""), "{")})
    so_far = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    state = read.withColumn("odd", F.sum("quotes").over(so_far) % 2)
    began = (F.col("odd") + F.col("quotes")) % 2
    for way in (0, 1):
        opened = F.when(began == way, F.col("outside")).otherwise(F.col("inside"))
        state = state.withColumn(f"step{way}", opened - F.when(F.col("odd") == way, 1).otherwise(0))
    return state.withColumns({f"level{way}": F.sum(f"step{way}").over(so_far) for way in (0, 1)}).drop("outside", "inside")


def _placed(pieces: DataFrame) -> DataFrame:
    """Add what the splits before say: whether a piece begins or ends an object of the array, and whether it is the rest after the last brace."""
    ahead = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    file = Window.partitionBy("file")
    splits = pieces.groupBy("file", "block").agg(
        F.sum("quotes").alias("quotes"), F.sum("step0").alias("sum0"), F.sum("step1").alias("sum1"), F.max("at").alias("last"),
        F.sum(F.octet_length("value") + 1).alias("bytes"), F.max("file_size").alias("file_size"))
    splits = splits.withColumn("way", F.coalesce(F.sum("quotes").over(ahead), F.lit(0)) % 2)
    splits = splits.withColumn("sum", F.when(F.col("way") == 0, F.col("sum0")).otherwise(F.col("sum1")))
    # A file that ends with a brace has no rest: its pieces and their braces fill it.
    rest = (F.col("block") == F.max("block").over(file)) & (F.sum("bytes").over(file) != F.col("file_size"))
    splits = splits.select("file", "block", "way", F.coalesce(F.sum("sum").over(ahead), F.lit(0)).alias("open"), F.when(rest, F.col("last")).alias("rest_at"))
    # One row for each split of the input, which Spark's driver lists for the scan anyhow.
    known = pieces.join(F.broadcast(splits), ["file", "block"])
    zero = F.col("way") == 0
    level = F.col("open") + F.when(zero, F.col("level0")).otherwise(F.col("level1"))
    before = level - F.when(zero, F.col("step0")).otherwise(F.col("step1"))
    return known.select(
        "file", "block", "at", "value", F.coalesce(F.col("at") == F.col("rest_at"), F.lit(False)).alias("rest"),
        ((before == 0) & ((F.col("odd") + F.col("quotes")) % 2 == F.col("way"))).alias("begins"),
        ((level == 0) & (F.col("odd") == F.col("way"))).alias("ends"))


def array_objects(spark: SparkSession, path: str) -> DataFrame:
    """Rows (text, whole) with the objects of the JSON arrays in the files at ``path``, in no order.

    Objects may hold others, and strings any character. Files with one object a
    line, or a single object, are read as well. What belongs to no complete
    object, as at the end of a file that was cut short, is returned in pieces with
    ``whole`` false. So nothing is lost but blanks, commas and brackets between
    objects. The pieces are kept in the session's checkpoint folder.
    """
    workspace(spark)
    pieces = _placed(_pieces(spark, path).checkpoint())
    brace = F.lit("}")
    single = F.col("begins") & F.col("ends") & ~F.col("rest")
    usual = pieces.filter(single).select(F.concat("value", brace).alias("text"), F.lit(True).alias("whole"))

    # Objects with a brace inside: their pieces are brought together by the place of the first.
    place = F.struct("block", "at")
    first = F.max(F.when(F.col("begins"), place))
    torn = pieces.filter(~single & ~F.col("rest"))
    ahead = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = torn.groupBy("file", "block").agg(first.alias("first")).select("file", "block", F.max("first").over(ahead).alias("earlier"))
    so_far = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    torn = torn.withColumn("first", first.over(so_far)).join(earlier, ["file", "block"]).withColumn("first", F.coalesce("first", "earlier"))
    closed = torn.groupBy("file", "first").agg(F.count("*").alias("n"), F.max("ends").alias("closed")).filter(F.col("closed") & (F.col("n") <= MOST_PIECES))
    joined = (torn.join(closed, ["file", "first"]).groupBy("file", "first").agg(F.sort_array(F.collect_list(F.struct("block", "at", "value"))).alias("p"))
              .select(F.concat(F.array_join("p.value", "}"), brace).alias("text"), F.lit(True).alias("whole")))
    same = torn["file"].eqNullSafe(closed["file"]) & torn["first"].eqNullSafe(closed["first"])
    left = torn.join(closed, same, "left_anti").select(F.concat("value", brace).alias("text"), F.lit(False).alias("whole"))
    rest = pieces.filter(F.col("rest") & ~F.col("value").rlike(r"^[\s,\[\]\x{FEFF}]*$")).select(F.col("value").alias("text"), F.lit(False).alias("whole"))
    found = usual.unionByName(joined).unionByName(left).unionByName(rest)
    return found.withColumn("text", F.regexp_replace("text", _BETWEEN, ""))

"""Benchmark decontamination: size-partitioned MinHash containment search.

Finds short test items inside long documents. An item counts as contained
when at least ``threshold`` of its distinct word shingles occur in a document.
The items are partitioned by their number of shingles, and each partition
keeps as many minimum hashes of an item (its bottom-k MinHash sketch) as the
threshold lets a document miss, plus one. A document that contains the item
then holds at least one of them, however long it is, so the search misses
nothing; every hit is verified on the texts themselves.

Only DataFrame functions are used. The shingles of a document are hashed and
looked up in one pass over its text, without shuffling them. A second pass
verifies each pair of a document and an item once, however often it was hit.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folhacheck.llm.shared import if_small, placed, saved

#: Items are searched in blocks of at most this many bytes of shingles, which bounds what a task is sent.
BLOCK_BYTES = 32_000_000


def plain(text: Column) -> Column:
    """Lower-case words of letters and digits, parted by one space; a null text has none."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))


def _hash(words: Column, start: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(words, start + i) for i in range(width)])


def item_sketches(items: DataFrame, threshold: float = 0.8, words: int = 5, key: str = "item_id",
                  text: str = "text") -> DataFrame:
    """Rows of (item, width, shingles, n, needed, sketch) for every item with a word.

    An item of fewer than ``words`` words has one shingle, its whole word
    sequence. ``needed`` is how many of the ``n`` shingles must be found. The
    sketch length is that of the largest item in its size partition (a power
    of two), at most ``n``.
    """
    least = F.lit(Decimal(str(threshold)))
    rows = (items.select(F.col(key).alias("item"), F.split(plain(F.col(text)), " ").alias("w"), plain(F.col(text)).alias("p"))
            .filter("p != ''").drop("p").withColumn("width", F.least(F.size("w"), F.lit(words))))
    # The width differs between items, so slice() is used here and the hash is taken for each width.
    starts = F.sequence(F.lit(0), F.size("w") - F.col("width"))
    hashed = reduce(lambda other, k: F.when(F.col("width") == k, F.transform(starts, lambda i: _hash(F.col("w"), i, k))).otherwise(other),
                    range(1, words), F.transform(starts, lambda i: _hash(F.col("w"), i, words)))
    rows = rows.select(
        "item", "width", F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice("w", i + 1, F.col("width")), " "))).alias("shingles"),
        F.array_sort(F.array_distinct(hashed)).alias("hashes"))
    n = F.size("shingles")
    top = F.pow(F.lit(2), F.ceil(F.log2(n))).cast("int")  # the largest size of the partition
    missed = top - F.ceil(top * least)
    return rows.select("item", "width", "shingles", n.alias("n"), F.ceil(n * least).cast("int").alias("needed"),
                       F.slice("hashes", 1, F.least(n, missed + 1).cast("int")).alias("sketch"))


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, words: int = 5, doc_key: str = "doc_id",
                    doc_text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs (``doc_key``, ``item_key``, n_shingles, n_found, containment) of at least ``threshold``, once each.

    Case, punctuation and white space do not matter. Null and empty texts are
    in no pair. Documents that share a key count as one, and so do items: the
    best pair is returned. A benchmark beyond ``BLOCK_BYTES`` is searched in
    blocks, each a further pass over the documents.
    """
    sketches = saved(item_sketches(items, threshold, words, item_key, item_text), "benchmark-sketches")
    size = F.sum(F.length(F.array_join("shingles", " ")) + 16 * F.size("sketch"))
    widths = [(r["width"], max(1, -(-r["bytes"] // BLOCK_BYTES))) for r in sketches.groupBy("width").agg(size.alias("bytes")).collect()]
    text = _rows(docs, doc_key, doc_text)
    found = []
    for width, blocks in widths:
        for block in range(blocks):
            own = sketches.filter((F.col("width") == width) & (F.pmod(F.xxhash64("item"), F.lit(blocks)) == block))
            found.append(_search(text, own, width))
    if not found:
        found = [text.join(sketches, F.lit(False)).select("doc", "item", "n", "needed", F.lit(0).alias("n_found"))]
    best = reduce(DataFrame.unionByName, found).groupBy("doc", "item").agg(
        F.max(F.struct((F.col("n_found") / F.col("n")).alias("containment"), "n", "n_found", "needed")).alias("best"))
    return best.filter("best.n_found >= best.needed").select(
        F.col("doc").alias(doc_key), F.col("item").alias(item_key), F.col("best.n").alias("n_shingles"), "best.n_found", "best.containment")


def _rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (row, doc, p): a key of each row's own, the document's key and its plain text."""
    return placed(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))).select("row", F.col("doc.key").alias("doc"), plain(F.col("doc.text")).alias("p"))


def _search(text: DataFrame, sketches: DataFrame, width: int) -> DataFrame:
    """Look up each shingle of the documents among the items' minimum hashes, then count the items' shingles in the texts found.

    ``sketches`` is a block of bounded size, so it is sent to every task.
    """
    index = F.broadcast(sketches.select("item", F.explode("sketch").alias("h")))
    words = text.select("row", F.split("p", " ").alias("w"))
    starts = F.when(F.size("w") >= width, F.sequence(F.lit(0), F.size("w") - width))
    hits = words.select("row", "w", F.explode(starts).alias("i")).select("row", _hash(F.col("w"), F.col("i"), width).alias("h")).join(index, "h")
    pairs = saved(hits.select("row", "item").distinct(), "benchmark-hits")
    padded = F.concat(F.lit(" "), F.col("p"), F.lit(" "))
    there = F.size(F.filter("shingles", lambda s: F.contains(padded, F.concat(F.lit(" "), s, F.lit(" ")))))
    return (text.join(if_small(pairs), "row").join(F.broadcast(sketches.select("item", "n", "needed", "shingles")), "item")
            .select("doc", "item", "n", "needed", there.alias("n_found")))

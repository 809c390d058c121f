"""Quality rules: facts of a text, and lines that too many documents of one host share.

Lines are normalised and hashed, and the distinct documents of a host that
hold a line are counted. Lines above the host's limit (menus, notices,
banners) are removed, and a document that loses more than a set share of its
words that way is rejected as depleted.

Copies of one document must not make its lines look like boilerplate. So equal
texts of a host count as one, and a line whose texts are mostly near copies of
each other stays: those have few different sketches (least hashes of four-word
windows), while different pages under one banner have many. The sketch is taken
from the lines that few texts share, so that a long banner can't supply it. Only
a text with hardly any such line is sketched whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folhacheck.llm.shared import SMALL_ROWS, if_small, saved

SYMBOLS = "#*$%&|<>"
#: The six characters that part words.
BLANKS = " \t\n\x0b\f\r"
#: Digits count as equal in a normalised line, so that dates and page numbers don't tell lines apart.
DIGITS = bytes.maketrans(b"123456789", b"000000000")
#: Texts with fewer different sketches than this share of their number are mostly near copies of each other.
NEAR_COPIES = 0.3
#: A text is sketched by its own lines if these hold at least this share of its words.
OWN_SHARE = 0.25

LINE = T.StructType([T.StructField("hash", T.LongType()), T.StructField("words", T.IntegerType()), T.StructField("least", T.LongType())])
FACTS = T.StructType([T.StructField(c, T.LongType()) for c in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")] + [T.StructField("lines", T.ArrayType(LINE))])


def line_hash(line: bytes) -> int | None:
    """The signed 64-bit hash of a normalised line (lower case, single spaces, digits alike); None without a word."""
    words = line.lower().translate(DIGITS).split()
    return xxhash.xxh64_intdigest(b" ".join(words)) - (1 << 63) if words else None


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs twice or more in the list, its first occurrence included."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(known) + ids[1:]
    if len(known) > 2_000_000:  # else three ids fit in 63 bits together
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(again) + shift] |= again
    return int(covered.sum())


def least_windows(words: list[bytes], sizes: list[int]) -> list[int]:
    """For lines of ``sizes`` words each, the least hash of the four-word windows that begin in them. A few changed words seldom change it."""
    if not sizes:
        return []
    known = {w: xxhash.xxh64_intdigest(w) for w in set(words)}
    ids = np.pad(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), (0, 3))
    h = ids[:-3]
    for shift in (1, 2, 3):
        h = (h ^ h >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + ids[shift:len(words) + shift]
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    return (np.minimum.reduceat(h, np.cumsum([0, *sizes[:-1]])) ^ np.uint64(1 << 63)).view(np.int64).tolist()


def text_facts(text: str | None, order: list[int | None] | None = None) -> tuple:
    """The values of ``FACTS`` for one whole text; a null text counts as empty.

    ``order``, if given, receives the hash of each line in turn.
    """
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    seen: set[bytes] = set()
    hashes: list[int] = []
    sizes: list[int] = []
    repeats = 0
    for line in data.split(b"\n"):
        h = line_hash(line)
        if order is not None:
            order.append(h)
        if h is not None:
            repeats += line in seen
            seen.add(line)
            hashes.append(h)
            sizes.append(len(line.split()))
    held: dict[int, tuple[int, int]] = {}
    for h, n, least in zip(hashes, sizes, least_windows(words, sizes)):
        before = held.get(h, (0, least))
        held[h] = before[0] + n, min(before[1], least)
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), repeats, repeated_words(words),
            len(hashes), [{"hash": h, "words": n, "least": least} for h, (n, least) in held.items()])


@F.pandas_udf(FACTS)
def _facts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_facts(t) for t in texts], columns=FACTS.names)


def _whole(text: str) -> Column:
    """The hash that tells the texts of a host apart; a null text counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("whole")


def _common_lines(facts: DataFrame, min_docs: int, max_share: float) -> DataFrame:
    """Rows (of, common): hosts and the hashes of their lines above the limit.

    A host has at most (mean lines of a distinct text) / ``max_share`` of them.
    """
    lines = facts.select("host", "whole", F.explode("lines").alias("line")).select("host", "whole", "line.*")
    texts = facts.select("host", "whole").distinct()
    hosts = saved(texts.groupBy("host").agg(F.count("*").alias("docs")), "hosts").select(F.col("host").alias("of"), "docs")
    counted = lines.select("host", "whole", "hash").distinct().groupBy("host", "hash").agg(F.count("*").alias("n")).filter(F.col("n") > min_docs)
    limit = F.greatest(F.lit(min_docs), max_share * F.col("docs"))
    shared = saved(counted.join(if_small(hosts), F.col("host").eqNullSafe(F.col("of"))).withColumn("limit", limit).filter("n > limit").select(
        "of", F.col("hash").alias("common"), "n", "limit"), "shared-lines")

    # One row for each text, which a task forms before anything is shuffled, as a text's lines lie side by side.
    found = lines.join(if_small(shared.select("of", "common")), F.col("host").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("common")), "left")
    own = F.col("common").isNull()
    sketched = found.groupBy("host", "whole").agg(
        F.collect_set("common").alias("common"), F.sum("words").alias("words"), F.sum(F.when(own, F.col("words"))).alias("own_words"),
        F.min("least").alias("least"), F.min(F.when(own, F.col("least"))).alias("own_least")).filter(F.size("common") > 0)
    sketch = F.when(F.col("own_words") >= OWN_SHARE * F.col("words"), F.col("own_least")).otherwise(F.col("least"))
    different = (sketched.select("host", F.explode("common").alias("hash"), sketch.alias("sketch")).distinct()
                 .groupBy("host", "hash").agg(F.count("*").alias("sketches")))
    return saved(different.join(if_small(shared), F.col("host").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("common")))
                 .filter((F.col("sketches") > F.col("limit")) | (F.col("sketches") >= NEAR_COPIES * F.col("n"))).select("of", "common"), "common-lines")


def judge(docs: DataFrame, min_docs: int = 20, max_share: float = 0.001, depleted: float = 0.5, min_words: int = 50,
          key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per document with its facts and verdict.

    A line is above the limit when more than ``min_docs`` distinct texts and
    more than ``max_share`` of all distinct texts of its host hold it, unless
    those are mostly near copies of each other. Columns:
    ``key``, the facts (without ``lines``), ``removed`` (hashes of lines above
    the limit), ``removed_words``, ``base_failed`` (under ``min_words`` words,
    or over half of them in repeated windows) and ``kept`` (false if
    ``base_failed`` or if over ``depleted`` of the words are removed).

    Null texts have no words and fail. Documents without a host form one host.
    Each row is judged by itself, also when keys repeat or are null.
    """
    facts = saved(docs.select(F.col(key).alias("key"), F.col(host).alias("host"), _whole(text), _facts(F.col(text)).alias("f"))
                  .select(F.monotonically_increasing_id().alias("row"), "key", "host", "whole", "f.*"), "text-facts")
    lines = facts.select("row", "host", "n_words", "n_lines", F.explode("lines").alias("line")).select(
        "row", "host", "n_words", "n_lines", "line.*")
    common = _common_lines(facts, min_docs, max_share)
    removed = (lines.join(if_small(common), F.col("host").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("common")))
               .groupBy("row").agg(F.collect_set("hash").alias("removed"), F.sum("words").alias("removed_words")))
    repeats = 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    out = facts.drop("lines", "host", "whole").join(removed, "row", "left").withColumns({
        "removed_words": F.coalesce("removed_words", F.lit(0)),
        "removed": F.coalesce("removed", F.array().cast("array<long>")),
        "base_failed": (F.col("n_words") < min_words) | repeats})
    kept = ~F.col("base_failed") & (F.col("removed_words") <= depleted * F.col("n_words"))
    return out.withColumn("kept", kept).drop("row").withColumnRenamed("key", key)


@F.pandas_udf(T.StructType([*FACTS, T.StructField("order", T.ArrayType(T.LongType()))]))
def _facts_in_order(texts: pd.Series) -> pd.DataFrame:
    orders: list[list[int | None]] = [[] for _ in texts]
    rows = [(*text_facts(t, order), order) for t, order in zip(texts, orders)]
    return pd.DataFrame(rows, columns=[*FACTS.names, "order"])


def clean(docs: DataFrame, min_docs: int = 20, max_share: float = 0.001, depleted: float = 0.5, min_words: int = 50,
          text: str = "text", host: str = "source") -> DataFrame:
    """The documents that ``judge`` keeps, without their lines above the limit.

    Other columns and lines stay as they are. Only the hosts' common lines are
    joined to the documents, so texts are read twice but not shuffled. Each row
    is judged by itself, whatever its other columns hold.
    """
    facts = saved(docs.select(F.col(host).alias("host"), _whole(text), _facts(F.col(text)).alias("f")).select("host", "whole", "f.lines"), "line-facts")
    common = _common_lines(facts, min_docs, max_share)
    by_host = common.groupBy("of").agg(F.collect_list("common").alias("common"))
    by_host = F.broadcast(by_host) if common.count() <= SMALL_ROWS else by_host
    found = docs.select(F.struct("*").alias("doc"), F.col(host).alias("host"), _facts_in_order(F.col(text)).alias("f")).join(
        by_host, F.col("host").eqNullSafe(F.col("of")), "left")
    found = found.withColumn("removed", F.array_intersect(F.coalesce("common", F.array().cast("array<long>")), "f.lines.hash"))
    words = F.aggregate(F.filter("f.lines", lambda x: F.array_contains("removed", x["hash"])), F.lit(0).cast("long"), lambda n, x: n + x["words"])
    failed = (F.col("f.n_words") < min_words) | (100 * F.col("f.n_repeat_words") > 50 * F.col("f.n_words"))
    # One expression, which Spark can't split and push below the join, where it would read the texts once more.
    stays = found.filter(F.when(failed, False).otherwise(words <= depleted * F.col("f.n_words")))
    # Lines without a word have no hash and stay.
    lines = F.filter(F.split(F.col("doc")[text], "\n", -1),
                     lambda x, i: ~F.coalesce(F.array_contains("removed", F.get("f.order", i)), F.lit(False)))
    stripped = F.when(F.size("removed") > 0, F.array_join(lines, "\n")).otherwise(F.col("doc")[text])
    return stays.select(*[(stripped if c == text else F.col("doc")[c]).alias(c) for c in docs.columns])

"""Repeated passages: every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere.

1. Each string of that length is filed under the least hash of its shorter
   substrings (its anchor). Equal strings have equal anchors, and neighbours
   mostly share one, so a text falls into a few regions by anchor.
2. Regions are counted by anchor and content. A region whose content occurs
   again is repeated as a whole. Anchors with one region need no more work.
3. The texts of the remaining regions, one for each content, are dealt out by
   anchor, and each shard builds a suffix array of its regions. Common
   prefixes of neighbours tell which strings repeat.

An anchor with more text than a shard may hold is settled by counting the
hashes of its strings instead, which can be spread over any number of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folhacheck.llm.shared import if_small, saved
from folhacheck.llm.suffixes import repeated_starts

LENGTH = 400
ANCHOR = 64
#: A text is read in runs of this many strings, which bounds memory and the length of a region.
RUN = 1 << 16
#: Bytes that a suffix array is built over: whole anchors are added until there are this many.
SHARD = 1_000_000
#: An anchor with more bytes than this is too large for a shard.
HOT = 2_000_000
#: Lists of regions or spans are sent to every task up to this many entries, of 40 bytes at most.
LISTED = 2_000_000
#: Texts of a batch are worked on so many at a time.
ROWS = 500
#: Tables of two or three numbers in a row are sent to every task up to this many rows.
NARROW_ROWS = 500_000

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
REGION = {"anchor": "int64", "content": "int64", "start": "int64", "end": "int64", "again": "bool"}
REGIONS = T.ArrayType(T.StructType([T.StructField(c, T.BooleanType() if k == "bool" else T.LongType()) for c, k in REGION.items()]))


def _substring_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for each substring of ``ANCHOR`` bytes, built by doubling its length."""
    h, width, factor = data.astype(np.uint64), 1, 0x9E3779B97F4A7C15
    while width < ANCHOR:
        h = h[:-width] * np.uint64(factor) + h[width:]
        factor, width = factor * factor % 2**64, 2 * width
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _window_least(h: np.ndarray, width: int) -> np.ndarray:
    """The least value in each window of ``width`` places."""
    done = 1
    while 2 * done <= width:
        h, done = np.minimum(h[:-done], h[done:]), 2 * done
    return np.minimum(h[:len(h) - (width - done)], h[width - done:])


def regions(data: bytes, length: int = LENGTH) -> dict[str, np.ndarray]:
    """The regions of a text as columns: runs of strings with one anchor, with a hash of their bytes.

    ``again`` tells that the anchor occurs twice in the region, without which
    no string of it can repeat inside.
    """
    out: dict[str, list[np.ndarray]] = {name: [np.empty(0, kind)] for name, kind in REGION.items()}
    for at in range(0, len(data) - length + 1, RUN):
        part = data[at:at + RUN + length - 1]
        hashes = _substring_hashes(np.frombuffer(part, np.uint8))
        least = _window_least(hashes, length - ANCHOR + 1)
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        ends = np.append(starts[1:], len(least)) + length - 1
        spans = list(zip(starts.tolist(), ends.tolist()))
        first = [a + int(hashes[a:a + length - ANCHOR + 1].argmin()) for a, _ in spans]
        out["anchor"].append(least[starts].view(np.int64))
        out["content"].append(np.array([xxhash.xxh64_intdigest(part[a:b]) for a, b in spans], np.uint64).view(np.int64))
        out["start"].append(starts + at)
        out["end"].append(ends + at)
        out["again"].append(np.array([part.find(part[f:f + ANCHOR], f + 1, b) >= 0 for f, (_, b) in zip(first, spans)], bool))
    return {name: np.concatenate(parts) for name, parts in out.items()}


def _found(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Add the regions of each text, as a list of structs, in place of the text."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            rows = batch.slice(at, ROWS)
            own = [regions(_bytes(t), length) for t in rows["text"].to_pylist()]
            ends = np.cumsum([0, *(len(r["start"]) for r in own)]).astype(np.int32)
            columns = [pa.array(np.concatenate([r[name] for r in own])) for name in REGION]
            held = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, list(REGION)))
            yield pa.RecordBatch.from_arrays([rows["key"], rows["hash"], held], ["key", "hash", "regions"])


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _spans_of(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and last (exclusive) bytes of the runs that strings at sorted ``starts`` cover."""
    first = np.append(True, np.diff(starts) > length)
    return starts[first], starts[np.append(first[1:], True)] + length


def find_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (``key``, ``text``, spans) for every document.

    ``spans`` are the byte ranges (UTF-8) covered by a string of ``length``
    bytes that also starts elsewhere in the documents, the same one included;
    they may overlap, in any order, and are null where there are none. Strings
    never cross documents. Null and shorter texts have none.
    """
    # A document is known by its key and text, so that repeated and null keys do no harm.
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    schema = T.StructType([docs.schema["key"], docs.schema["hash"], T.StructField("regions", REGIONS)])
    table = saved(docs.mapInArrow(lambda batches: _found(batches, length), schema).filter(F.size("regions") > 0)
                  .withColumn("row", F.monotonically_increasing_id()), "regions")
    rows = table.select("row", F.explode("regions").alias("r")).select("row", "r.*")

    # An anchor's regions are summed up in each task first, so a frequent anchor needs no task of its own.
    kinds = saved(rows.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.max("again").alias("again"), F.min(F.struct("row", "start", "end")).alias("r")), "region-kinds")
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least"), F.sum(F.col("r.end") - F.col("r.start")).alias("bytes"))
    contents = saved(kinds.join(anchors, "anchor").filter((F.col("n") > 1) | (F.col("least") == 1) & ((F.col("kinds") > 1) | F.col("again"))), "region-contents")
    copied = saved(contents.filter("n > 1").select("anchor", "content"), "copied-regions")
    whole = rows.join(if_small(copied, NARROW_ROWS), ["anchor", "content"]).select("row", "start", "end")

    wanted = (contents.filter((F.col("least") == 1) & ((F.col("kinds") > 1) | F.col("again")))
              .select("r.row", F.struct("anchor", "r.start", "r.end", (F.col("bytes") > HOT).alias("hot")).alias("r"))
              .groupBy("row").agg(F.collect_list("r").alias("wanted")))
    pieces = _of_documents(docs, table, wanted, "wanted", "inner").mapInPandas(
        _cut, "row long, anchor long, start long, hot boolean, piece binary")
    pieces = saved(pieces, "region-texts")

    shards = pieces.filter("not hot").select("row", "anchor", "start", "piece").repartition("anchor").sortWithinPartitions("anchor")
    sorted_ = shards.mapInPandas(lambda batches: _search(batches, length), "row long, start long, end long")
    repeats = whole.unionByName(sorted_).unionByName(_by_hash(pieces.filter("hot"), length))
    spans = repeats.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return _of_documents(docs, table, spans, "spans", "left").select(F.col("key").alias(key), F.col("text").alias(text), "spans")


def _of_documents(docs: DataFrame, table: DataFrame, found: DataFrame, column: str, how: str) -> DataFrame:
    """Join lists found by row to the documents' texts; the texts are shuffled only if the lists hold more than ``LISTED`` entries together."""
    named = saved(table.select("row", F.col("key").alias("of"), F.col("hash").alias("with")).join(found, "row"), column)
    named = named.dropDuplicates(["of", "with"]) if how == "left" else named
    few = (named.agg(F.sum(F.size(column))).first()[0] or 0) <= LISTED
    return docs.join(F.broadcast(named) if few else named, F.col("key").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("with")), how).select(
        "key", "text", "row", column)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted regions."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            rows, out = batch.iloc[at:at + ROWS], []
            for row, text, wanted in zip(rows["row"], rows["text"], rows["wanted"]):
                data = _bytes(text)
                out += [(row, r["anchor"], r["start"], r["hot"], data[r["start"]:r["end"]]) for r in wanted]
            yield pd.DataFrame(out, columns=["row", "anchor", "start", "hot", "piece"])


def _search(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Suffix arrays over runs of whole anchors; the rows come sorted by anchor."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in (b for b in batches if len(b)):
        anchors = batch["anchor"].to_numpy()
        sizes = batch["piece"].map(len).to_numpy()
        cuts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if size >= SHARD and held[-1]["anchor"].iloc[-1] != anchors[a]:
                yield _repeated(pd.concat(held), length)
                held, size = [], 0
            held.append(batch.iloc[a:b])
            size += int(sizes[a:b].sum())
    if held:
        yield _repeated(pd.concat(held), length)


def _repeated(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    out = []
    for row, start, found in zip(rows["row"], rows["start"], repeated_starts(list(rows["piece"]), length)):
        if len(found):
            out += [(row, start + a, start + b) for a, b in zip(*_spans_of(found, length))]
    return pd.DataFrame(out, columns=["row", "start", "end"]).astype("int64")


def _by_hash(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated strings of anchors too large for a shard, by two 64-bit hashes of every string."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, start, piece in zip(batch["row"], batch["start"], batch["piece"]):
                n = len(piece) - length + 1
                h = [xxhash.xxh3_128_digest(piece[i:i + length]) for i in range(n)]
                pair = np.frombuffer(b"".join(h), np.int64).reshape(-1, 2)
                yield pd.DataFrame({"row": row, "start": start + np.arange(n), "a": pair[:, 0], "b": pair[:, 1]})

    strings = pieces.select("row", "start", "piece").mapInPandas(hashed, "row long, start long, a long, b long")
    again = strings.groupBy("a", "b").agg(F.count("*").alias("n")).filter("n > 1").select("a", "b")
    return strings.join(again, ["a", "b"]).select("row", "start", (F.col("start") + length).alias("end"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside merged spans."""
    edges = [0, *(x for s in spans for x in s), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


DIGEST = T.StructType([T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept_sha256", T.StringType())])


def digest(text: Column, spans: Column) -> Column:
    """Column (n_bytes, n_removed, n_spans, kept_sha256): sizes of a text and its repeats, and a hash of the other bytes."""
    @F.pandas_udf(DIGEST)
    def of(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for t, s in zip(texts, found):
            data, own = _bytes(t), merged(s)
            rest = without(data, own)
            out.append((len(data), len(data) - len(rest), len(own), hashlib.sha256(rest).hexdigest()))
        return pd.DataFrame(out, columns=DIGEST.names)

    return of(text, spans)


def stripped(text: Column, spans: Column) -> Column:
    """The text without its repeats; a character that loses some of its bytes is dropped."""
    @F.pandas_udf(T.StringType())
    def of(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without(_bytes(t), merged(s)).decode("utf-8", "ignore") for t, s in zip(texts, found)], dtype=object)

    return of(text, spans)

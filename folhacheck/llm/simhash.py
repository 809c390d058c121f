"""SimHash near-duplicates, found with pivot distance tables.

Each text gets a 64-bit fingerprint of its word shingles. Texts whose
fingerprints differ in at most ``max_bits`` bits are linked, and linked texts
form groups.

The search works on distinct fingerprints. Cut into ``max_bits`` + 3 blocks,
two fingerprints within ``max_bits`` agree in at least three blocks, so rows
are dealt out by every choice of three blocks. Within such a bucket, a table
of Hamming distances to fixed reference fingerprints (pivots) discards every
pair whose distances to some pivot differ by more than ``max_bits`` (the
triangle inequality), and the survivors are compared bit by bit. A bucket of
many fingerprints is dealt out in slices, every pair of slices to a task of
its own, and returns a spanning forest of its links rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folhacheck.llm.components import components
from folhacheck.llm.shared import saved

SEED = 42
#: Reference fingerprints: the same for every run, spread at random over the 64-bit space.
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 12, dtype=np.uint64)
#: A bucket of more fingerprints than this is dealt out in slices of about this many.
SLICE = 1024
#: Shingles are counted in runs of this many, which bounds the memory of a very long text.
RUN = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The signed 64-bit SimHash of a text's lower-cased (A-Z) word shingles; 0 if it has no word.

    Words are parted by the six ASCII white space characters. A bit is set if
    more than half of the shingles' XXH64 hashes have it. A text of fewer
    words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    cuts = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = np.concatenate(([0], cuts + 1))
    ends = np.append(cuts, len(line))
    n = max(1, len(words) - shingle + 1)
    ends = ends[-n:]
    bits = np.zeros(64, np.int64)
    for at in range(0, n, RUN):
        spans = zip(starts[at:min(n, at + RUN)].tolist(), ends[at:at + RUN].tolist())
        h = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], dtype="<u8")
        bits += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, fp): the fingerprint of every whole text."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(key).alias("key"), of(F.col(text)).alias("fp"))


def _near(fps: np.ndarray, i: np.ndarray, j: np.ndarray, table: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of the pairs (i, j) are within ``max_bits``: the pivot table first, the bits of survivors after."""
    ok = np.ones(len(i), bool)
    for column in table:
        at = np.flatnonzero(ok)
        ok[at] = np.abs(column[i[at]] - column[j[at]]) <= max_bits
    at = np.flatnonzero(ok)
    ok[at] = np.bitwise_count(fps[i[at]] ^ fps[j[at]]) <= max_bits
    return ok


def _forest(near: np.ndarray) -> tuple[list[int], list[int]]:
    """A spanning forest of a symmetric matrix of links, as member and root lists."""
    left = near.sum(axis=1) > 1
    members: list[int] = []
    roots: list[int] = []
    for seed in np.flatnonzero(left):
        if left[seed]:
            left[seed] = False
            front = np.array([seed])
            while len(front):
                front = np.flatnonzero(near[front].any(axis=0) & left)
                left[front] = False
                members += front.tolist()
                roots += [int(seed)] * len(front)
    return members, roots


def bucket_links(fps: np.ndarray, bucket: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within buckets of sorted ``bucket`` ids: all pairs of small buckets, a spanning forest of larger ones."""
    start = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    size = np.diff(np.append(start, len(bucket)))
    own = np.repeat(size, size)
    table = np.stack([np.bitwise_count(fps ^ p).astype(np.int8) for p in PIVOTS])
    us, vs = [], []
    for step in range(1, 8):
        i = np.flatnonzero((bucket[step:] == bucket[:-step]) & (own[step:] <= 8))
        i = i[_near(fps, i, i + step, table, max_bits)]
        us.append(i)
        vs.append(i + step)
    for at, n in zip(start[size > 8], size[size > 8]):
        part, coords = fps[at:at + n], table[:, at:at + n]
        near = np.ones((n, n), bool)
        for column in coords:
            near &= np.abs(column[:, None] - column[None, :]) <= max_bits
        i, j = np.nonzero(near)
        near[i, j] = np.bitwise_count(part[i] ^ part[j]) <= max_bits
        members, roots = _forest(near)
        us.append(at + np.array(members, dtype=np.int64))
        vs.append(at + np.array(roots, dtype=np.int64))
    u, v = np.concatenate(us), np.concatenate(vs)
    return fps[u], fps[v]


def fingerprint_links(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (u, v) between distinct fingerprints ``fp`` that join all pairs within ``max_bits`` into groups."""
    blocks = max_bits + 3
    edges = [64 * b // blocks for b in range(blocks + 1)]
    masks = [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen) for chosen in combinations(range(blocks), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = fps.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "bits"))
    keyed = keyed.select("fp", F.xxhash64("mask", "bits").alias("bucket"))  # a rare shared hash only adds pairs to compare
    hot = saved(keyed.groupBy("bucket").count().filter(F.col("count") > SLICE), "hot-buckets")
    slices = F.coalesce(F.ceil(F.col("count") / SLICE), F.lit(1)).cast("int")
    own, other = F.pmod(F.xxhash64("fp", F.lit(1)), F.col("slices")).cast("int"), F.col("other")
    dealt = (keyed.join(hot, "bucket", "left").select("fp", "bucket", slices.alias("slices"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .select("fp", F.when(F.col("slices") == 1, F.col("bucket"))
                     .otherwise(F.xxhash64("bucket", F.least(own, other), F.greatest(own, other))).alias("bucket")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"fp": np.array([], "int64"), "bucket": np.array([], "int64")})
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            whole = int(np.searchsorted(rows["bucket"].to_numpy(), rows["bucket"].iloc[-1])) if len(rows) else 0
            rest = rows.iloc[whole:]  # the last bucket may go on in the next batch
            yield links(rows.iloc[:whole])
        yield links(rest)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < 2:
            return pd.DataFrame({"u": np.array([], "int64"), "v": np.array([], "int64")})
        u, v = bucket_links(rows["fp"].to_numpy().view(np.uint64), rows["bucket"].to_numpy(), max_bits)
        return pd.DataFrame({"u": u.view(np.int64), "v": v.view(np.int64)}).drop_duplicates()

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(search, "u long, v long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (``key``, fingerprint, component_id) for every document.

    ``fingerprint`` is written as 16 hexadecimal digits. ``component_id`` is
    the smallest key reachable over links, the document's own included; it is
    null where no document of the group has a key. Texts without a word
    (null and empty ones) have fingerprint zero and are linked like others.
    """
    own = saved(fingerprints(docs, shingle, key, text), "fingerprints")
    distinct = saved(own.groupBy("fp").agg(F.min("key").alias("first")), "distinct-fingerprints")
    group = components(fingerprint_links(distinct.select("fp"), max_bits))
    labelled = distinct.join(group, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    least = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    label = saved(labelled.join(least, "component").select("fp", "component_id"), "fingerprint-groups")
    return own.join(label, "fp").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

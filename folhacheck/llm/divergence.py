"""How far the vocabularies of a language's sources lie apart, from an inverted index built in memory-bounded blocks.

A task reads its documents once and counts their terms in memory. When the
block is full, it is written as a run sorted by term, and the next one begins.
The runs are dealt out by a hash of the term and merged there into one row of
postings for each term: the sources that use it and how often.

For two sources, the distances of all terms are summed without visiting those
that neither uses: these all have the same distance, so the sum starts from
that and the postings only add corrections to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folhacheck.llm.shared import if_small, saved

#: Terms in UTF-8: letters A to Z and everything beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Shares of a vocabulary are whole numbers of a billionth, so that sums are exact.
UNIT = 1_000_000_000
#: Added to every count, so that no kept term has a share of zero.
PRIOR = 5
RUN = pa.schema([("lang", pa.string()), ("term", pa.binary()), ("source", pa.string()), ("uses", pa.int64()), ("docs", pa.int64())])


class Block:
    """The terms of some documents, held as one Arrow array a portion and a length a document."""

    def __init__(self) -> None:
        self.groups: dict[tuple[str, str], int] = {}
        self.of: list[int] = []
        self.sizes: list[int] = []
        self.terms: list[pa.Array] = []
        self.open: list[bytes] = []
        self.n = 0

    def add(self, lang: str, source: str, text: bytes) -> None:
        found = TERM.findall(text.lower())
        self.of.append(self.groups.setdefault((lang, source), len(self.groups)))
        self.sizes.append(len(found))
        self.open += found
        self.n += len(found)
        if len(self.open) > 100_000:  # an Arrow array takes a fifth of the memory of a list
            self.terms.append(pa.array(self.open, pa.binary()))
            self.open = []

    def run(self) -> pa.Table:
        """A row (lang, term, source, uses, docs) for each term of a source, sorted by language, term and source."""
        coded = pa.chunked_array([*self.terms, pa.array(self.open, pa.binary())]).combine_chunks().dictionary_encode()
        words, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        width = max(len(words), 1)
        held, times = np.unique(np.repeat(np.arange(len(self.sizes)), self.sizes) * width + codes, return_counts=True)
        by_term, by_group = pc.sort_indices(words).to_numpy(), sorted(self.groups)
        rank, place = np.empty(width, np.int64), np.empty(max(len(by_group), 1), np.int64)
        rank[by_term] = np.arange(len(words))
        place[[self.groups[g] for g in by_group]] = np.arange(len(by_group))
        langs = np.unique([g[0] for g in by_group], return_inverse=True)[1]
        group = place[np.array(self.of, np.int64)[held // width]]
        rows, row, docs = np.unique((langs[group] * width + rank[held % width]) * len(place) + group, return_inverse=True, return_counts=True)
        group, term = rows % len(place), by_term[rows // len(place) % width]
        names = [pa.array([g[i] for g in by_group], pa.string()).take(pa.array(group)) for i in (0, 1)]
        uses = np.bincount(row, times, len(rows)).astype(np.int64)
        return pa.Table.from_arrays([names[0], words.take(pa.array(term)), names[1], pa.array(uses), pa.array(docs)], schema=RUN)


def term_runs(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """Index rows (lang, source, text as bytes) in memory; give out a sorted run whenever ``block`` terms are reached."""
    held = Block()
    for batch in batches:
        for lang, source, text in zip(*(batch.column(i) for i in range(3))):
            held.add(lang.as_py(), source.as_py(), text.as_py())
            if held.n >= block:
                yield from held.run().to_batches(50_000)
                held = Block()
    if held.n:
        yield from held.run().to_batches(50_000)


def term_index(docs: DataFrame, min_docs: int = 30, block: int = 2_000_000, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Rows (lang, term, uses, postings) of every term in at least ``min_docs`` documents of a language.

    ``postings`` lists (source, uses) in order of the source. Null values count
    as empty texts. A task holds about ``block`` terms of its texts at a time.
    """
    value = [F.coalesce(F.col(c), F.lit("")) for c in (lang, source, text)]
    read = docs.select(value[0].alias("lang"), value[1].alias("source"), value[2].cast("binary").alias("text"))
    runs = saved(read.mapInArrow(lambda batches: term_runs(batches, block), "lang string, term binary, source string, uses long, docs long"), "term-runs")
    # Each hash range is merged from its sorted runs; a term has at most one row for each run and source.
    merged = (runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
              .groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
              .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"), F.sort_array(F.collect_list(F.struct("source", "uses"))).alias("postings")))
    return saved(merged.filter(F.col("docs") >= min_docs).select("lang", F.col("term").cast("string").alias("term"), "uses", "postings"), "term-index")


def share(uses: Column, total: Column) -> Column:
    """1 + the whole part of ``UNIT`` * (uses + ``PRIOR``) / total, exact for counts up to 10^13: divided in two steps of 63 bits."""
    step = 100_000
    first = (uses + PRIOR) * step
    return F.call_function("div", first, total) * (UNIT // step) + F.call_function("div", first % total * (UNIT // step), total) + 1


def shared_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What terms that two sources both use add to their distance, beyond what either use adds by itself.

    Reads rows (term, id, p, base) with a term's rows one after the other and
    ids rising; yields partial sums (a, b, value) with a < b.
    """
    rest = pd.DataFrame({c: np.array([], np.int64) for c in ("term", "id", "p", "base")})
    for batch in batches:
        rows = pd.concat([rest, batch], ignore_index=True)
        whole = int(np.searchsorted(rows["term"].to_numpy(), rows["term"].iloc[-1])) if len(rows) else 0
        rest = rows.iloc[whole:]  # the last term may go on in the next batch
        yield from _overlaps(rows.iloc[:whole])
    yield from _overlaps(rest)


def _overlaps(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    term, ids, p, base = (rows[c].to_numpy() for c in ("term", "id", "p", "base"))
    parts: list[pd.DataFrame] = []
    for step in range(1, len(rows)):
        i = np.flatnonzero(term[step:] == term[:-step])
        if not len(i):
            break
        j = i + step
        value = np.abs(p[i] - p[j]) - np.abs(p[i] - base[j]) - np.abs(base[i] - p[j]) + np.abs(base[i] - base[j])
        parts.append(pd.DataFrame({"a": ids[i], "b": ids[j], "value": value}))
        if sum(map(len, parts)) > 1_000_000:
            yield pd.concat(parts).groupby(["a", "b"], as_index=False).sum()
            parts = []
    if parts:
        yield pd.concat(parts).groupby(["a", "b"], as_index=False).sum()


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Rows (lang, source, part, item, value, rank): how each source differs from the others of its language, and by which terms.

    Every source of a language, and the language as a whole, gives each kept
    term (see ``term_index``) a ``share`` of its words. ``part`` "pair" has a row for
    each other source: the summed differences of all shares. ``part`` "term"
    has the ``top`` terms that the source uses more than the language does.
    Greater values come first, equal ones by the item's UTF-8 bytes.

    Null languages, sources and texts count as empty text, which is a language
    or source like any other. Where a language keeps no term, distances are 0.
    """
    index = term_index(docs, min_docs, lang=lang, source=source, text=text)
    numbered = index.withColumn("term_id", F.monotonically_increasing_id())  # before the rows are multiplied
    uses = numbered.select("lang", "term_id", "term", F.col("uses").alias("all_uses"), F.explode("postings").alias("x")).select(
        "lang", "term_id", "term", "all_uses", F.col("x.source").alias("source"), F.col("x.uses").alias("uses"))
    langs = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("uses").alias("all_n"))
    found = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))]).distinct()
    terms = F.coalesce("terms", F.lit(0))
    total = F.nullif(F.coalesce("n", F.lit(0)) + PRIOR * terms, F.lit(0))
    groups = saved(found.join(uses.groupBy("lang", "source").agg(F.sum("uses").alias("n")), ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", F.monotonically_increasing_id().alias("id"), terms.alias("terms"), total.alias("total"),
        F.coalesce(share(F.lit(0).cast("long"), total), F.lit(0)).alias("base"), (F.col("all_n") + PRIOR * terms).alias("all_total")), "sources")

    shares = uses.join(if_small(groups), ["lang", "source"]).withColumn("p", share(F.col("uses"), F.col("total")))
    more = F.col("p") - share(F.col("all_uses"), F.col("all_total"))
    typical = shares.withColumn("value", more).filter("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    # The distance of two sources: all terms at their base shares, then the terms either uses, then those both use.
    other = groups.select("lang", F.col("id").alias("b"), F.col("base").alias("base_b"))
    unused = F.abs(F.col("base") - F.col("base_b"))
    pairs = groups.withColumnRenamed("id", "a").join(other, "lang").filter("a != b").select("a", "b", (F.col("terms") * unused).alias("value"))
    counts = shares.groupBy("lang", F.col("id").alias("a"), "base", "p").agg(F.count("*").alias("n"))
    single = counts.join(if_small(other), "lang").filter("a != b").groupBy("a", "b").agg(
        F.sum(F.col("n") * (F.abs(F.col("p") - F.col("base_b")) - unused)).alias("value"))
    both = (shares.select(F.col("term_id").alias("term"), "id", "p", "base").repartition("term").sortWithinPartitions("term", "id")
            .mapInPandas(shared_terms, "a long, b long, value long"))
    sums = pairs.unionByName(single).unionByName(single.select(F.col("a").alias("b"), F.col("b").alias("a"), "value")).unionByName(both).unionByName(
        both.select(F.col("a").alias("b"), F.col("b").alias("a"), "value")).groupBy("a", "b").agg(F.sum("value").alias("value"))
    named = [groups.select(F.col("id").alias(i), *cols) for i, cols in (("a", ["lang", "source"]), ("b", [F.col("source").alias("item")]))]
    apart = sums.join(if_small(named[0]), "a").join(if_small(named[1]), "b").select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [df.withColumn("rank", F.row_number().over(order)) for df in (apart, typical)]
    return ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top))

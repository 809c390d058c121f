"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its frequent n-grams. The filters are
stored across one another: a table row holds one bit position of all of them,
as a mask with one bit per language. Joining the rows of an n-gram's hashes by
AND gives all languages that contain it. A text's masks are counted per
language, the expected number of false positives is taken off, and the
language that knows the largest share of the n-grams wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from folhacheck.llm.grams import gram_hashes, letters, mixed, runs
from folhacheck.llm.shared import sample_of

N = 4
HASHES = 3
#: Languages in one mask.
WIDTH = 64
UNKNOWN = "und"
GUESS = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


def word_grams(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of a text in lower case, in runs; only the ends of an n-gram may lie outside a word."""
    for codes in runs(f" {text.lower()} ", N - 1):
        letter = letters()[codes]
        inside = np.ones(max(0, len(codes) - N + 1), bool)
        for i in range(1, N - 1):
            inside &= letter[i:i + len(inside)]
        yield gram_hashes(np.where(letter, codes, np.uint32(32)), N)[inside]


@dataclass(frozen=True)
class LanguageFilters:
    """``tables[0][i]`` tells for bit position ``i`` which languages have it set: bit ``l`` for ``languages[l]``. Each table holds ``WIDTH`` languages."""

    languages: list[str]
    tables: list[np.ndarray]
    false_rate: np.ndarray

    @staticmethod
    def positions(grams: np.ndarray, bits: int) -> Iterator[np.ndarray]:
        for _ in range(HASHES):
            grams = mixed(grams + np.uint64(1))
            yield grams >> np.uint64(64 - bits)

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], bits: int = 19) -> LanguageFilters:
        """Filters of 2^``bits`` positions for each language, the first being the answer where nothing decides."""
        tables, rates, every = [], [], list(grams.values())
        for first in range(0, len(every), WIDTH):
            part = every[first:first + WIDTH]
            kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(t).bits >= len(part))
            table = np.zeros(1 << bits, kind)
            for bit, own in enumerate(part):
                for at in cls.positions(own, bits):
                    table[at] |= kind(1 << bit)
            tables.append(table)
            rates += [(table >> kind(b) & kind(1)).mean() ** HASHES for b in range(len(part))]
        return cls(list(grams), tables, np.array(rates))

    def guess(self, text: str | None) -> tuple[str, float]:
        """Language and score (its part of all languages' shares) of a whole text; ``und`` and 0 if it has no letter, or no language is known."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits, n = len(self.tables[0]).bit_length() - 1, 0
        hits = np.zeros(len(self.languages))
        for grams in word_grams(text):
            places = list(self.positions(grams, bits))
            masks = [np.bitwise_and.reduce([table[at] for at in places]) for table in self.tables]
            n += len(grams)
            hits += [np.count_nonzero(masks[b // WIDTH] & masks[b // WIDTH].dtype.type(1 << b % WIDTH)) for b in range(len(self.languages))]
        share = np.clip((hits - n * self.false_rate) / (1 - self.false_rate), 0, None)
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum()) if share.sum() else 0.0


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = 3000,
          grams: int = 20_000) -> LanguageFilters:
    """Build the filters from labelled documents.

    Uses about ``sample`` documents of each language and the ``grams`` most
    frequent n-grams of each, so what reaches the driver is bounded. Null
    labels and texts are ignored. Without any labelled text no language is known.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, texts in batch.groupby("lang")["text"]:
                found = np.concatenate([g for t in texts for g in word_grams(t)])
                values, times = np.unique(found, return_counts=True)
                yield pd.DataFrame({"lang": own, "gram": values.view(np.int64), "n": times})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).filter("text is not null")
    counts = (sample_of(rows, "key", "lang", sample).select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= grams).select("lang", "gram", "n").toPandas()
    order = top.groupby("lang")["n"].sum().sort_index().sort_values(ascending=False, kind="stable").index
    return LanguageFilters.build({own: top.loc[top["lang"] == own, "gram"].to_numpy().view(np.uint64) for own in order})


def guessed(filters: LanguageFilters, text: Column) -> Column:
    """Column (lang, score) for whole texts."""
    @F.pandas_udf(GUESS)
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.guess(t) for t in texts], columns=GUESS.names)

    return guess(text)

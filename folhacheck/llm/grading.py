"""Quality classifier: ordinal regression on graded ratings.

A text's hashed character n-grams share one weight vector; ordered thresholds
cut the resulting scale into grades (the cumulative-link model
P(grade > k) = logistic(w.x - threshold_k)). The model gives the expected
grade and the probability of reaching each grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folhacheck.llm.grams import gram_hashes, runs
from folhacheck.llm.shared import if_small, sample_of, saved

N = 3
BITS = 14
#: Extra features for how often a text repeats its own n-grams, one for each tenth.
VARIETY = 10
GRADED = T.StructType([T.StructField("expected_grade", T.DoubleType()), T.StructField("tails", T.ArrayType(T.DoubleType()))])


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values (of length 1 together) of a whole text; a null or empty text has none."""
    counts = np.zeros((1 << BITS) + VARIETY)
    for codes in runs(text or "", N - 1):
        counts[:1 << BITS] += np.bincount((gram_hashes(codes, N) >> np.uint64(64 - BITS)).astype(np.int64), minlength=1 << BITS)
    total = counts.sum()
    if not total:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    kinds = np.count_nonzero(counts)
    counts = np.sqrt(counts)
    counts /= np.sqrt(total)
    counts[(1 << BITS) + min(VARIETY - 1, int(VARIETY * kinds / min(total, 4000)))] = 1.0
    at = np.flatnonzero(counts)
    return at.astype(np.int32), counts[at].astype(np.float32)


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str | None) -> np.ndarray:
        """P(grade >= k) for k = 1 and up; it falls with k."""
        at, values = text_features(text)
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[at] @ values, -30, 30)))


def fit(ats: list[np.ndarray], values: list[np.ndarray], grades: np.ndarray, n_grades: int, steps: int = 150,
        rate: float = 0.1, decay: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by Adam over all rows; gaps between thresholds are kept positive through their logarithm."""
    row = np.repeat(np.arange(len(ats)), [len(a) for a in ats])
    at, value = np.concatenate(ats).astype(np.int64), np.concatenate(values)  # empty lists have no type of their own
    size = (1 << BITS) + VARIETY
    above = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(1e-3, 1 - 1e-3)
    first = np.log(1 / above - 1)
    p = np.concatenate([np.zeros(size), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    m, v = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        gaps = np.exp(p[size + 1:])
        cuts = p[size] + np.concatenate(([0.0], np.cumsum(gaps)))
        scale = np.bincount(row, p[at] * value, len(ats))
        # P(grade = k) is the difference of two neighbouring tails.
        tail = np.column_stack([np.ones(len(ats)), 1 / (1 + np.exp(cuts - scale[:, None])), np.zeros(len(ats))])
        slope = tail * (1 - tail)
        i = np.arange(len(ats))
        mass = np.maximum(tail[i, grades] - tail[i, grades + 1], 1e-9)
        d_scale = (slope[i, grades] - slope[i, grades + 1]) / mass / len(ats)
        d_cuts = np.array([(np.where(grades == k, slope[:, k + 1] / mass, 0) - np.where(grades == k + 1, slope[:, k + 1] / mass, 0)).mean()
                           for k in range(n_grades - 1)])
        up = np.concatenate([np.bincount(at, d_scale[row] * value, size) - decay * p[:size], [d_cuts.sum()],
                             gaps * np.cumsum(d_cuts[::-1])[::-1][1:]])
        m, v = 0.9 * m + 0.1 * up, 0.99 * v + 0.01 * up**2
        p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(p[:size], p[size] + np.concatenate(([0.0], np.cumsum(np.exp(p[size + 1:])))))


def learn(docs: DataFrame, ratings: DataFrame, n_grades: int, key: str = "doc_id", text: str = "text", grade: str = "grade",
          sample: int = 2000) -> OrdinalModel:
    """Fit the model to rated documents: ``ratings`` holds (``key``, ``grade``) with grades 0 to ``n_grades`` - 1.

    About ``sample`` documents of each grade are used, the bound on what is
    joined and brought to the driver (as hashed features). Null grades are
    ignored. Without rated documents every text is equally likely to have any grade.
    """
    chosen = saved(sample_of(ratings.select(F.col(key).alias("of"), F.col(grade).cast("int").alias("grade")).distinct(), "of", "grade", sample), "ratings")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_features(t) for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"].astype(str), "at": [a for a, _ in found], "value": [v for _, v in found], "grade": batch["grade"]})

    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(if_small(chosen), F.col("key") == F.col("of"))
            .select("key", "text", "grade").mapInPandas(measure, "key string, at array<int>, value array<float>, grade int")
            .toPandas().sort_values("key"))
    if rows.empty:
        reached = np.arange(1, n_grades) / n_grades
        return OrdinalModel(np.zeros((1 << BITS) + VARIETY), np.log(reached / (1 - reached)))
    return fit(list(rows["at"]), list(rows["value"]), rows["grade"].to_numpy(np.int64), n_grades)


def graded(model: OrdinalModel, text: Column) -> Column:
    """Column (expected_grade, tails) for whole texts; ``tails[k]`` is the probability of a grade above ``k``."""
    @F.pandas_udf(GRADED)
    def grade(texts: pd.Series) -> pd.DataFrame:
        tails = [model.tails(t) for t in texts]
        return pd.DataFrame({"expected_grade": [float(t.sum()) for t in tails], "tails": tails})

    return grade(text)

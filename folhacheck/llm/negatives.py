"""Hard negatives for contrastive training, found by scanning vectors one dimension at a time.

An anchor's positives are its best rows of the same label. Its hard negatives
are rows of other labels that score almost as well, but not so well that they
are likely mislabelled.

The scan holds a block of vectors by columns and reads these in the order of
the anchor's greatest components. After a few columns, the least and greatest
values of those still unread bound every candidate's score. Candidates that can
no longer enter the result drop out of the bitmap, so most are never read
whole, and the scores of the rest become exact with the last column.

Anchors are taken in portions of a fixed number. Each portion is sent to the
tasks that read the vectors, which stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folhacheck.llm.shared import saved

#: Anchors searched at a time; with 1,000 dimensions they take 160 MB of memory in a task.
PORTION = 20_000
#: Columns read between two looks at the bounds.
STEP = 16


def columns(vectors: pa.Array, dims: int, scale: int) -> np.ndarray:
    """A matrix of ``dims`` columns' values in units of 1 / ``scale``, rounded down, one column a row. Shorter vectors end in zeros."""
    at = vectors.offsets.to_numpy()[:, None]
    values = np.append(vectors.values.to_numpy(zero_copy_only=False).astype(np.float64), 0.0)
    place = at[:-1] + np.arange(dims)
    return np.ascontiguousarray(np.floor(values[np.where(place < at[1:], place, -1)] * scale).T)


def scan(anchor: np.ndarray, block: np.ndarray, least: np.ndarray, most: np.ndarray, alive: np.ndarray, low: float, high: float,
         best: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block that score between ``low`` and ``high``, with their exact scores.

    ``alive`` is the bitmap of candidates; ``least`` and ``most`` are the block's bounds
    by column. With ``best``, rows that can't be among that many best drop out too.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * least, anchor * most])[:, order]
    to_come = [np.append(np.cumsum(e[::-1])[::-1], 0.0) for e in (ends.min(axis=0), ends.max(axis=0))]
    rows = np.flatnonzero(alive)
    score = np.zeros(len(rows))
    for at in range(0, len(order), STEP):
        read = order[at:at + STEP]
        score += anchor[read] @ (block[read] if len(rows) == block.shape[1] else block[read[:, None], rows])
        below, above = (c[min(at + STEP, len(order))] for c in to_come)
        if best and len(rows) > best:
            low = max(low, np.partition(score, -best)[-best] + below)
        stays = (score + above >= low) & (score + below <= high)
        rows, score = rows[stays], score[stays]
    return rows, score


class Search:
    """The best rows of some score windows, kept while the blocks of a task pass by."""

    def __init__(self, windows: np.ndarray, keep: int) -> None:
        self.windows, self.keep = windows, keep
        self.found = [(np.array([]), np.array([], np.int64)) for _ in windows]

    def low(self) -> float:
        """The least score that can still enter any window's result."""
        return min(max(w[0], s[-1] if len(s) == self.keep else -np.inf) for w, (s, _) in zip(self.windows, self.found))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for i, (low, high) in enumerate(self.windows):
            fits = (scores >= low) & (scores <= high)
            if fits.any():
                s, k = np.append(self.found[i][0], scores[fits]), np.append(self.found[i][1], ids[fits])
                first = np.lexsort((k, -s))[:self.keep]
                self.found[i] = s[first], k[first]


def _searched(vectors: DataFrame, anchors: pd.DataFrame, matrix: np.ndarray, windows: list[np.ndarray], keep: int, same: bool, scale: int) -> DataFrame:
    """Rows (anchor, window, id, score): the best ``keep`` rows of every window among rows of the anchor's own or of other labels."""
    own_ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Search(w, keep) for w in windows]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, label = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            block = columns(batch.column(2), matrix.shape[1], scale)
            least, most = block.min(axis=1), block.max(axis=1)
            for i, search in enumerate(searches):
                if len(search.windows):
                    alive = (label == labels[i]) & (ids != own_ids[i]) if same else label != labels[i]
                    rows, scores = scan(matrix[i], block, least, most, alive, search.low(), search.windows[:, 1].max(), keep if same else None)
                    search.add(scores, ids[rows])
        out = [(i, w, int(k), int(s)) for i, search in enumerate(searches) for w, (scores, found) in enumerate(search.found) for s, k in zip(scores, found)]
        yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=["anchor", "window", "id", "score"]).astype("int64"), preserve_index=False)

    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return (vectors.mapInArrow(run, "anchor long, window long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= keep))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256,
                   key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` is a condition on the rows of ``vectors``. A score is the inner
    product of two vectors whose components are rounded down to whole multiples
    of 1 / ``scale``, counted in these units; it is exact below 2^53. For each of
    an anchor's ``positives`` best rows of its label, the ``negatives`` best rows of
    other labels are given that score between ``percent`` of the positive's score.
    Equal scores go by the smaller key.

    Rows with a null key, label or vector, or a component that is null or not
    finite, take no part. A row with the anchor's own key is no positive of it.
    Vectors of other lengths count as if they ended in zeros.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).filter(finite)
    rows = usable.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    asked = usable.filter(anchors).select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    portions = max(1, -(-asked.count() // PORTION))
    results = []
    for portion in range(portions):
        # About PORTION rows, whatever the size of the table.
        part = asked.filter(F.pmod(F.xxhash64("id"), F.lit(portions)) == portion).toArrow()
        facts = part.select(["id", "label"]).to_pandas()
        held = part["vector"].combine_chunks()
        matrix = columns(held, max([0, *np.diff(held.offsets.to_numpy())]), scale).T
        everything = [np.array([[-np.inf, np.inf]])] * len(facts)
        near = _searched(rows, facts, matrix, everything, positives, True, scale).select("anchor", "id", "score", "rank").toPandas().sort_values(["anchor", "rank"])
        windows = [np.empty((0, 2))] * len(facts)
        for anchor, of in near.groupby("anchor"):
            score = of["score"].to_numpy()
            windows[anchor] = np.stack([-(-score * percent[0] // 100), score * percent[1] // 100], axis=1).astype(float)
        near["window"] = near["rank"] - 1
        near["anchor_id"] = facts["id"].to_numpy()[near["anchor"]]
        found = _searched(rows, facts, matrix, windows, negatives, False, scale)
        results.append(_named(found, near))
    return reduce(DataFrame.unionByName, results)


def _named(found: DataFrame, near: pd.DataFrame) -> DataFrame:
    """Add the keys and scores of the anchors' positives, which the tasks know by number."""
    spark = found.sparkSession
    pairs = spark.createDataFrame(near[["anchor", "window", "anchor_id", "id", "score"]].astype("int64"),
                                  "anchor long, window long, anchor_id long, positive_id long, positive_score long")
    return saved(found.join(F.broadcast(pairs), ["anchor", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "hard-negatives")

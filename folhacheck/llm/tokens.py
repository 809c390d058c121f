"""Token counts of flat token files, found by scanning for separators.

A flat token file holds the token ids of many documents one after the other,
an end-of-document id behind each, and no index. The files are cut into
blocks. A task searches its block for the separator in one array operation; a
running pass over the blocks of a file then tells each block how many
documents lie before it and where the last separator was, which stitches the
documents that lie across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folhacheck.llm.shared import saved

BLOCK = "file string, start long, n long, n_ends long, first_end long, last_end long, lengths array<long>"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def block_facts(tokens: np.ndarray, start: int, separator: int) -> tuple:
    """Of a block whose first token is number ``start``: tokens, separators, the first and last one's places, and the
    lengths of the documents between separators."""
    ends = np.flatnonzero(tokens == separator)
    if not len(ends):
        return len(tokens), 0, None, None, []
    return len(tokens), len(ends), start + int(ends[0]), start + int(ends[-1]), (np.diff(ends) - 1).tolist()


def document_lengths(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22,
                     pattern: str = "*.bin") -> DataFrame:
    """Rows (file, position, n_tokens): the length of every document in the token files of a folder.

    ``position`` counts the documents of a file from 0. A separator right
    after another ends a document of 0 tokens. Tokens after the last separator
    are a last document if there are any. A file's last bytes that make no
    whole token are ignored. Empty files have no documents.
    """
    size = np.dtype(dtype).itemsize

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, n in zip(batch["path"], batch["start"], batch["n"]):
                system, inner = opened(path)
                with system.open_input_file(inner) as file:
                    tokens = np.frombuffer(file.read_at(n * size, start * size), dtype)
                facts = [(path, start, *block_facts(tokens, start, separator))]
                yield pd.DataFrame(facts, columns=[c.split()[0] for c in BLOCK.split(", ")]).astype({"first_end": "Int64", "last_end": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select(
        "path", F.floor(F.col("length") / size).alias("tokens")).filter("tokens > 0")
    starts = files.select("path", "tokens", F.explode(F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))).alias("start"))
    parts = starts.select("path", "start", F.least(F.lit(block_tokens), F.col("tokens") - F.col("start")).alias("n"))
    blocks = saved(parts.repartition("path", "start").mapInPandas(scan, BLOCK), "token-blocks")

    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # The running pass sees a few numbers a block; the lengths join it afterwards, so those of one large file stay spread out.
    passed = blocks.select("file", "start", F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("position"),
                           F.coalesce(F.last("last_end", ignorenulls=True).over(before), F.lit(-1)).alias("since"))
    placed = blocks.filter("n_ends > 0").join(passed, ["file", "start"])
    lengths = F.concat(F.array(F.col("first_end") - F.col("since") - 1), F.col("lengths"))
    ended = placed.select("file", "position", F.posexplode(lengths).alias("i", "n_tokens")).select(
        "file", (F.col("position") + F.col("i")).alias("position"), "n_tokens")
    rest = blocks.groupBy("file").agg(F.sum("n_ends").alias("position"), (F.sum("n") - F.coalesce(F.max("last_end"), F.lit(-1)) - 1).alias("n_tokens"))
    return ended.unionByName(rest.filter("n_tokens > 0"))

"""Prepare a corpus of documents for training a language model, one operator after the other.

``STAGES`` names the steps in order. Each takes (spark, docs, folder), where
``folder`` holds the other tables, and returns the documents it keeps with
their own columns; ``run`` writes every result to the shared folder and hands
it on. Documents may lack any value: a null text counts as empty, and each
document is treated by itself, also where ids repeat or are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhacheck.llm import decontamination, lines, mixing, secrets, simhash
from folhacheck.llm.shared import if_small, placed, saved

#: Lists of ids are sent to every task up to this many.
LISTED = 500_000


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date, where the documents have it, after their texts were changed."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that too many documents of a source share; drop depleted, short and repetitive documents."""
    return _measured(lines.clean(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group. Rows go by their place, so repeated and missing ids do no harm."""
    rows = placed(docs)
    groups = simhash.near_duplicates(rows, shingle=4, max_bits=4, key="row", text="doc.text")
    copies = saved(groups.filter("row != component_id").select("row"), "near-copies")
    return rows.join(if_small(copies, LISTED), "row", "left_anti").select("doc.*")


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a benchmark item. Rows go by their place, as for near duplicates."""
    rows = placed(docs)
    leaks = decontamination.contained_items(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), doc_key="row", doc_text="doc.text")
    leaking = saved(leaks.select("row").distinct(), "leaking-documents")
    return rows.join(if_small(leaking, LISTED), "row", "left_anti").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return _measured(docs.withColumn("text", secrets.redacted("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares."""
    return mixing.repeated(docs, mixing.ranked_weights(docs), mixing.word_count("text"), share=1.5, max_epochs=2.0)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("secret scan", redact_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs

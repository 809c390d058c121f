"""The text operators applied to a folder of tables, each with its production parameters.

Every function takes (spark, folder) and returns the operator's full result
over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folhacheck.llm import curves, decontamination, divergence, grading, language, lines, mixing, negatives, repeats, secrets, simhash, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source: weights 5, 2, 1 in turn, 150 % of all words, at most two epochs."""
    docs = _table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", "text", mixing.word_count("text").alias("size"))
    mixed = mixing.mix(sized, mixing.ranked_weights(docs), share=1.5, max_epochs=2.0, text="text")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source", "times")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items of which a document holds at least 80 % of the five-word shingles."""
    return decontamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, fingerprints linked at 4 or fewer differing bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Facts and verdict of every document by the quality rules on repeated words and lines shared within a source."""
    facts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = lines.judge(_table(spark, folder, "documents"))
    return judged.select(*facts, *[c for c in judged.columns if c not in facts])


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts by known format, a digest of those spans, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    count = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *count, F.sha2(secrets.listed(known), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def _part(key: str, parts: int) -> Column:
    """A fixed split of the documents: the CRC-32 of the id as text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the three quarters of them that are not held out."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.coalesce(_part("doc_id", 4) == 2, F.lit(False)))
    filters = language.learn(docs.filter("not held_out"))
    return (docs.select("doc_id", "held_out", language.guessed(filters, F.col("text")).alias("guess"))
            .select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of the four fifths of them that are not held out."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.coalesce(_part("doc_id", 5) == 0, F.lit(False)))
    labels = _table(spark, folder, "labels").filter(_part("doc_id", 5) != 0)
    model = toxicity.learn(docs.filter("not held_out"), labels)
    return (docs.select("doc_id", "held_out", toxicity.scored(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document and whether it is selected.

    The labels give three grades: 0 for poor text, 1 for good text that is
    toxic, 2 for good text that is not. A document is selected when it more
    likely than not reaches grade 1. A fifth of the documents is held out.
    """
    docs = _table(spark, folder, "documents").withColumn("held_out", F.coalesce(_part("doc_id", 5) == 0, F.lit(False)))
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    ratings = _table(spark, folder, "labels").filter(_part("doc_id", 5) != 0).select("doc_id", grade.alias("grade"))
    model = grading.learn(docs.filter("not held_out"), ratings, n_grades=3)
    return (docs.select("doc_id", "held_out", grading.graded(model, F.col("text")).alias("g"))
            .select("doc_id", "held_out", "g.expected_grade", F.col("g.tails")[0].alias("p_good"), F.col("g.tails")[1].alias("p_best"))
            .withColumn("selected", F.col("p_good") >= 0.5))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the bytes of passages of 400 bytes that occur again in any of them."""
    found = repeats.find_repeats(_table(spark, folder, "documents"), length=400)
    return found.select("doc_id", repeats.digest(F.col("text"), F.col("spans")).alias("d")).select("doc_id", "d.*")


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards of equally many rows, each a run of the curve over language, source and size."""
    cut = curves.shards(_table(spark, folder, "documents"), n=40)
    return cut.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabularies of each language's sources lie apart, and the 50 terms most typical of each source."""
    return divergence.source_divergence(_table(spark, folder, "documents"), min_docs=30, top=50)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Three hard negatives for each of the five nearest positives of every fiftieth vector.

    Every seventh label is moved on by one, so that rows with a wrong label are among them.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").withColumn("label", moved)
    return negatives.hard_negatives(vectors, anchors=F.col("vec_id") % 50 == 0)

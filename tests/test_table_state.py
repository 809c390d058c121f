"""Edits that rewrite only the files with changed rows."""

import os

from pyspark.sql import functions as F
from folhacheck.plans import edits as Ed

CONTENT = "ReferenceId long, ContentReferenceEnum int, Content string"


def names(df):
    return set(df.inputFiles())


def test_edit_without_changes_writes_no_row(spark, tmp_path):
    spark.createDataFrame([(1, 0, "a")], CONTENT).write.parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    state = Ed.write_contents(table, f"{tmp_path}/s", purged=spark.createDataFrame([(1,)], "Id long"))
    assert state.collect() == table.collect() and names(table) <= names(state)


def test_one_scan_finds_the_files_to_change(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, 0, "a"), (1, 1, "b"), (2, 0, "c"), (3, 1, "d"), (None, 1, "e"), (2, None, "f")], CONTENT).write.parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t").withColumn("_file", F.col("Content"))
    monkeypatch.setattr(Ed, "write_state", lambda table, path, touched, edit: touched(table))
    new = spark.createDataFrame([(2, "new", 0), (3, "new", 0)], "ReferenceId long, Content string, Old long")
    hit = Ed.write_contents(table, "", new, purged=spark.createDataFrame([(1,), (2,), (None,)], "Id long"))
    assert sorted(r[0] for r in hit.collect()) == ["b", "c", "f"]
    assert hit._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_tables_without_files_are_written_whole(spark, tmp_path):
    table = spark.createDataFrame([(1, 0, "a"), (1, 1, "b"), (2, 1, "c")], CONTENT)
    state = Ed.write_contents(table, f"{tmp_path}/s", purged=spark.createDataFrame([(1,)], "Id long"))
    assert sorted(map(tuple, state.collect())) == [(1, 0, "a"), (2, 1, "c")]
    everything = Ed.write_contents(state.filter("ReferenceId = 2"), f"{tmp_path}/none", purged=spark.createDataFrame([(2,)], "Id long"))
    assert everything.collect() == [] and everything.columns == table.columns

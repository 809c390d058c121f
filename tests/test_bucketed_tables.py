"""Events and documents in a database, bucketed by event id."""

import os
import uuid

import pytest
from folhacheck.plans.edits import write_contents


def test_state_of_a_partitioned_folder_keeps_its_partition_columns(spark, tmp_path):
    rows = [(1, 0, "a", 2025, 1, 8), (1, 1, "b", 2025, 1, 8), (2, 1, "c", 2024, 12, 47)]
    schema = "ReferenceId long, ContentReferenceEnum int, Content string, RelatedYear int, RelatedMonth int, EventTypeEnum int"
    spark.createDataFrame(rows, schema).write.partitionBy("RelatedYear", "RelatedMonth", "EventTypeEnum").parquet(f"{tmp_path}/t")
    state = write_contents(spark.read.parquet(f"{tmp_path}/t"), f"{tmp_path}/s", purged=spark.createDataFrame([(1,)], "Id long"))
    assert sorted(map(tuple, state.collect())) == [rows[0], rows[2]]

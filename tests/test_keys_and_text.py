"""Key operators and text helpers on small frames with odd rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from folhacheck.functions.text import format_ptbr, pad_left_keep
from folhacheck.operators.keys import (first_per_group, id_list, latest_per_key, suffix_join, with_group_size, with_near,
                                      with_group_size_and_sequence)


def test_latest_per_key_ties_and_null_dates(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("k", t, 1), ("k", t, 2), ("k", None, 9), ("j", None, 3), (None, t, 4)],
                               "K string, ClientReceivedDate timestamp_ntz, Id long")
    got = {r.K: r.Id for r in latest_per_key(df, ["K"]).collect()}
    assert got == {"k": 2, "j": 3, None: 4}


def test_first_per_group_null_keys_group(spark):
    df = spark.createDataFrame([(None, 5), (None, 3), ("a", 7)], "K string, Id long")
    assert sorted(r.Id for r in first_per_group(df, ["K"]).collect()) == [3, 7]


def test_id_list_ignores_blanks_repeats_and_words(spark):
    ids = sorted(r.Id for r in id_list(spark, " 5, 7 ,abc,, 5,-x, 12").collect())
    assert ids == [5, 7, 12]


def test_near_rows_include_every_match_of_any_integer_type(spark):
    rows = spark.range(-5000, 5000).selectExpr("nullif(id, 0) as a", "id % 7 = 0 as b")
    keys = spark.range(-500, 500).selectExpr("cast(id * 10 as int) as a", "true as b").union(spark.sql("select cast(null as int), true"))
    near = with_near(rows, keys, ["a", "b"])
    assert near.count() == 10000 and near.filter("b and a % 10 = 0 and not _near").isEmpty()
    assert near.filter("_near").count() < 200


def test_suffix_join(spark):
    left = spark.createDataFrame([(1, "242"), (2, " "), (3, "9")], "Id int, N string")
    right = spark.createDataFrame([("58439969000242",), ("00000000000009",)], "K string")
    got = sorted((r.Id, r.K) for r in suffix_join(left, "N", right, "K").collect())
    assert got == [(1, "58439969000242"), (3, "00000000000009")]


def test_pad_left_keep(spark):
    df = spark.createDataFrame([("242",), ("123456789012345",)], "s string")
    assert [r.p for r in df.select(pad_left_keep("s", 14).alias("p")).collect()] == ["00000000000242", "23456789012345"]


def test_format_ptbr(spark):
    df = spark.createDataFrame([(Decimal("1234567.505"),), (Decimal("0"),), (Decimal("-12.344"),)], "v decimal(18,3)")
    got = [r.t for r in df.select(format_ptbr("v", 2).alias("t")).collect()]
    assert got == ["1.234.567,51", "0,00", "-12,34"]
    assert df.select(format_ptbr(F.lit(1234567), 0).alias("t")).first().t == "1.234.567"


def _hot_groups(spark):
    # One group holds most rows; a null key forms its own group; ids are not in row order.
    rows = [("hot", 2025, (i * 7919) % 1000) for i in range(600)]
    rows += [("a", 2025, 5000 + i) for i in range(3)] + [(None, 2025, 7000), (None, 2025, 6999), ("b", None, 8000)]
    return spark.createDataFrame(rows, "K string, Y int, Id long")


def test_group_sequence_splits_a_hot_group_and_matches_brute_force(spark):
    df = _hot_groups(spark)
    got = with_group_size_and_sequence(df, ["K", "Y"], "Id", partitions=6).collect()
    assert len(got) == df.count()
    by_group = {}
    for r in df.collect():
        by_group.setdefault((r.K, r.Y), []).append(r.Id)
    want = {}
    for g, ids in by_group.items():
        for seq, i in enumerate(sorted(ids), 1):
            want[(g, i)] = (len(ids), seq)
    assert {((r.K, r.Y), r.Id): (r.GroupSize, r.Seq) for r in got} == want


def test_group_size_keeps_null_groups(spark):
    got = {(r.K, r.Id): r.GroupSize for r in with_group_size(_hot_groups(spark), ["K", "Y"]).collect()}
    assert got[("hot", 0)] == 600 and got[(None, 7000)] == 2 and got[("b", 8000)] == 1 and got[("a", 5001)] == 3

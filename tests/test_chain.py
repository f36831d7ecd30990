"""Chain match and its balanced join, against brute force."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from builders import raw_feed
from settlewise.operators import feeds
from settlewise.operators.joins import balanced_left_join


def _clean(spark, gl, tx, cms, gw):
    return (
        feeds.clean_ledger(raw_feed(spark, "gl_lines", gl)),
        feeds.clean_transactions(raw_feed(spark, "txn_log", tx)),
        feeds.clean_cms(raw_feed(spark, "cms_postings", cms)),
        feeds.type_checkout(raw_feed(spark, "gateway_actions", gw)),
    )


def test_balanced_join_equals_plain_left_join_with_hot_keys(spark):
    left = spark.createDataFrame(
        [(i, k) for i, k in enumerate(["hot", "hot", "cold", "none", "", None, "hot2"])], "lid int, lk string"
    )
    right_rows = [(100 + i, "hot") for i in range(57)] + [(200 + i, "hot2") for i in range(9)] + [(300, "cold"), (301, ""), (302, None)]
    right = spark.createDataFrame(right_rows, "rid int, rk string")
    got = balanced_left_join(left, right, "lk", "rk", "rid", rows_per_bucket=4)
    want = left.join(right.filter(F.col("rk") != ""), (F.col("lk") == F.col("rk")), "left")
    assert sorted(got.select("lid", "rid").collect()) == sorted(want.select("lid", "rid").collect())


def test_looking_for_hot_keys_shuffles_neither_side(spark, capsys):
    left = spark.range(9).selectExpr("id as lid", "cast(id % 3 as string) as lk")
    right = spark.range(9).selectExpr("id as rid", "cast(id % 4 as string) as rk")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        balanced_left_join(left, right, "lk", "rk", "rid").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 2

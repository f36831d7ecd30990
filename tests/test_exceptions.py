"""Exception lists, wide exports and separate runs, on rows made up for the tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from settlewise.operators import presence, reports
from settlewise.operators.components import connected_components
from settlewise.operators.quality import duplicate_rows
from settlewise.plans import jobs, queries
from settlewise.sources.tables import MissingColumnsError


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_name string, feed string, content binary")


def test_settlement_breaks_name_the_feeds_that_do_not_cancel_the_ledger(spark):
    rows = [("agree", 4, -5, 5, 5, 5), ("two", 4, -5, 5, 6, -5), ("three feeds", 3, -5, 1, 1, 0), ("", 4, -5, 1, 1, 1)]
    labelled = spark.createDataFrame(
        [(k, n, *map(Decimal, amounts)) for k, n, *amounts in rows],
        "match_key string, available_count int, " + ", ".join(f"{c} decimal(20,4)" for c in presence.AMOUNT_COLUMNS),
    )
    found = presence.settlement_breaks(labelled).collect()
    assert [(r.match_key, r.differing_feeds) for r in found] == [("two", ["Transactions", "CMS"])]


def test_payment_age_counts_days_to_the_report_date(spark):
    day = datetime.date(2024, 9, 30)
    rows = [("a", 5, 0, day), ("b", 0, 5, datetime.date(2024, 9, 1)), ("c", 5, 5, day), ("d", 5, 0, None), ("e", 5, 0, datetime.date(2024, 10, 2))]
    payments = spark.createDataFrame(
        [(k, k, "EUR", Decimal(c), Decimal(r), Decimal(c - r), d) for k, c, r, d in rows],
        "reference string, payment_id string, currency_symbol string, capture_amount decimal(20,4), refund_amount decimal(20,4), "
        "net_amount decimal(20,4), latest_action_date date",
    )
    found = {r.reference: (r.exception, r.age_days) for r in reports.payment_age(payments, day).collect()}
    capture, refund = "Unmatched Capture", "Unmatched Refund"
    assert found == {"a": (capture, 0), "b": (refund, 29), "d": (capture, None), "e": (capture, -2)}


def test_every_file_without_its_columns_is_named(spark, tmp_path):
    files = _files(spark, [(f"{i}.txt", "cms", b"TARGET_NUMBER\tother\nx\ty") for i in range(30)])
    with pytest.raises(MissingColumnsError) as stopped:
        jobs.land_delimited(files, str(tmp_path))
    assert all(f"{i}.txt lacks" in str(stopped.value) for i in range(30)) and "other" in str(stopped.value)


def test_results_of_two_runs_stay_readable(spark, small_dir):
    first = queries.scan_delimited(spark, small_dir)
    second = queries.scan_delimited(spark, small_dir)
    assert first.exceptAll(second).isEmpty() and first.count() == second.count() > 0


def test_a_hot_repeated_key_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 200_000, 1, 8).selectExpr("id as row_id", "if(id % 2 = 0, '', string(id div 4)) as ref")
        found = duplicate_rows(rows, "ref")
        assert len(found.collect()) == 200_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_connected_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}

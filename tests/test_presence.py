"""Presence match: edge cases and invariants."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from builders import raw_feed
from settlewise.operators import presence
from settlewise.plans import queries


def _feeds(spark, gl=(), gw=(), tx=(), cms=()):
    return (
        raw_feed(spark, "gl_lines", list(gl)),
        raw_feed(spark, "gateway_actions", list(gw)),
        raw_feed(spark, "txn_log", list(tx)),
        raw_feed(spark, "cms_postings", list(cms)),
    )


def test_declined_only_key_is_present_with_zero_amount(spark):
    gw = [{"reference": "401-T-5 ", "payment_id": "p", "action_type": "Capture", "response_description": "Declined",
           "amount": "10", "action_date_utc": "2024-08-01"}]
    union = presence.union_raw_feeds(*_feeds(spark, gw=gw), with_details=False)
    row = presence.reconcile_presence(union).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.match_key, r.checkout, r.gl, r.checkout_amount) == ("401-T-5", 1, 0, 0)
    assert r.match_status == "Completely Not Matched - Available only in Checkout"


def test_partial_label_lists_feeds_in_order(spark):
    tx = [{"contract_number": "K1", "amount": "1"}]
    cms = [{"target_number": " K1", "settl_amount": "2"}]
    union = presence.union_raw_feeds(*_feeds(spark, tx=tx, cms=cms), with_details=False)
    r = presence.reconcile_presence(union).first()
    assert r.match_status == "Partial Match - Available in Transactions and CMS but Not Available in GL and Checkout"
    assert (r.transactions_amount, r.cms_amount, r.available_count) == (Decimal("1"), Decimal("2"), 2)


def test_all_feeds_empty(spark):
    union = presence.union_raw_feeds(*_feeds(spark))
    total = presence.source_grand_total(union).collect()
    assert [(r.report_name, r.rows, r.total_amount, r.unique_recon_keys) for r in total] == [("Grand Total", 0, 0, 0)]
    matrix = presence.match_matrix(union)
    assert presence.pairwise_match_summary(matrix).count() == 6
    cov = presence.source_coverage(matrix).collect()
    assert [(r.report_name, r.available_count) for r in cov] == [("GL", 0), ("Checkout", 0), ("Transactions", 0), ("CMS", 0)]
    assert presence.match_summary(presence.reconcile_presence(union)).first().total_keys == 0


def test_invariants_on_small_tables(spark, small_dir):
    labelled = queries.reconcile_presence(spark, small_dir).cache()
    summary = presence.match_summary(labelled).first()
    assert summary.matched_all + summary.partial_matches + summary.completely_not_matched == summary.total_keys
    assert summary.total_keys == labelled.count()
    pairs = {(r.left_feed, r.right_feed): r for r in presence.pairwise_match_summary(labelled).collect()}
    coverage = {r.report_name: r.available_count for r in presence.source_coverage(labelled).collect()}
    for (left, right), r in pairs.items():
        assert r.in_both + r.only_left == coverage[left]
        assert r.in_both + r.only_right == coverage[right]
    union = queries.union_feeds(spark, small_dir)
    totals = {r.report_group: r.t for r in union.groupBy("report_group").agg(F.sum("amount").alias("t")).collect()}
    sums = labelled.agg(*[F.sum(f"{f.column}_amount").alias(f.group) for f in presence.FEEDS]).first().asDict()
    for group, t in totals.items():
        assert sums[group] == t


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    union = queries._union(spark, small_dir, with_details=False)
    a = sorted(presence.reconcile_presence(union).collect())
    b = sorted(presence.reconcile_presence(union.repartition(13, "report_group")).collect())
    assert a == b


def test_approx_counts_within_five_percent(spark, small_dir):
    exact = {r.report_name: r.available_count for r in queries.source_coverage(spark, small_dir).collect()}
    for r in queries.approx_feed_key_counts(spark, small_dir).collect():
        assert abs(r.approx_keys - exact[r.report_name]) <= 0.05 * exact[r.report_name]
    exact_keys = {r.report_name: r.unique_recon_keys for r in queries.source_totals(spark, small_dir).collect()}
    for r in queries.approx_source_totals(spark, small_dir).collect():
        assert abs(r.approx_unique_recon_keys - exact_keys[r.report_name]) <= 0.05 * exact_keys[r.report_name]


def test_plan_has_two_exchanges_and_no_python(spark, small_dir):
    """Ledger dedup (limited to one row per key before its shuffle) and the match aggregate."""
    df = presence.reconcile_presence(queries._union(spark, small_dir, with_details=False))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

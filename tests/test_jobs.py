"""Bundle jobs: tables hold the query rows, reruns replace, stage tables keep their types."""

from __future__ import annotations

import collections
import os
import tempfile

from settlewise.operators import feeds
from settlewise.plans import jobs, queries
from settlewise.sources import bundles
from settlewise.sources.tables import read_feed


def _counts(df):
    return {r.table: r.rows for r in df.collect()}


def test_cms_job_writes_five_tables_and_rerun_replaces(spark, small_dir):
    out = tempfile.mkdtemp(prefix="settlewise-bundle-")
    raw = read_feed(spark, small_dir, "cms_postings")
    first = _counts(jobs.run_cms_job(raw, out))
    assert set(first) == {"summary", "by_transaction_type", "daily_summary", "duplicate_targets", "clean_data"}
    assert first["clean_data"] == raw.count()
    assert first["duplicate_targets"] == queries.duplicate_targets(spark, small_dir).count()
    assert first["summary"] == 1
    again = _counts(jobs.run_cms_job(raw, out))
    assert again == first
    assert bundles.read_table(spark, out, "clean_data").count() == first["clean_data"]


def test_checkout_job_tables_match_queries(spark, small_dir):
    out = tempfile.mkdtemp(prefix="settlewise-bundle-")
    written = _counts(jobs.run_checkout_job(read_feed(spark, small_dir, "gateway_actions"), out))
    assert len(written) == 8
    assert written["payment_recon"] == queries.payment_recon(spark, small_dir).count()
    assert written["unmatched_captures"] == queries.unmatched_captures(spark, small_dir).count()
    assert written["daily_summary"] == queries.checkout_daily(spark, small_dir).count()


def test_stage_table_round_trip_keeps_types_and_rows(spark, small_dir):
    clean = feeds.clean_checkout(read_feed(spark, small_dir, "gateway_actions"))
    staged = jobs.stage_clean_data(clean, tempfile.mkdtemp(prefix="settlewise-stage-"))
    assert [(f.name, f.dataType) for f in staged.schema] == [(f.name, f.dataType) for f in clean.schema]
    assert collections.Counter(staged.collect()) == collections.Counter(clean.collect())


def test_presence_bundle_counts(spark, small_dir):
    out = tempfile.mkdtemp(prefix="settlewise-bundle-")
    raws = [read_feed(spark, small_dir, n) for n in ("gl_lines", "gateway_actions", "txn_log", "cms_postings")]
    written = _counts(jobs.run_presence_job(*raws, out))
    assert len(written) == 9
    keys = written["match_status_all"]
    assert written["matched_all"] + written["partial_matches"] + written["completely_not_matched"] == keys
    assert written["source_coverage"] == 4 and written["pairwise_summary"] == 6
    summary = bundles.read_table(spark, out, "summary").collect()
    assert summary[-1].report_name == "Grand Total"


def test_missing_action_date_column_stops_the_gateway_job(spark, small_dir):
    import pytest

    from settlewise.sources.tables import MissingColumnsError

    raw = read_feed(spark, small_dir, "gateway_actions").drop("action_date_utc")
    with pytest.raises(MissingColumnsError) as err:
        jobs.run_checkout_job(raw, os.path.join(tempfile.mkdtemp(prefix="settlewise-bundle-"), "x"))
    assert "action_date_utc" in str(err.value) and "reference" in str(err.value)


def test_ledger_and_transaction_jobs_match_queries(spark, small_dir):
    out = tempfile.mkdtemp(prefix="settlewise-bundle-")
    ledger = _counts(jobs.run_ledger_job(read_feed(spark, small_dir, "gl_lines"), os.path.join(out, "gl")))
    assert ledger == {"summary": 1, "by_source": queries.gl_by_source(spark, small_dir).count(),
                      "clean_data": queries.clean_ledger(spark, small_dir).count()}
    txn = _counts(jobs.run_transaction_job(read_feed(spark, small_dir, "txn_log"), os.path.join(out, "tx")))
    split = queries.posting_split(spark, small_dir)
    assert txn["posted"] == split.filter("posting_status = 'Posted'").count()
    assert txn["not_posted"] == split.filter("posting_status = 'Not Posted'").count()
    assert txn["duplicate_way4ref"] == queries.duplicate_way4_ref(spark, small_dir).count()
    assert len(txn) == 10


def test_ordered_report_puts_grand_total_last(spark, small_dir):
    rows = [r.report_name for r in queries.ordered_report(spark, small_dir).collect()]
    assert rows[-1] == "Grand Total" and rows[:-1] == sorted(rows[:-1])


def test_stacked_feeds_lie_in_order_over_files_and_are_cleaned_once(spark, small_dir, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(jobs, "ROWS_PER_FILE", 100)
    out = tempfile.mkdtemp(prefix="settlewise-bundle-")
    raws = [read_feed(spark, small_dir, n) for n in ("gl_lines", "gateway_actions", "txn_log", "cms_postings")]
    cleaned = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(row_id):
        cleaned.add(1)
        return row_id

    raws[3] = raws[3].withColumn("target_number", F.concat("target_number", F.substring(counted("row_id").cast("string"), 1, 0)))
    jobs.run_presence_job(*raws, out)
    assert cleaned.value == raws[3].count()
    files = sorted(f for f in os.listdir(os.path.join(out, "all_clean_data")) if f.endswith(".parquet"))
    rows = [tuple(r) for f in files for r in spark.read.parquet(os.path.join(out, "all_clean_data", f)).select("report_name", "source_row_id").collect()]
    assert rows == sorted(rows) and len(files) > 8

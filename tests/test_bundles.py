"""Published runs: reruns replace what readers get, stopped runs are never read, earlier ones stay readable."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from settlewise.plans import queries
from settlewise.sources import bundles


@pytest.fixture
def tables(small_dir, tmp_path):
    """A copy of the posted settlements, so that a test may change them."""
    shutil.copyfile(f"{small_dir}/cms_postings.parquet", tmp_path / "cms_postings.parquet")
    return str(tmp_path)


def test_a_rerun_replaces_the_current_run_and_earlier_ones_stay(spark, tables):
    source = queries._source(spark, tables, queries.CMS)
    assert bundles.current_run(spark, "cms", source) is None
    written = {r.table: r.rows for r in queries.cms_report(spark, tables).collect()}
    first = bundles.current_run(spark, "cms", source)
    earlier = bundles.read_table(spark, first, "clean_data")
    queries.cms_report(spark, tables)
    second = bundles.current_run(spark, "cms", source)
    assert second not in (None, first) and second == bundles.current_run(spark, "cms")
    assert earlier.count() == bundles.read_table(spark, second, "clean_data").count() == written["clean_data"]


def test_a_stopped_run_is_never_read(spark, tables):
    source = queries._source(spark, tables, queries.CMS)

    def stopped(run):
        bundles.write_table(spark.range(3), run, "clean_data")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        queries._publish_run(spark, tables, "cms", (queries.CMS,), stopped)
    assert bundles.current_run(spark, "cms", source) is None


def test_the_chain_reads_the_feed_jobs_rows_and_notices_new_input(spark, tables):
    queries.cms_report(spark, tables)
    run = bundles.current_run(spark, "cms", queries._source(spark, tables, queries.CMS))
    assert queries._staged_feed(spark, tables, "cms") == run
    raw = spark.read.parquet(f"{tables}/cms_postings.parquet").limit(5).toPandas()
    raw.to_parquet(f"{tables}/cms_postings.parquet")
    fresh = queries._staged_feed(spark, tables, "cms")
    assert fresh != run and bundles.read_table(spark, fresh, "clean_data").count() == 5


def test_tables_written_together_are_ordered_whole_and_may_be_empty(spark, tmp_path):
    df = spark.range(1000, 0, -1).selectExpr("id", "id % 3 as rest")
    takes = {"everything": F.lit(True), "threes": F.col("rest") == 0, "nothing": F.col("rest") > 5}
    rows = bundles.write_tables_together(df, str(tmp_path), takes, [F.col("id").asc_nulls_last()])
    assert rows == {"everything": 1000, "threes": 333, "nothing": 0}
    for name, expected in (("everything", range(1, 1001)), ("threes", range(3, 1000, 3)), ("nothing", [])):
        assert bundles.read_table(spark, str(tmp_path), name).columns == ["id", "rest"]
        files = sorted(tmp_path.glob(f"*{name}/*.parquet"))
        assert [r.id for f in files for r in spark.read.parquet(str(f)).collect()] == list(expected)


def test_the_chain_sorts_its_wide_rows_once_for_all_tables(spark, small_dir, monkeypatch):
    sorted_alone, write = [], bundles.write_table

    def noted(df, bundle_dir, table, order_by=None, **more):
        if order_by:
            sorted_alone.append(table)
        return write(df, bundle_dir, table, order_by, **more)

    monkeypatch.setattr(bundles, "write_table", noted)
    full = queries.reconcile_chain(spark, small_dir)
    run = bundles.current_run(spark, "chain")
    parts = [bundles.read_table(spark, run, name) for name in ("fully_matched", "partial_not_matched")]
    assert sorted_alone == [] and parts[0].columns == full.columns
    assert full.exceptAll(parts[0].unionByName(parts[1])).isEmpty() and sum(p.count() for p in parts) == full.count()

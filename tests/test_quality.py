"""Row-quality operators on hand-built rows."""

from __future__ import annotations

from decimal import Decimal

from builders import raw_feed
from settlewise.operators import feeds
from settlewise.operators.quality import drop_total_rows, duplicate_rows


def test_missing_tokens_read_as_null(spark):
    df = raw_feed(spark, "cms_postings", [{"trans_type": "NA"}, {"trans_type": " NA"}, {"trans_type": "null"}])
    assert [r.trans_type for r in df.orderBy("row_id").collect()] == [None, " NA", None]


def test_drop_total_rows_only_exact_total(spark):
    rows = [{"invoice_description": v} for v in ("Total", "total", "Total ", " Total", None)]
    kept = drop_total_rows(raw_feed(spark, "gl_lines", rows))
    assert sorted(r.row_id for r in kept.collect()) == [2, 3, 4, 5]


def test_dedup_keeps_lowest_row_id_under_any_partitioning(spark):
    base = {"account": "1001", "description": "401-T-00000001::a", "credit": "5", "gl_date": "2024-07-01"}
    rows = [dict(base, debit="20", row_id=9), dict(base, debit="10", row_id=3), dict(base, debit="30", row_id=7)]
    raw = raw_feed(spark, "gl_lines", rows)
    for parts in (1, 3, 8):
        clean = feeds.clean_ledger(raw.repartition(parts))
        got = clean.collect()
        assert [(r.row_id, r.debit) for r in got] == [(3, Decimal("10.0000"))]


def test_dedup_is_idempotent(spark, small_dir):
    from settlewise.operators.quality import dedup_keep_first
    from settlewise.sources.tables import read_feed

    typed = feeds.type_ledger(feeds.ledger_without_blank_and_footer_rows(read_feed(spark, small_dir, "gl_lines")))
    once = dedup_keep_first(typed, feeds.LEDGER_DEDUP_KEY)
    twice = dedup_keep_first(once, feeds.LEDGER_DEDUP_KEY)
    assert sorted(once.select("row_id").collect()) == sorted(twice.select("row_id").collect())


def test_duplicate_rows_keeps_every_copy_blank_included(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, ""), (5, "")], "row_id int, k string")
    got = sorted((r.row_id, r.copies) for r in duplicate_rows(df, "k").collect())
    assert got == [(1, 2), (2, 2), (4, 2), (5, 2)]

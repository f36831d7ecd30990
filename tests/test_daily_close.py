"""The daily close gives the same figures however arrivals are grouped, and closed days never change."""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

from builders import raw_feed
from settlewise.streaming import daily_close, jobs

START = datetime.datetime(2024, 8, 1)


def _rows(hours: list[tuple[int, int | None]]):
    """Made-up captures: hours from the start until received, and the day of August of the action (None: undated)."""
    return [
        {
            "row_id": i, "reference": f"ref-{i}", "payment_id": f"pay-{i}", "action_id": f"act-{i}", "action_type": "Capture",
            "response_description": "Approved", "amount": str(i), "received_at": START + datetime.timedelta(hours=received),
            "action_date_utc": None if day is None else f"2024-08-{day:02d} 10:00:00",
        }
        for i, (received, day) in enumerate(hours, start=1)
    ]


def _run(spark, batches, out):
    """Land one file after the other and run the stream after each, resuming from saved progress."""
    for n, rows in enumerate(batches):
        raw = raw_feed(spark, "gateway_actions", rows)
        raw.coalesce(1).write.parquet(os.path.join(out, "landing", str(n)))
        source = jobs.arriving(spark, os.path.join(out, "landing", "*"), raw.schema)
        jobs.run_to_end(daily_close.start_daily_close(source, os.path.join(out, "tables"), os.path.join(out, "progress")))
        yield {r.action_date and r.action_date.day: tuple(r)[1:] for r in daily_close.day_figures(spark, os.path.join(out, "tables")).collect()}


def test_grouping_of_arrivals_does_not_matter_and_closed_days_stand(spark):
    # Day 1 closes 48 hours after the start: received at that moment is on time, an hour later is not.
    rows = _rows([(11, 1), (30, 2), (48, 1), (48, 1), (49, 1), (60, None), (72, 2), (73, 2), (80, 3), (200, 3)])
    want = {
        1: (3, Decimal(8), 1, Decimal(5)), 2: (2, Decimal(9), 1, Decimal(8)),
        3: (1, Decimal(9), 1, Decimal(10)), None: (0, Decimal(0), 1, Decimal(6)),
    }
    for cuts in ([0, 10], [0, 3, 5, 8, 10], [0, 1, 4, 9, 10]):
        out = tempfile.mkdtemp(prefix="settlewise-close-")
        *_, last = _run(spark, [rows[a:b] for a, b in zip(cuts, cuts[1:])], out)
        assert last == want
        closed = spark.read.parquet(os.path.join(out, "tables", daily_close.CLOSED_DAYS)).collect()
        assert sorted((r.action_date.day, r.closed_rows) for r in closed) == [(1, 3), (2, 2), (3, 1)]


def test_action_out_of_order_leaves_a_written_day_alone(spark):
    rows = _rows([(11, 1), (49, 2), (12, 1)])
    first, second = _run(spark, [rows[:2], rows[2:]], tempfile.mkdtemp(prefix="settlewise-close-"))
    assert first[1] == (1, Decimal(1), 0, Decimal(0))
    assert second[1] == (1, Decimal(1), 1, Decimal(3))


def test_replayed_batch_books_nothing_twice(spark):
    out = tempfile.mkdtemp(prefix="settlewise-close-")
    typed = daily_close.feeds.type_checkout(raw_feed(spark, "gateway_actions", _rows([(11, 1), (49, 1), (50, 2)])))
    for _ in range(2):
        daily_close.close_batch(typed, 0, out)
    days = {r.action_date.day: tuple(r)[1:] for r in daily_close.day_figures(spark, out).collect()}
    assert days == {1: (1, Decimal(1), 1, Decimal(2)), 2: (1, Decimal(3), 0, Decimal(0))}

"""Streams end equal to the batch reports, across micro-batches and restarts."""

from __future__ import annotations

import collections
import datetime
from decimal import Decimal
import os
import tempfile

from builders import raw_feed
from settlewise.operators import feeds, reports
from settlewise.streaming import jobs
from settlewise.streaming.upsert import read_upserted


def _gw_rows(start: int, n: int, late_day: str | None = None):
    rows = []
    for i in range(start, start + n):
        day = late_day or f"2024-08-{1 + i % 5:02d}"
        rows.append({
            "row_id": i,
            "reference": f"401-T-{i % 7:08d} " if i % 11 else None,
            "payment_id": f"pay_{i % 13}",
            "action_id": None if i % 17 == 0 else f"act_{i}",
            "action_type": ("Capture", "Refund", "Authorisation")[i % 3],
            "response_description": "Approved" if i % 4 else "Declined",
            "currency_symbol": ("USD", "EUR")[i % 2],
            "amount": str(-5 if i % 19 == 0 else i),
            "action_date_utc": "pending" if i % 23 == 0 else f"{day} 0{i % 10}:00:00",
        })
    return rows


def _land(spark, folder: str, name: str, rows):
    raw_feed(spark, "gateway_actions", rows).write.parquet(os.path.join(folder, name))


def _sorted(df, cols):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def test_daily_and_payment_streams_match_batch_after_restart(spark):
    base = tempfile.mkdtemp(prefix="settlewise-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    all_rows = []
    for part in range(3):
        rows = _gw_rows(part * 40, 40)
        all_rows += rows
        _land(spark, landing, f"part{part}", rows)
    schema = raw_feed(spark, "gateway_actions", all_rows[:1]).schema
    daily_dir, daily_ck = os.path.join(base, "daily"), os.path.join(base, "daily_ck")
    pay_dir, pay_ck = os.path.join(base, "pay"), os.path.join(base, "pay_ck")

    def run():
        src = jobs.arriving(spark, landing + "/*", schema, max_files_per_trigger=1)
        jobs.run_to_end(jobs.checkout_daily_stream(src, daily_dir, daily_ck))
        src = jobs.arriving(spark, landing + "/*", schema, max_files_per_trigger=1)
        jobs.run_to_end(jobs.payment_recon_stream(src, pay_dir, pay_ck))

    def check():
        typed = feeds.type_checkout(raw_feed(spark, "gateway_actions", all_rows))
        cols = ["action_date", "action_count", "capture_amount", "refund_amount", "net_amount"]
        assert _sorted(read_upserted(spark, daily_dir), cols) == _sorted(reports.checkout_daily(typed), cols)
        pcols = list(reports.PAYMENT_RECON_COLUMNS)
        assert _sorted(read_upserted(spark, pay_dir), pcols) == _sorted(reports.payment_recon(typed), pcols)

    run()
    check()
    # A restart with nothing new changes nothing.
    run()
    check()
    # Late rows for days and payments already reported, then a restart.
    late = _gw_rows(500, 25, late_day="2024-08-02")
    all_rows += late
    _land(spark, landing, "part_late", late)
    run()
    check()


def test_presence_stream_matches_batch_with_late_lower_row_id(spark):
    from settlewise.operators import presence
    from settlewise.streaming import presence as stream_presence

    base = tempfile.mkdtemp(prefix="settlewise-presence-")
    dirs = {n: os.path.join(base, n) for n in ("gl_lines", "gateway_actions", "txn_log", "cms_postings")}
    ledger_line = {"account": "1", "description": "401-T-00000001::first", "credit": "5", "gl_date": "2024-07-01"}
    gl_parts = [
        [dict(ledger_line, row_id=10, debit="7"), {"row_id": 11, "account": "2", "description": "401-T-00000002::x", "debit": "3"}],
        # Same line exported again with a lower row_id and another reference after the prefix.
        [dict(ledger_line, row_id=4, description="401-T-00000001-9::late", debit="1"), {"row_id": 12, "invoice_description": "Total"}],
        [{"row_id": 13}],
    ]
    gw_parts = [[{"row_id": 1, "reference": "401-T-00000001 ", "payment_id": "p", "action_type": "Capture",
                  "response_description": "Approved", "amount": "5"}],
                [{"row_id": 2, "reference": None, "payment_id": "q", "action_type": "Refund", "amount": "1"}]]
    tx_parts = [[{"row_id": 1, "contract_number": "401-T-00000002", "amount": "3"}], [{"row_id": 2, "contract_number": " 401-T-00000001-9", "amount": "x"}]]
    cms_parts = [[{"row_id": 1, "target_number": "401-T-00000003", "settl_amount": '"1,000.00"'}]]
    parts = {"gl_lines": gl_parts, "gateway_actions": gw_parts, "txn_log": tx_parts, "cms_postings": cms_parts}
    for name, chunks in parts.items():
        for i, rows in enumerate(chunks):
            raw_feed(spark, name, rows).write.parquet(os.path.join(dirs[name], f"part{i}"))
    schemas = {n: raw_feed(spark, n, [{}]).schema for n in parts}

    def src(name):
        return jobs.arriving(spark, dirs[name] + "/*", schemas[name], max_files_per_trigger=1)

    table, ck = os.path.join(base, "table"), os.path.join(base, "ck")
    jobs.run_to_end(stream_presence.start_ledger_deltas(src("gl_lines"), table + "_d", ck + "_d"))
    deltas = spark.readStream.schema(stream_presence.LEDGER_DELTA_SCHEMA).parquet(table + "_d")
    changes = stream_presence.presence_changes(deltas, src("gateway_actions"), src("txn_log"), src("cms_postings"))
    jobs.run_to_end(stream_presence.start_presence(changes, table, ck))
    # Memory must not grow with the number of keys, so neither query keeps state.
    assert not any(os.path.exists(os.path.join(progress, "state")) for progress in (ck, ck + "_d"))

    batch_union = presence.union_raw_feeds(*[raw_feed(spark, n, [r for chunk in parts[n] for r in chunk]) for n in parts], with_details=False)
    cols = list(presence.LABELLED_COLUMNS)
    want = _sorted(presence.reconcile_presence(batch_union), cols)
    got = _sorted(read_upserted(spark, table), cols)
    assert got == want
    # The late line with the lower row_id displaced the first: debit 1 - credit 5, not 7 - 5.
    first = [r for r in read_upserted(spark, table).collect() if r.match_key == "401-T-00000001"][0]
    assert (first.gl, first.checkout, first.gl_amount) == (1, 1, Decimal("-4"))


def test_upsert_survives_a_stopped_write_and_a_replay_and_null_keys_are_keys(spark):
    from settlewise.streaming.upsert import upsert

    table = os.path.join(tempfile.mkdtemp(prefix="settlewise-upsert-"), "t")
    first = spark.createDataFrame([(None, 1), ("2024-08-01", 2), ("2024-08-02", 3)], "day string, n int")
    upsert(first, 0, table, ["day"])
    change = spark.createDataFrame([(None, 10), ("2024-08-02", 30), ("2024-08-03", 4)], "day string, n int")
    # What a write leaves behind that stops before its files are moved in place.
    os.makedirs(os.path.join(table, "_batch=1", "_temporary", "0"))
    assert sorted(r.n for r in read_upserted(spark, table).collect()) == [1, 2, 3]
    upsert(change, 1, table, ["day"])
    upsert(change, 1, table, ["day"])  # a replayed batch
    got = collections.Counter(tuple(r) for r in read_upserted(spark, table).select("day", "n").collect())
    assert got == collections.Counter([(None, 10), ("2024-08-01", 2), ("2024-08-02", 30), ("2024-08-03", 4)])


def test_a_late_posting_withdraws_the_alert_and_restarts_repeat_nothing(spark):
    from settlewise.streaming import alerts

    base = tempfile.mkdtemp(prefix="settlewise-alerts-")
    capture = {"action_type": "Capture", "response_description": "Approved", "amount": "5", "action_date_utc": "2024-08-10 12:00:00"}
    captures = [dict(capture, row_id=i, reference=r) for i, r in enumerate(["edge", "late", "never", "far", "never", None])]
    captures.append(dict(capture, row_id=9, reference="never", action_date_utc="2024-09-30 00:00:00"))
    # Exactly seven days later still counts, a minute more does not.
    postings = [("edge", "17/08/24 12:00"), ("far", "17/08/24 12:01"), ("far", "3/08/24 11:59"), ("never", "pending")]
    arrivals = [
        ("gateway_actions", captures[:4]), ("cms_postings", [{"row_id": i, "target_number": r, "trans_date": t} for i, (r, t) in enumerate(postings)]),
        ("gateway_actions", captures[4:]), ("cms_postings", [{"row_id": 10, "target_number": "late ", "trans_date": "4/08/24 0:00"}]),
    ]
    until, found = datetime.datetime(2024, 10, 1), []
    for step, (name, rows) in enumerate(arrivals):
        raw_feed(spark, name, rows).write.parquet(os.path.join(base, name, f"part{step}"))
        for table, start in (("gateway_actions", alerts.start_captures), ("cms_postings", alerts.start_postings)):
            if os.path.isdir(os.path.join(base, table)):
                source = jobs.arriving(spark, os.path.join(base, table) + "/*", raw_feed(spark, table, [{}]).schema)
                jobs.run_to_end(start(source, os.path.join(base, f"{table}_kept"), os.path.join(base, f"{table}_progress")))
        if step:
            kept = [os.path.join(base, f"{table}_kept") for table in ("gateway_actions", "cms_postings")]
            found.append(sorted(r.row_id for r in alerts.unposted_captures(spark, *kept, until).collect()))
    assert found == [[1, 2, 3], [1, 2, 3, 4], [2, 3, 4]]

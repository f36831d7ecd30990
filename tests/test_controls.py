"""Running values, mistyped references and capture limits, on rows made up for the tests."""

from __future__ import annotations

import datetime
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from settlewise.operators import controls, mistyped, presence, timeline
from settlewise.plans import jobs


def test_running_values_carry_over_days_and_to_undated_rows(spark):
    rng = random.Random(6)
    start = datetime.datetime(2024, 7, 1)
    rows = [(i, "hot" if i % 3 else f"k{i % 5}", None if i % 11 == 0 else start + datetime.timedelta(hours=rng.randint(0, 90)), i % 7) for i in range(300)]
    table = spark.createDataFrame(rows, "row_id long, key string, at timestamp_ntz, n int")
    order = [F.col("at").asc_nulls_last(), F.col("row_id")]
    found = timeline.running_values(
        table, "key", F.to_date("at"), order, {"total": F.col("n")}, {"last": F.struct(F.coalesce("at", F.lit(start)), "row_id")}
    ).collect()
    want = {}
    for key, group in itertools.groupby(sorted(rows, key=lambda r: (r[1], r[2] is None, r[2] or start, r[0])), key=lambda r: r[1]):
        total, last = 0, None
        for r in group:
            total += r[3]
            last = max(last or (start, -1), (r[2] or start, r[0]))
            want[r[0]] = (total, last[1])
    assert {r.row_id: (r.total, r["last"].row_id) for r in found} == want


def slips(text: str, letters: str) -> set[str]:
    """Every text that one slip makes of ``text``."""
    out = {text[:i] + text[i + 1 :] for i in range(len(text))}
    out |= {text[:i] + c + text[j:] for i in range(len(text) + 1) for c in letters for j in (i, i + 1) if j <= len(text)}
    return (out | {text[:i] + text[i + 1] + text[i] + text[i + 2 :] for i in range(len(text) - 1)}) - {text}


def test_every_slip_meets_and_only_slips_pass():
    rng = random.Random(7)
    for _ in range(60):
        text = "".join(rng.choice("ab7é😀") for _ in range(rng.randint(1, 9)))
        near = slips(text, "ab7é😀")
        hashes = set(mistyped.shortened_hashes(text))
        assert all(hashes & set(mistyped.shortened_hashes(other)) and mistyped.one_slip_apart(text, other) for other in near)
        others = {"".join(rng.choice("ab7é😀") for _ in range(len(text))) for _ in range(50)} - near - {text}
        assert not any(mistyped.one_slip_apart(text, other) for other in others)


def test_mistyped_references_of_any_length(spark):
    long = "x" * 3000
    keys = [("401-T-1234", 1, 5), ("401-T-1243", 2, -5), ("401-T-1233", 4, 6), ("401-T-123", 1, 5), (long + "a", 1, 7), ("b" + long, 2, 7), (long, 4, 7), ("", 8, 5), ("4", 8, 5)]
    rows = [(k, *[(held >> i) & 1 for i in range(4)], *[Decimal(amount) * ((held >> i) & 1) for i in range(4)]) for k, held, amount in keys]
    schema = "match_key string, " + ", ".join(f"{c} int" for c in presence.PRESENCE_COLUMNS) + ", " + ", ".join(f"{c} decimal(20,4)" for c in presence.AMOUNT_COLUMNS)
    found = {(r.reference, r.other_reference, int(r.amount)) for r in mistyped.mistyped_references(spark.createDataFrame(rows, schema)).collect()}
    assert found == {("401-T-1234", "401-T-1243", 5), ("401-T-123", "401-T-1243", 5), (long, long + "a", 7), ("b" + long, long, 7)}


def test_limits_keep_the_share_of_the_four_weeks_before(spark, tmp_path):
    rng = random.Random(9)
    day = datetime.date(2024, 7, 1)
    rows = [("Visa", "EUR", day + datetime.timedelta(rng.choice([0, 1, 5, 28, 29, 40])), Decimal(rng.randint(1, 10**7)) / 100) for _ in range(30_000)]
    rows += [("", "EUR", None, Decimal(5)), ("", "EUR", day, Decimal(5)), ("", "EUR", day, Decimal(-5))]
    table = spark.createDataFrame(rows, "payment_method_name string, currency_symbol string, action_date date, settlement_amount decimal(20,4)")
    found = jobs.run_capture_limits(table, str(tmp_path)).collect()
    assert len(found) == 7
    for r in found:
        of_day = [a for m, _, d, a in rows if (m, d) == (r.payment_method_name, r.action_date) and a > 0]
        base = [a for m, _, d, a in rows if m == r.payment_method_name and d and a > 0 and 1 <= (r.action_date - d).days <= 28]
        assert (r.captures, r.base_captures) == (len(of_day), len(base))
        if base:
            assert sum(a <= r.amount_limit for a in base) >= 0.985 * len(base) and sum(a < r.amount_limit for a in base) <= 0.995 * len(base)
            assert r.unusual_captures == sum(a > r.amount_limit for a in of_day)
        else:
            assert r.amount_limit is None and r.unusual_captures == 0


def test_levels_without_any_rows_leave_the_overall_total(spark):
    union = spark.createDataFrame([], "report_group string, match_key string, transaction_date date, amount decimal(20,4)")
    assert [tuple(r) for r in controls.control_totals_levels(union).collect()] == [("", None, None, None, 0, Decimal(0), 0)]

"""Pairing of leftovers by near amounts and by sums, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import raw_feed
from settlewise.operators import feeds, mistyped, pairing
from settlewise.operators.presence import AMOUNT_COLUMNS
from settlewise.plans import queries


def every_pair_closest_first(rows, tolerance=Decimal(1)):
    """Sort all possible pairs and take each whose rows are still free."""
    txns, cms = [r for r in rows if r[1]], [r for r in rows if not r[1]]
    pairs = sorted((abs(t[0] - c[0]), t[2], c[2]) for t in txns for c in cms if abs(t[0] - c[0]) <= tolerance)
    used_t, used_c, out = set(), set(), []
    for _, t, c in pairs:
        if t not in used_t and c not in used_c:
            used_t.add(t), used_c.add(c)
            out.append((t, c))
    return sorted(out)


@pytest.mark.parametrize("step", ["0.01", "0.25", "0.5", "1"])
def test_closest_pairs_equal_taking_from_all_pairs(step):
    rng = random.Random(step)
    for _ in range(300):
        side = {}  # exact pairing leaves rows of one side per amount
        amounts = [Decimal(step) * rng.randint(0, 12) for _ in range(rng.randint(0, 14))]
        rows = [(a, side.setdefault(a, rng.random() < 0.5), i) for i, a in enumerate(amounts)]
        rng.shuffle(rows)
        assert sorted(pairing.closest_pairs(rows, Decimal(1))) == every_pair_closest_first(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_near_amounts_over_whole_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip("no such tables")
    by_reference = {}
    for r in queries.pair_postings(spark, data_dir).filter("status != 'Paired' and reference != ''").collect():
        by_reference.setdefault(r.reference, []).append((r.amount, r.txn_row_id is not None, r.txn_row_id or r.cms_row_id))
    want = sorted(pair for rows in by_reference.values() for pair in every_pair_closest_first(rows))
    found = queries.pair_near_amounts(spark, data_dir).collect()
    assert sorted((r.txn_row_id, r.cms_row_id) for r in found) == want and want
    assert all(r.difference == r.posting_amount - r.transaction_amount and 0 < abs(r.difference) <= 1 for r in found)


def test_first_runs_equal_trying_every_run():
    rng = random.Random(8)
    for _ in range(300):
        amounts = [Decimal(rng.randint(1, 9)) for _ in range(rng.randint(0, 12))]
        totals = [sum(amounts[:i], Decimal(0)) for i in range(len(amounts) + 1)]
        captures = [(i + 1, totals[i], totals[i + 1], 100 + i) for i in range(len(amounts))]
        targets = {Decimal(rng.randint(1, 40)) for _ in range(rng.randint(0, 8))} - set(amounts)
        want = {}
        for i in range(len(amounts)):
            for j in range(i + 1, len(amounts)):
                if (total := totals[j + 1] - totals[i]) in targets and total not in want:
                    want[total] = (i + 1, 100 + i, 100 + j, j - i + 1)
        assert {run[0]: run[1:] for run in pairing.first_runs(captures, captures, targets)} == want


def test_few_captures_compared_directly_give_the_runs_found_in_stretches(spark, monkeypatch):
    rng = random.Random(4)
    captures = [
        {"reference": f"r{i % 9}", "action_type": "Capture", "response_description": "Approved", "amount": str(rng.randint(1, 9)),
         "action_date_utc": f"2024-08-0{rng.randint(1, 9)}"}
        for i in range(60)
    ]
    postings = [{"target_number": f"r{i % 9}", "settl_amount": str(rng.randint(2, 40))} for i in range(90)]
    checkout = feeds.type_checkout(raw_feed(spark, "gateway_actions", captures))
    cms = feeds.clean_cms(raw_feed(spark, "cms_postings", postings))
    found = []
    for few in (50, 0):
        monkeypatch.setattr(pairing, "FEW_CAPTURES", few)
        found.append(sorted(map(tuple, pairing.combined_postings(checkout, cms).collect())))
    assert found[0] == found[1] and len(found[0]) > 9


def test_worklist_takes_every_leftover_once_with_its_first_explanation(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    near = queries.pair_near_amounts(spark, data_dir).collect()
    combined = {r.cms_row_id for r in queries.combined_postings(spark, data_dir).collect()}
    slips = {x for r in queries.mistyped_references(spark, data_dir).collect() for x in (r.reference, r.other_reference)}
    close = {("t", r.txn_row_id) for r in near} | {("c", r.cms_row_id) for r in near}
    want = {}
    for r in queries.pair_postings(spark, data_dir).filter("status != 'Paired'").collect():
        side = ("t", r.txn_row_id) if r.txn_row_id is not None else ("c", r.cms_row_id)
        want[side] = (
            "Small Difference" if side in close else "Several Captures" if side[0] == "c" and side[1] in combined
            else "Mistyped Reference" if r.reference in slips else "Unexplained"
        )
    rows = queries.exception_worklist(spark, data_dir).collect()
    found = {("t", r.txn_row_id) if r.txn_row_id is not None else ("c", r.cms_row_id): r.explanation for r in rows}
    assert len(rows) == len(found) and found == want and len(set(want.values())) == 4
    assert all(r.age_days is None if r.transaction_date is None else r.age_days == (queries.REPORT_DATE - r.transaction_date).days for r in rows)


def test_runs_of_a_reference_with_very_many_captures_are_found_in_blocks():
    captures = [(i + 1, Decimal(i), Decimal(i + 1), i) for i in range(20_000)]
    targets = {Decimal(2 * i) + Decimal("0.5") for i in range(1, 5_000)} | {Decimal(7)}
    began = time.process_time()
    assert list(pairing.first_runs(captures, captures, targets)) == [(Decimal(7), 1, 0, 6, 7)]
    assert time.process_time() - began < 10


def test_runs_of_amounts_too_large_for_machine_numbers():
    large = Decimal(10) ** 15
    captures = [(i + 1, large * i, large * (i + 1), i) for i in range(9)]
    assert list(pairing.first_runs(captures, captures, {large * 3})) == [(large * 3, 1, 0, 2, 3)]


def test_mistyped_references_list_every_reference_once(spark, capsys):
    labelled = spark.createDataFrame(
        [("401-T-1", 1, 0, 0, 0, 5), ("401-T-2", 0, 1, 0, 0, 5), ("401-T-12", 0, 0, 1, 0, 5), ("410-T-1", 0, 0, 0, 1, 5), ("401-T-3", 1, 0, 0, 0, 6)],
        "match_key string, gl int, checkout int, transactions int, cms int, amount int",
    ).select("match_key", "gl", "checkout", "transactions", "cms", *[F.col("amount").cast("decimal(20,4)").alias(c) for c in AMOUNT_COLUMNS])
    found = mistyped.mistyped_references(labelled)
    found.explain()
    assert capsys.readouterr().out.count("_listed_under(") == 1
    assert sorted((r.reference, r.other_reference) for r in found.collect()) == [
        ("401-T-1", "401-T-12"), ("401-T-1", "401-T-2"), ("401-T-1", "410-T-1"), ("401-T-12", "401-T-2"),
    ]

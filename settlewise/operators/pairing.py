"""Pair transactions and gateway captures with card-system postings.

Exact pairs come first, then those whose amounts differ a little, then postings
that settle several captures in one sum.

A plain join on reference and amount would pair two equal transactions with the
same posting. Here equal rows are numbered in file order on each side and the
number joins the key, so each row is used once.
"""

from __future__ import annotations

import datetime
import heapq
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewise import MONEY
from settlewise.operators.quality import dedup_keep_first
from settlewise.operators.timeline import running_values

PAIRING_KEY = ("reference", "amount")

# Values of the order column per block, and so the most rows of one key that a task numbers.
ORDER_BLOCK = 100_000


def number_in_order(rows: DataFrame, keys: Sequence[str], order: str, block: int = ORDER_BLOCK) -> DataFrame:
    """Add ``nth``: each row's place, from 1, among the rows of its key by the unique integer ``order``.

    Rows are numbered within blocks of ``order`` and shifted by the sizes of the
    key's earlier blocks, so a key that holds most rows still spreads over tasks.
    Null keys are not supported.
    """
    blocked = rows.withColumn("_block", F.floor(F.col(order) / block))
    sizes = blocked.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.withColumn("_shift", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    within = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy(order))
    numbered = blocked.withColumn("_within", within).join(shifts, [*keys, "_block"])
    return numbered.withColumn("nth", F.col("_within") + F.col("_shift")).drop("_block", "_within", "_shift")


def pair_postings(transactions: DataFrame, cms: DataFrame) -> DataFrame:
    """Each posted transaction with at most one posting of the same reference and amount, and all rows left over.

    Takes the clean feeds. Rows without a reference pair with nothing.
    """
    posted = transactions.filter(F.col("is_way4_posted") == 1).select(
        F.col("row_id").alias("txn_row_id"), F.col("contract_number").alias("reference"), "amount"
    )
    postings = cms.select(
        F.col("row_id").alias("cms_row_id"), F.col("target_number").alias("reference"), F.col("settl_amount").alias("amount")
    )
    named = F.col("reference") != ""
    left = number_in_order(posted.filter(named), PAIRING_KEY, "txn_row_id")
    right = number_in_order(postings.filter(named), PAIRING_KEY, "cms_row_id")
    pairs = left.join(right, [*PAIRING_KEY, "nth"], "full").drop("nth")
    # Rows without a reference skip the join, where they would all meet in one task.
    pairs = pairs.unionByName(posted.filter(~named), allowMissingColumns=True)
    pairs = pairs.unionByName(postings.filter(~named), allowMissingColumns=True)
    status = (
        F.when(F.col("cms_row_id").isNull(), "Missing in CMS")
        .when(F.col("txn_row_id").isNull(), "Missing in Transactions")
        .otherwise("Paired")
    )
    return pairs.select("txn_row_id", "cms_row_id", *PAIRING_KEY, status.alias("status"))


# ---------------------------------------------------------------- amounts that differ a little

# Largest difference that a fee or rounding explains.
TOLERANCE = Decimal(1)


def closest_pairs(rows: Iterable[tuple[Decimal, bool, int]], tolerance: Decimal) -> Iterator[tuple[int, int]]:
    """Transaction and posting ids of ``rows`` (amount, whether a transaction, id), paired closest first.

    Ties go to the lowest transaction, then the lowest posting. Rows of one side
    and amount wait in line; the closest two of different sides always stand next
    to each other among the lines that are not used up.
    """
    lines: dict[tuple[Decimal, bool], list[int]] = {}
    for amount, is_transaction, row_id in rows:
        lines.setdefault((amount, is_transaction), []).append(row_id)
    keys = sorted(lines)
    waiting = [sorted(lines[k], reverse=True) for k in keys]
    before, after = list(range(-1, len(keys) - 1)), [*range(1, len(keys)), -1]
    offers: list[tuple[Decimal, int, int, int, int]] = []

    def offer(left: int, right: int) -> None:
        if left >= 0 and right >= 0 and keys[left][1] != keys[right][1]:
            difference = keys[right][0] - keys[left][0]
            if difference <= tolerance:
                transactions, postings = (left, right) if keys[left][1] else (right, left)
                heapq.heappush(offers, (difference, waiting[transactions][-1], waiting[postings][-1], transactions, postings))

    for i in range(1, len(keys)):
        offer(i - 1, i)
    while offers:
        _, txn, cms, transactions, postings = heapq.heappop(offers)
        if waiting[transactions][-1:] != [txn] or waiting[postings][-1:] != [cms]:
            continue  # one of the two has gone; their lines have made a new offer
        yield txn, cms
        for line in (transactions, postings):
            waiting[line].pop()
            if not waiting[line]:
                left, right = before[line], after[line]
                if left >= 0:
                    after[left] = right
                if right >= 0:
                    before[right] = left
                offer(left, right)
        for line in (transactions, postings):
            if waiting[line]:
                offer(before[line], line)
                offer(line, after[line])


def pair_near_amounts(paired: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Pair the rows that ``pair_postings`` left over when their amounts differ by at most ``tolerance``.

    The distinct amounts of a reference are cut where a step is wider than the
    tolerance, since no pair reaches over it. Only stretches that hold both
    transactions and postings are gathered, each by itself, and paired closest
    first. A reference with very many rows on one side only is never gathered.
    Most stretches are one transaction and one posting, which are a pair as they stand.
    """
    row_id = F.coalesce("txn_row_id", "cms_row_id")
    alone = paired.filter((F.col("txn_row_id").isNull() | F.col("cms_row_id").isNull()) & (F.col("reference") != "")).select(
        *PAIRING_KEY, F.col("txn_row_id").isNotNull().alias("is_transaction"), row_id.alias("row_id")
    )
    amounts = alone.groupBy(*PAIRING_KEY).agg(
        F.bool_or("is_transaction").alias("transactions"), F.bool_or(~F.col("is_transaction")).alias("postings"), F.count(F.lit(1)).alias("_rows")
    )
    rising = Window.partitionBy("reference").orderBy("amount")
    wide_step = F.coalesce(F.col("amount") - F.lag("amount").over(rising) > F.lit(tolerance), F.lit(False))
    stretches = amounts.withColumn("_wide", wide_step.cast("int")).withColumn("stretch", F.sum("_wide").over(rising))
    whole = Window.partitionBy("reference", "stretch")
    mixed = stretches.withColumn("_mixed", F.bool_or("transactions").over(whole) & F.bool_or("postings").over(whole)).filter("_mixed")
    sized = mixed.withColumn("_size", F.sum("_rows").over(whole))

    def pair(frame: pd.DataFrame) -> pd.DataFrame:
        found = closest_pairs(zip(frame["amount"], frame["is_transaction"], frame["row_id"]), tolerance)
        return pd.DataFrame(list(found), columns=["txn_row_id", "cms_row_id"])

    members = alone.join(sized.select(*PAIRING_KEY, "stretch", "_size"), list(PAIRING_KEY))
    several = members.filter("_size > 2").drop("_size")
    pairs = several.groupBy("reference", "stretch").applyInPandas(pair, "txn_row_id bigint, cms_row_id bigint")
    two = members.filter("_size = 2").groupBy("reference", "stretch").agg(
        *[F.max(F.when(F.col("is_transaction") == side, F.col("row_id"))).alias(key) for key, side in (("txn_row_id", True), ("cms_row_id", False))]
    )
    pairs = pairs.unionByName(two.select("txn_row_id", "cms_row_id"))
    sides = {
        name: alone.filter(F.col("is_transaction") == is_transaction).select(F.col("row_id").alias(key), "reference", F.col("amount").alias(name))
        for name, key, is_transaction in (("transaction_amount", "txn_row_id", True), ("posting_amount", "cms_row_id", False))
    }
    known = pairs.join(sides["transaction_amount"], "txn_row_id").join(sides["posting_amount"].drop("reference"), "cms_row_id")
    difference = (F.col("posting_amount") - F.col("transaction_amount")).cast(MONEY)
    return known.select("txn_row_id", "cms_row_id", "reference", *sides, difference.alias("difference"))


# ---------------------------------------------------------------- one posting for several captures

# Units of the last decimal place of money in one.
UNITS = 10_000


def first_runs(starts: Sequence[tuple], ends: Sequence[tuple], targets: set[Decimal]) -> Iterator[tuple]:
    """For each target, the first run of two or more captures that adds up to it.

    ``starts`` and ``ends`` are captures as (place, total before, total after, row id), in order.
    """
    if not starts or not targets:
        return
    amounts, origin = sorted(targets), starts[0][1]
    columns = [amounts, [e[2] - origin for e in ends], [s[1] - origin for s in starts], [s[2] - origin for s in starts]]
    units = [[int(value * UNITS) for value in column] for column in columns]
    # Whole numbers are compared by the block; sums of two have to fit as well.
    kind = np.int64 if max(abs(u) for column in units for u in column) < 2**61 else object
    wanted, totals, befores, afters = [np.array(column, kind) for column in units]
    open_targets = np.arange(len(amounts))
    lows, highs = np.searchsorted(totals, afters, "right"), np.searchsorted(totals, befores + wanted[-1], "right")
    for (place, _, _, row_id), before, low, high in zip(starts, befores, lows, highs):
        if low >= high:
            continue
        # Look up whichever is fewer: the amounts looked for, or the runs that are not too large for any of them.
        sums = totals[low:high] - before
        few, many = (wanted, sums) if len(wanted) < len(sums) else (sums, wanted)
        at = np.minimum(np.searchsorted(many, few), len(many) - 1)
        equal = np.flatnonzero(many[at] == few)
        if len(equal):
            found, run = (equal, at[equal]) if few is wanted else (at[equal], equal)
            for target, end in zip(open_targets[found], run):
                last_place, _, _, last_row_id = ends[low + end]
                yield amounts[target], place, row_id, last_row_id, last_place - place + 1
            wanted, open_targets = np.delete(wanted, found), np.delete(open_targets, found)
            if not len(wanted):
                return


# Most captures of a reference that are compared with each other directly.
FEW_CAPTURES = 50


def runs_of_few(captures: DataFrame, targets: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Every run of two or more captures that adds up to a target, for references with few captures."""
    upto = Window.partitionBy("reference").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = captures.select(
        "reference", "row_id", F.row_number().over(Window.partitionBy("reference").orderBy(*order)).cast("bigint").alias("place"),
        F.sum("settlement_amount").over(upto).alias("total"), "settlement_amount",
    )
    capture = F.struct("place", "row_id", "total", (F.col("total") - F.col("settlement_amount")).alias("before"))
    gathered = placed.groupBy("reference").agg(F.collect_list(capture).alias("all"))
    starts = gathered.join(targets, "reference").select("reference", "settl_amount", "all", F.explode("all").alias("start"))
    ends = F.filter("all", lambda e: (e["total"] - F.col("start.before") == F.col("settl_amount")) & (e["place"] > F.col("start.place")))
    return starts.select("reference", "settl_amount", "start", F.explode(ends).alias("end")).select(
        "reference", "settl_amount", "start.place", F.col("start.row_id").alias("first_row_id"), F.col("end.row_id").alias("last_row_id"),
        (F.col("end.place") - F.col("start.place") + 1).alias("captures"),
    )


def combined_postings(checkout: DataFrame, cms: DataFrame) -> DataFrame:
    """Card-system postings that settle several gateway captures of a reference in one sum, and the captures they cover.

    Takes the clean feeds. A run of captures adds up to a posting when two running
    totals of the reference differ by its amount. Totals are cut into stretches as
    wide as the reference's largest posting, so a run reaches at most into the next
    one and a reference with very many captures spreads over its stretches. Most
    references have few captures; theirs are held side by side and compared directly.
    """
    money = F.col("settlement_amount")
    captures = checkout.filter((money > 0) & (F.col("reference") != "")).select("row_id", "reference", "action_id", "action_date_utc", money)
    named = F.col("action_id").isNotNull()
    captures = dedup_keep_first(captures.filter(named), ["action_id"]).unionByName(captures.filter(~named))
    postings = cms.filter((F.col("settl_amount") > 0) & (F.col("target_number") != "")).select(
        F.col("row_id").alias("cms_row_id"), F.col("target_number").alias("reference"), "settl_amount"
    )
    single = captures.select("reference", money.alias("settl_amount")).distinct()
    open_postings = postings.join(single, ["reference", "settl_amount"], "left_anti")
    targets = open_postings.select("reference", "settl_amount").distinct()
    sizes = captures.groupBy("reference").agg(F.count(F.lit(1)).alias("_captures"))
    widest = targets.groupBy("reference").agg(F.max("settl_amount").alias("width")).join(sizes, "reference")
    few = F.col("_captures") <= FEW_CAPTURES
    order = [F.col("action_date_utc").asc_nulls_last(), F.col("row_id")]
    placed = running_values(
        captures.join(widest.filter(~few), "reference"), "reference", F.to_date("action_date_utc"), order, {"total": money, "place": F.lit(1)}
    ).withColumn("before", F.col("total") - money)
    stretch = {c: F.expr(f"{c} div width") for c in ("before", "total")}
    cut = placed.select(
        "reference", "place", "before", "total", "row_id", stretch["before"].alias("own"),
        F.explode(F.array_distinct(F.array(stretch["before"], stretch["total"], stretch["total"] - 1))).alias("stretch"),
    )
    places = cut.filter("own = stretch").select(F.col("reference").alias("of"), F.col("stretch").alias("part")).distinct()
    wanted = places.join(targets, F.col("of") == F.col("reference")).select("of", "part", "settl_amount")

    def find(captured: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        captured = captured.sort_values("place")
        columns = ["place", "before", "total", "row_id"]
        starts = list(captured[captured["own"] == captured["stretch"]][columns].itertuples(index=False, name=None))
        found = first_runs(starts, list(captured[columns].itertuples(index=False, name=None)), set(sums["settl_amount"]))
        runs = pd.DataFrame(list(found), columns=["settl_amount", "place", "first_row_id", "last_row_id", "captures"])
        runs.insert(0, "reference", captured["reference"].iloc[0] if len(captured) else None)
        return runs

    schema = "reference string, settl_amount decimal(20,4), place bigint, first_row_id bigint, last_row_id bigint, captures bigint"
    runs = cut.groupBy("reference", "stretch").cogroup(wanted.groupBy("of", "part")).applyInPandas(find, schema)
    runs = runs.unionByName(runs_of_few(captures.join(widest.filter(few & (F.col("_captures") > 1)), "reference"), targets, order))
    first = runs.groupBy("reference", "settl_amount").agg(F.min(F.struct("place", "first_row_id", "last_row_id", "captures")).alias("run"))
    return open_postings.join(first, ["reference", "settl_amount"]).select(
        "cms_row_id", "reference", "settl_amount", "run.first_row_id", "run.last_row_id", "run.captures"
    )


# ---------------------------------------------------------------- worklist

# Explanations in the order in which they are tried.
SMALL_DIFFERENCE, SEVERAL_CAPTURES, MISTYPED, UNEXPLAINED = "Small Difference", "Several Captures", "Mistyped Reference", "Unexplained"


def worklist(
    left_over: DataFrame, transactions: DataFrame, cms: DataFrame, near: DataFrame, combined: DataFrame, slips: DataFrame, report_date: datetime.date
) -> DataFrame:
    """Every row left without a partner, with its date, its age at ``report_date`` and the first explanation that applies.

    ``near``, ``combined`` and ``slips`` are the results of ``pair_near_amounts``,
    ``combined_postings`` and ``mistyped_references``.
    """
    sides = []
    for row_id, rows in (("txn_row_id", transactions), ("cms_row_id", cms)):
        reasons = near.select(row_id, F.lit(1).alias("reason"))
        if row_id in combined.columns:
            reasons = reasons.unionByName(combined.select(row_id, F.lit(2).alias("reason")))
        reasons = reasons.groupBy(row_id).agg(F.min("reason").alias("reason"))
        dated = rows.select(F.col("row_id").alias(row_id), "transaction_date")
        side = left_over.filter(F.col(row_id).isNotNull())
        sides.append(side.join(dated, row_id).join(reasons, row_id, "left"))
    slipped = slips.select(F.explode(F.array("reference", "other_reference")).alias("reference")).distinct().withColumn("slipped", F.lit(True))
    rows = sides[0].unionByName(sides[1]).join(slipped, "reference", "left")
    explanation = (
        F.when(F.col("reason") == 1, SMALL_DIFFERENCE).when(F.col("reason") == 2, SEVERAL_CAPTURES)
        .when(F.col("slipped"), MISTYPED).otherwise(UNEXPLAINED)
    )
    return rows.select(
        *left_over.columns, "transaction_date", F.datediff(F.lit(report_date), "transaction_date").alias("age_days"), explanation.alias("explanation")
    )

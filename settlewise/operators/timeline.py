"""Follow a reference through time: running values, its state at a moment, and its balance day by day."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewise import MONEY

UNDATED = datetime.date(9999, 12, 31)


def running_values(
    rows: DataFrame, key: str, day: Column, order: Sequence[Column], sums: dict[str, Column], latest: dict[str, Column] | None = None
) -> DataFrame:
    """Add each row's running ``sums`` and running maxima (``latest``) among the rows of its key, itself included.

    ``day`` is that of each row and rises with ``order``; undated rows stand last. Values run within a day and are carried on from the totals of the days
    before, so the rows of a hot key spread over as many tasks as it has days. ``latest`` values are structs that begin with what rows are ordered by.
    """
    latest = latest or {}
    blocked = rows.withColumn("_day", F.coalesce(day, F.lit(UNDATED)))
    within = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocked.groupBy(key, "_day").agg(
        *[F.sum(c).alias(f"_{n}") for n, c in sums.items()], *[F.max(c).alias(f"_{n}") for n, c in latest.items()]
    )
    carried = totals.select(
        key, "_day",
        *[F.sum(f"_{n}").over(before).alias(f"_{n}") for n in sums], *[F.max(f"_{n}").over(before).alias(f"_{n}") for n in latest],
    )
    inside = blocked.withColumns({n: F.sum(c).over(within) for n, c in sums.items()} | {n: F.max(c).over(within) for n, c in latest.items()})
    joined = inside.join(carried, [key, "_day"])
    done = {n: F.coalesce(F.col(n), F.lit(0)) + F.coalesce(F.col(f"_{n}"), F.lit(0)) for n in sums}
    done |= {n: F.greatest(n, f"_{n}") for n in latest}
    return joined.withColumns(done).drop("_day", *[f"_{n}" for n in (*sums, *latest)])


def state_at_posting(checkout: DataFrame, cms: DataFrame) -> DataFrame:
    """What the gateway knew of a reference at the moment of each card-system posting.

    Takes the clean feeds. Actions and postings of a reference stand in one order
    of time, actions first at the same moment, and the last action and the amount
    settled so far are carried forward to the posting. Postings without a
    reference or a readable time know nothing; undated actions never count.
    """
    posted = cms.select("row_id", "target_number", "settl_amount", "trans_date")
    datable = (F.col("target_number") != "") & F.col("trans_date").isNotNull()
    action = F.struct(
        F.col("action_date_utc").alias("at"), "row_id", F.col("action_type").alias("type"), F.col("response_description").alias("response")
    )
    actions = checkout.filter((F.col("reference") != "") & F.col("action_date_utc").isNotNull()).select(
        "reference", F.col("action_date_utc").alias("at"), F.lit(None).cast("bigint").alias("posting"), "settlement_amount", action.alias("action")
    )
    postings = posted.filter(datable).select(
        F.col("target_number").alias("reference"), F.col("trans_date").alias("at"), F.col("row_id").alias("posting")
    )
    stacked = actions.unionByName(postings, allowMissingColumns=True)
    known = running_values(
        stacked, "reference", F.to_date("at"), [F.col("at"), F.col("posting").asc_nulls_first()],
        {"settled_amount": F.col("settlement_amount")}, {"last": F.col("action")},
    )
    states = known.filter(F.col("posting").isNotNull()).select(F.col("posting").alias("row_id"), "last", "settled_amount")
    return posted.join(states, "row_id", "left").select(
        *posted.columns,
        F.col("last.row_id").alias("last_action_row_id"),
        F.col("last.type").alias("last_action_type"),
        F.col("last.response").alias("last_response"),
        F.col("last.at").alias("last_action_utc"),
        F.coalesce("settled_amount", F.lit(0)).cast(MONEY).alias("settled_amount"),
    )


def in_transit_daily(checkout: DataFrame, cms: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """References and money in transit at the end of every day from ``first`` to ``last``.

    A reference's balance is what the gateway settled less what the card system
    posted. Each day on which it changes takes the old balance out of the day's
    figures and puts the new one in, so the running sum of these changes gives
    every day without meeting days and balances in a join. Earlier and undated
    rows count from the first day on.
    """
    moves = checkout.select("reference", F.col("action_date").alias("day"), F.col("settlement_amount").alias("amount")).unionByName(
        cms.select(F.col("target_number").alias("reference"), F.col("transaction_date").alias("day"), (-F.col("settl_amount")).cast(MONEY).alias("amount"))
    )
    start = F.lit(first)
    moves = moves.withColumn("day", F.greatest(F.coalesce("day", start), start)).filter((F.col("reference") != "") & (F.col("day") <= F.lit(last)))
    daily = moves.groupBy("reference", "day").agg(F.sum("amount").alias("amount"))
    upto = Window.partitionBy("reference").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    balances = daily.withColumn("new", F.sum("amount").over(upto)).withColumn("old", F.col("new") - F.col("amount"))

    def part(sign: int, c: str) -> Column:
        return F.greatest(F.col(c) * sign, F.lit(0))

    changes = {}
    for name, sign in (("in_transit", 1), ("ahead", -1)):
        changes[f"{name}_references"] = F.sum((part(sign, "new") > 0).cast("int") - (part(sign, "old") > 0).cast("int"))
        changes[f"{name}_amount"] = F.sum(part(sign, "new") - part(sign, "old"))
    changed = balances.groupBy("day").agg(*[c.alias(n) for n, c in changes.items()])
    spark = checkout.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(start, F.lit(last))).alias("day"))
    # One row per day is left, so a single task may add them up.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.join(changed, "day", "left").select("day", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in changes])
    return totals.select(
        "day",
        F.col("in_transit_references").cast("bigint").alias("open_references"),
        F.col("in_transit_amount").cast(MONEY).alias("in_transit_amount"),
        F.col("ahead_references").cast("bigint").alias("ahead_references"),
        F.col("ahead_amount").cast(MONEY).alias("ahead_amount"),
    )

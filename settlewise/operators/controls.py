"""Control figures: totals at every level, how late rows arrive, and limits for unusual captures."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewise import MONEY
from settlewise.functions.numbers import sum0
from settlewise.operators.presence import bucket_of

LEVEL_COLUMNS = ("report_group", "transaction_date", "bucket")


def control_totals_levels(union: DataFrame) -> DataFrame:
    """Rows, amount and distinct match keys of the stacked feeds by feed, date and match bucket, with every subtotal.

    ``level`` names the columns that a row is about; the others are null, which
    tells a total over all dates from the group of undated rows. Rows are first
    summed up per feed, date and key, and all levels come from these sums.
    """
    cells = union.groupBy("report_group", "transaction_date", "match_key").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("total_amount")
    )
    holders = F.size(F.collect_set("report_group").over(Window.partitionBy("match_key")))
    cells = cells.withColumn("bucket", bucket_of(holders))
    sets = [list(c) for n in range(1, len(LEVEL_COLUMNS) + 1) for c in itertools.combinations(LEVEL_COLUMNS, n)]
    sums = (F.sum("rows").alias("rows"), F.sum("total_amount").alias("total_amount"))
    keyed = cells.groupingSets([[*s, "match_key"] for s in sets], *LEVEL_COLUMNS, "match_key").agg(F.grouping_id().alias("left_out"), *sums)
    totals = [F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"), sum0("total_amount").alias("total_amount"), F.count(F.lit(1)).alias("match_keys")]
    # One bit per column, the first the highest, set where the column is left out; the match key never is.
    names = [F.when(F.getbit("left_out", F.lit(len(LEVEL_COLUMNS) - i)) == 0, c) for i, c in enumerate(LEVEL_COLUMNS)]
    levels = keyed.groupBy("left_out", *LEVEL_COLUMNS).agg(*totals).withColumn("level", F.concat_ws(",", *names)).drop("left_out")
    # A global total is there even without any rows.
    overall = cells.groupBy("match_key").agg(*sums).agg(*totals).withColumn("level", F.lit(""))
    return levels.unionByName(overall, allowMissingColumns=True).select("level", *LEVEL_COLUMNS, "rows", "total_amount", "match_keys")


def feed_lateness(rows: DataFrame) -> DataFrame:
    """Per feed and day, how long after the day's end rows arrived.

    ``rows`` has ``report_group``, ``transaction_date`` and ``received_at``, null
    if unknown; undated rows are left out. Delays are whole seconds after 24:00
    UTC, whatever the session's time zone. Rows are counted per delay first, and
    each percentile is the least delay by which that share had arrived.
    """
    late_by = F.unix_micros("received_at") - (F.unix_date("transaction_date").cast("bigint") + 1) * 86_400_000_000
    delays = rows.filter(F.col("transaction_date").isNotNull()).select(
        "report_group", "transaction_date",
        F.greatest(F.floor(late_by / 1_000_000), F.when(late_by.isNotNull(), 0)).cast("bigint").alias("delay"),
        (late_by > 0).alias("late"),
    )
    day = ["report_group", "transaction_date"]
    counts = delays.groupBy(*day, "delay").agg(F.count(F.lit(1)).alias("n"), F.count_if("late").alias("late"))
    known = F.when(F.col("delay").isNotNull(), F.col("n"))
    arrived = F.sum("n").over(Window.partitionBy(*day).orderBy(F.col("delay").asc_nulls_last()))
    ranked = counts.withColumn("arrived", arrived).withColumn("known", F.sum(known).over(Window.partitionBy(*day)))

    def within(percent: int) -> Column:
        return F.min(F.when(F.col("arrived") * 100 >= F.col("known") * percent, F.col("delay"))).alias(f"delay_{percent}")

    return ranked.groupBy(*day).agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("delay").isNull(), F.col("n"))), F.lit(0)).alias("unknown_rows"),
        F.sum("late").alias("late_rows"),
        within(50), within(95), within(99),
        F.max("delay").alias("delay_max"),
    )


# ---------------------------------------------------------------- unusual captures

CAPTURE_GROUP = ("payment_method_name", "currency_symbol")
BASE_DAYS = 28
SHARE = 0.99
# Size of a day's quantile sketch; ranks are then off by less than half a percent.
SKETCH_SIZE = 2000
# Sketches hold whole numbers: amounts in units of their last decimal, which end below this amount.
UNITS, MOST = 10_000, 900_000_000_000_000


def captures(checkout: DataFrame) -> DataFrame:
    """Clean gateway rows that settle money and have a date."""
    return checkout.filter((F.col("settlement_amount") > 0) & F.col("action_date").isNotNull())


def capture_limits(captured: DataFrame) -> DataFrame:
    """Per payment method, currency and day: captures, and a limit that 99 % of the last four weeks' captures keep.

    Every day is boiled down to a quantile sketch once. The sketches of the days
    before are merged for each day, so no capture is read a second time.
    """
    units = (F.least("settlement_amount", F.lit(MOST)) * UNITS).cast("bigint")
    days = captured.groupBy(*CAPTURE_GROUP, "action_date").agg(
        F.count(F.lit(1)).alias("captures"), F.kll_sketch_agg_bigint(units, SKETCH_SIZE).alias("sketch")
    )
    base = Window.partitionBy(*CAPTURE_GROUP).orderBy(F.unix_date("action_date")).rangeBetween(-BASE_DAYS, -1)
    merged = days.withColumn("base_captures", F.coalesce(F.sum("captures").over(base), F.lit(0))).withColumn(
        "base", F.kll_merge_agg_bigint("sketch").over(base)
    )
    quantile = F.when(F.col("base_captures") > 0, F.kll_sketch_get_quantile_bigint("base", F.lit(SHARE)))
    limit = (quantile.cast("decimal(20,0)") / F.lit(UNITS)).cast(MONEY)
    return merged.select(*CAPTURE_GROUP, "action_date", "captures", "base_captures", limit.alias("amount_limit"))


def above_limit(captured: DataFrame, limits: DataFrame) -> DataFrame:
    """The captures above their day's limit, with that limit."""
    keys = [*CAPTURE_GROUP, "action_date"]
    known = limits.filter(F.col("amount_limit").isNotNull()).select(*keys, "amount_limit")
    return captured.join(known, keys).filter(F.col("settlement_amount") > F.col("amount_limit"))


def count_above_limit(limits: DataFrame, unusual: DataFrame) -> DataFrame:
    """``limits`` with the number of captures above them."""
    keys = [*CAPTURE_GROUP, "action_date"]
    counts = unusual.groupBy(*keys).agg(F.count(F.lit(1)).alias("unusual_captures"))
    return limits.join(counts, keys, "left").withColumn("unusual_captures", F.coalesce("unusual_captures", F.lit(0)))

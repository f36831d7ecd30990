"""Four-way presence match: which feeds hold each payment reference, and for how much.

The four clean feeds are projected onto one common shape and stacked
(no shuffle). A single ``groupBy(match_key)`` with conditional aggregates
then yields every presence flag and amount at once: one exchange, with
partial aggregation, so a reference held by a large share of the rows (the
empty key, a bulk merchant reference) is combined map-side before the shuffle.
A pivot would cost a second exchange and a join.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise import MONEY
from settlewise.functions.numbers import sum0
from settlewise.functions.text import strip_text
from settlewise.operators import feeds


class Feed(NamedTuple):
    report_name: str  # label in per-feed totals
    group: str  # label in match statuses
    column: str  # flag column name; amounts are <column>_amount


# Feeds in the order match statuses list them.
FEEDS = (
    Feed("GL / Account", "GL", "gl"),
    Feed("Checkout", "Checkout", "checkout"),
    Feed("CKO Transaction", "Transactions", "transactions"),
    Feed("CMS Posted", "CMS", "cms"),
)

# Feed pairs of the pairwise summary, by group label.
FEED_PAIRS = (
    ("GL", "CMS"),
    ("GL", "Transactions"),
    ("GL", "Checkout"),
    ("CMS", "Transactions"),
    ("CMS", "Checkout"),
    ("Transactions", "Checkout"),
)

MATCHED_ALL = "Matched in All Reports"
PARTIAL = "Partial Match - Available in "
PARTIAL_MISSING = " but Not Available in "
ONLY_ONE = "Completely Not Matched - Available only in "

BUCKETS = (("Matched_All", 4, 4), ("Partial_Matches", 2, 3), ("Completely_Not_Matched", 1, 1))

UNION_COLUMNS = (
    "report_name", "report_group", "source_row_id", "recon_key", "reference",
    "transaction_date", "amount", "match_key",
)

PRESENCE_COLUMNS = tuple(f.column for f in FEEDS)
AMOUNT_COLUMNS = tuple(f"{f.column}_amount" for f in FEEDS)
LABELLED_COLUMNS = ("match_key", *PRESENCE_COLUMNS, *AMOUNT_COLUMNS, "available_count", "match_status")


def _feed(group: str) -> Feed:
    return next(f for f in FEEDS if f.group == group)


def to_common_shape(
    df: DataFrame, feed: Feed, reference: str, date: str, amount: str, with_details: bool = True
) -> DataFrame:
    """Project one clean feed onto the common columns, tagged with its name.

    With ``with_details`` false only what matches and totals need is kept (group,
    match key, date, amount), so the scans can prune every other column.
    """
    match_key = strip_text(reference).alias("match_key")
    if not with_details:
        return df.select(
            F.lit(feed.group).alias("report_group"),
            match_key,
            F.col(date).alias("transaction_date"),
            F.col(amount).cast(MONEY).alias("amount"),
        )
    return df.select(
        F.lit(feed.report_name).alias("report_name"),
        F.lit(feed.group).alias("report_group"),
        F.col("row_id").alias("source_row_id"),
        "recon_key",
        F.col(reference).alias("reference"),
        F.col(date).alias("transaction_date"),
        F.col(amount).cast(MONEY).alias("amount"),
        match_key,
    )


def union_feeds(
    ledger: DataFrame, checkout: DataFrame, transactions: DataFrame, cms: DataFrame, with_details: bool = True
) -> DataFrame:
    """Stack the four clean feeds in the common shape, keeping repeated rows.

    ``checkout`` may be the full clean gateway feed or, when ``with_details``
    is false, the per-action typing alone, which skips the per-payment shuffle.
    """
    parts = [
        to_common_shape(ledger, _feed("GL"), "reference", "transaction_date", "amount", with_details),
        to_common_shape(checkout, _feed("Checkout"), "reference", "action_date", "settlement_amount", with_details),
        to_common_shape(transactions, _feed("Transactions"), "contract_number", "transaction_date", "amount", with_details),
        to_common_shape(cms, _feed("CMS"), "target_number", "transaction_date", "settl_amount", with_details),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_raw_feeds(ledger_raw, checkout_raw, transactions_raw, cms_raw, with_details: bool = True) -> DataFrame:
    """Clean four raw feeds and stack them; the match-only form skips the gateway window."""
    checkout = feeds.clean_checkout(checkout_raw) if with_details else feeds.type_checkout(checkout_raw)
    return union_feeds(
        feeds.clean_ledger(ledger_raw),
        checkout,
        feeds.clean_transactions(transactions_raw),
        feeds.clean_cms(cms_raw),
        with_details,
    )


def _in_group(feed: Feed) -> Column:
    return F.col("report_group") == feed.group


def match_matrix(union: DataFrame, *more: Column) -> DataFrame:
    """One row per match key: a 0/1 flag and the summed amount for each feed.

    A feed with no rows still gets its columns, all zero. ``more`` are further
    aggregates over a key's rows.
    """
    flags = [F.max(F.when(_in_group(f), 1).otherwise(0)).cast("int").alias(f.column) for f in FEEDS]
    amounts = [sum0(F.when(_in_group(f), F.col("amount"))).alias(f"{f.column}_amount") for f in FEEDS]
    return union.groupBy("match_key").agg(*flags, *amounts, *more)


def presence_matrix(union: DataFrame) -> DataFrame:
    return match_matrix(union).select("match_key", *PRESENCE_COLUMNS)


def amount_matrix(union: DataFrame) -> DataFrame:
    return match_matrix(union).select("match_key", *AMOUNT_COLUMNS)


def match_status(flags: Sequence[Column], names: Sequence[str], available: Column) -> Column:
    """Describe which feeds hold a key, listing feeds in the given order."""
    present = F.concat_ws(" and ", *[F.when(f == 1, F.lit(n)) for f, n in zip(flags, names)])
    absent = F.concat_ws(" and ", *[F.when(f == 0, F.lit(n)) for f, n in zip(flags, names)])
    return (
        F.when(available == len(names), F.lit(MATCHED_ALL))
        .when(available == 1, F.concat(F.lit(ONLY_ONE), present))
        .otherwise(F.concat(F.lit(PARTIAL), present, F.lit(PARTIAL_MISSING), absent))
    )


def label_matches(matrix: DataFrame) -> DataFrame:
    """Add the number of feeds holding each key and its match status."""
    flags = [F.col(c) for c in PRESENCE_COLUMNS]
    available = sum(flags[1:], flags[0]).cast("int")
    return matrix.withColumn("available_count", available).withColumn(
        "match_status", match_status(flags, [f.group for f in FEEDS], F.col("available_count"))
    )


def reconcile_presence(union: DataFrame, include_blank: bool = True) -> DataFrame:
    """One labelled row per match key: flags, amounts, count of feeds and status.

    With ``include_blank`` false the empty key is filtered before the
    aggregate, so missing references do not form one key matched everywhere.
    """
    if not include_blank:
        union = union.filter(F.col("match_key") != "")
    return label_matches(match_matrix(union))


def bucket_of(available: Column) -> Column:
    out = None
    for name, lo, hi in BUCKETS:
        cond = available.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def match_buckets(labelled: DataFrame) -> DataFrame:
    """Each key's bucket: all four feeds, two or three, or only one."""
    return labelled.select(
        "match_key", "available_count", "match_status", bucket_of(F.col("available_count")).alias("bucket")
    )


def match_summary(labelled: DataFrame) -> DataFrame:
    """Sizes of the three buckets and the total number of keys, in one row."""
    a = F.col("available_count")
    return labelled.agg(
        F.count_if(a == 4).alias("matched_all"),
        F.count_if(a.between(2, 3)).alias("partial_matches"),
        F.count_if(a == 1).alias("completely_not_matched"),
        F.count(F.lit(1)).alias("total_keys"),
    )


def pairwise_match_summary(matrix: DataFrame, pairs=FEED_PAIRS) -> DataFrame:
    """Keys in both, only the left and only the right feed, for each pair.

    All pairs are counted by one global aggregate, then unfolded into rows.
    """
    aggs, rows = [], []
    for i, (left, right) in enumerate(pairs):
        lc, rc = F.col(_feed(left).column) == 1, F.col(_feed(right).column) == 1
        aggs += [
            F.count_if(lc & rc).alias(f"b{i}"),
            F.count_if(lc & ~rc).alias(f"l{i}"),
            F.count_if(~lc & rc).alias(f"r{i}"),
        ]
        rows.append(F.struct(
            F.lit(left).alias("left_feed"),
            F.lit(right).alias("right_feed"),
            F.col(f"b{i}").alias("in_both"),
            F.col(f"l{i}").alias("only_left"),
            F.col(f"r{i}").alias("only_right"),
        ))
    return matrix.agg(*aggs).select(F.inline(F.array(*rows)))


def source_coverage(matrix: DataFrame) -> DataFrame:
    """Per feed, keys it holds and keys it lacks; four rows, always."""
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(F.col(f.column) == 1).alias(f.column) for f in FEEDS]
    rows = [
        F.struct(
            F.lit(f.group).alias("report_name"),
            F.col(f.column).alias("available_count"),
            (F.col("total") - F.col(f.column)).alias("not_available_count"),
        )
        for f in FEEDS
    ]
    return matrix.agg(*aggs).select(F.inline(F.array(*rows)))


def recon_key_counts(union: DataFrame) -> DataFrame:
    """Rows and amount per (feed, recon key): one exchange, combined map-side."""
    return union.groupBy("report_name", "recon_key").agg(
        F.count(F.lit(1)).alias("_rows"), sum0("amount").alias("_amount")
    )


def _totals_by_feed(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("report_name").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        sum0("_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("unique_recon_keys"),
    )


def source_totals(union: DataFrame) -> DataFrame:
    """Per feed present: rows, total amount and exact distinct recon keys.

    Counting the (feed, key) groups gives the distinct count without Spark's
    distinct-aggregate rewrite, which would copy every row once per aggregate.
    """
    return _totals_by_feed(recon_key_counts(union))


def source_grand_total(union: DataFrame) -> DataFrame:
    """Per-feed totals plus a ``Grand Total`` row, present even with no rows.

    Both come from the same (feed, key) groups. The grand total's distinct
    count is over all feeds together, so a key held by two feeds counts once.
    A global aggregate always yields one row, which a rollup would not on
    empty input.
    """
    pairs = recon_key_counts(union)
    per_key = pairs.groupBy("recon_key").agg(F.sum("_rows").alias("_rows"), F.sum("_amount").alias("_amount"))
    total = per_key.agg(
        F.lit("Grand Total").alias("report_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        sum0("_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("unique_recon_keys"),
    )
    return _totals_by_feed(pairs).unionByName(total)


def approx_source_totals(union: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per-feed rows and amount, with a HyperLogLog estimate of distinct recon keys."""
    return union.groupBy("report_name").agg(
        F.count(F.lit(1)).alias("rows"),
        sum0("amount").alias("total_amount"),
        F.approx_count_distinct("recon_key", rsd).cast("double").alias("approx_unique_recon_keys"),
    )


def approx_feed_key_counts(union: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct match keys per feed, four rows, 0 for an empty feed.

    One global aggregate keeps a sketch per feed; nothing is shuffled by key.
    """
    aggs = [
        F.approx_count_distinct(F.when(_in_group(f), F.col("match_key")), rsd).alias(f.column)
        for f in FEEDS
    ]
    rows = [F.struct(F.lit(f.group).alias("report_name"), F.col(f.column).cast("double").alias("approx_keys")) for f in FEEDS]
    return union.agg(*aggs).select(F.inline(F.array(*rows)))


def daily_control_totals(union: DataFrame) -> DataFrame:
    """Rows and amount per feed and transaction date; undated rows form one row per feed."""
    return union.groupBy("report_group", "transaction_date").agg(
        F.count(F.lit(1)).alias("rows"), sum0("amount").alias("total_amount")
    )


def settlement_breaks(labelled: DataFrame) -> DataFrame:
    """References of all four feeds whose amounts disagree with the ledger's, and the feeds that differ.

    The ledger books money received as a credit, so a feed agrees when its amount
    is exactly minus the ledger's. The empty reference is left out.
    """
    differs = [F.when(F.col(f"{f.column}_amount") != -F.col("gl_amount"), F.lit(f.group)) for f in FEEDS[1:]]
    held = labelled.filter((F.col("available_count") == len(FEEDS)) & (F.col("match_key") != ""))
    return held.select("match_key", *AMOUNT_COLUMNS, F.array_compact(F.array(*differs)).alias("differing_feeds")).filter(
        F.size("differing_feeds") > 0
    )


def match_rollforward(union: DataFrame, before: datetime.date, after: datetime.date) -> DataFrame:
    """How each reference held at ``after`` moved since ``before``: cleared, still open or new.

    At a report date the rows dated up to it count, and undated rows always do.
    Both matches come from one aggregate over the stacked feeds.
    """
    def held(f: Feed, day: datetime.date) -> Column:
        counts = F.coalesce(F.col("transaction_date") <= F.lit(day), F.lit(True))
        return F.max(F.when(_in_group(f) & counts, 1).otherwise(0))

    keys = union.groupBy("match_key").agg(
        *[held(f, before).alias(f"_{f.column}") for f in FEEDS], *[held(f, after).alias(f.column) for f in FEEDS]
    )
    counted = keys.withColumns({
        "available_before": sum((F.col(f"_{c}") for c in PRESENCE_COLUMNS), F.lit(0)).cast("int"),
        "available_after": sum((F.col(c) for c in PRESENCE_COLUMNS), F.lit(0)).cast("int"),
    }).filter("available_after > 0")
    was, now, every = F.col("available_before"), F.col("available_after"), len(FEEDS)
    movement = (
        F.when(was == every, "Matched")
        .when((was > 0) & (now == every), "Cleared")
        .when(was > 0, "Still Open")
        .when(now == every, "New Matched")
        .otherwise("New Open")
    )
    status = match_status([F.col(c) for c in PRESENCE_COLUMNS], [f.group for f in FEEDS], now)
    return counted.select("match_key", was, now, status.alias("match_status"), movement.alias("movement"))

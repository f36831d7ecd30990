"""Per-feed control totals and exception lists.

Every grouped table is a ``groupBy(...).agg(...)`` with partial aggregation.
Headline (one-row) tables stack small per-part aggregates and total them in one
global aggregate, so they never need a cross join and always return one row,
zeros included, even for an empty feed.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise import MONEY
from settlewise.functions.numbers import sum0, zero
from settlewise.operators import feeds
from settlewise.operators.quality import duplicate_rows


def _count() -> Column:
    return F.count(F.lit(1))


def _metrics(df: DataFrame, **values: Column) -> DataFrame:
    return df.select(*[v.alias(k) for k, v in values.items()])


def _total_metrics(parts: list[DataFrame], names: list[str], money: set[str]) -> DataFrame:
    """Union per-part metric rows (missing metrics as 0) and sum them into one row."""
    filled = []
    for p in parts:
        cols = []
        for n in names:
            if n in p.columns:
                cols.append(F.col(n).cast(MONEY if n in money else "bigint").alias(n))
            else:
                cols.append((zero() if n in money else F.lit(0).cast("bigint")).alias(n))
        filled.append(p.select(*cols))
    stacked = filled[0]
    for p in filled[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[
        (sum0(n) if n in money else F.coalesce(F.sum(n), F.lit(0)).cast("bigint")).alias(n) for n in names
    ])


# ---------------------------------------------------------------- ledger

def gl_by_source(clean: DataFrame) -> DataFrame:
    """Lines, debit, credit and net per source group, after deduplication."""
    return clean.groupBy("source_group").agg(
        _count().alias("rows"),
        sum0("debit").alias("debit"),
        sum0("credit").alias("credit"),
    ).withColumn("net_amount", (F.col("debit") - F.col("credit")).cast(MONEY))


def gl_summary(before_dedup: DataFrame, clean: DataFrame) -> DataFrame:
    """Lines before and after deduplication, lines removed, and totals after it."""
    parts = [
        _metrics(before_dedup.agg(_count().alias("n")), rows_before_dedup=F.col("n")),
        _metrics(
            clean.agg(_count().alias("n"), sum0("debit").alias("d"), sum0("credit").alias("c")),
            rows_after_dedup=F.col("n"), total_debit=F.col("d"), total_credit=F.col("c"),
        ),
    ]
    money = {"total_debit", "total_credit"}
    out = _total_metrics(parts, ["rows_before_dedup", "rows_after_dedup", "total_debit", "total_credit"], money)
    return out.select(
        "rows_before_dedup",
        "rows_after_dedup",
        (F.col("rows_before_dedup") - F.col("rows_after_dedup")).alias("duplicates_removed"),
        "total_debit",
        "total_credit",
        (F.col("total_debit") - F.col("total_credit")).cast(MONEY).alias("net_amount"),
    )


# ---------------------------------------------------------------- gateway

PAYMENT_RECON_COLUMNS = (
    "reference", "payment_id", "latest_action_date", "currency_symbol", "capture_amount",
    "refund_amount", "net_amount", "action_count", "first_action_utc", "last_action_utc",
)


def payment_recon(typed: DataFrame) -> DataFrame:
    """Per payment: latest date, first currency, captures, refunds, net, actions, time span.

    Works on per-action typed rows (or clean rows): the latest date is this
    group's own maximum, so no window is needed. Captures and refunds split by
    the sign of the settlement, so an approved negative refund counts as a
    capture. Currency is that of the payment's lowest ``row_id``.
    """
    s = F.col("settlement_amount")
    return typed.groupBy(*feeds.PAYMENT_KEY).agg(
        F.to_date(F.max("action_date_utc")).alias("latest_action_date"),
        F.min_by("currency_symbol", "row_id").alias("currency_symbol"),
        sum0(F.when(s > 0, s)).alias("capture_amount"),
        (-sum0(F.when(s < 0, s))).cast(MONEY).alias("refund_amount"),
        sum0(s).alias("net_amount"),
        F.count("action_id").alias("action_count"),
        F.min("action_date_utc").alias("first_action_utc"),
        F.max("action_date_utc").alias("last_action_utc"),
    ).select(*PAYMENT_RECON_COLUMNS)


def unmatched_captures(payments: DataFrame) -> DataFrame:
    """Payments captured and never refunded; partly refunded ones are not listed."""
    return payments.filter((F.col("capture_amount") > 0) & (F.col("refund_amount") == 0))


def unmatched_refunds(payments: DataFrame) -> DataFrame:
    """Payments refunded without any capture in the feed."""
    return payments.filter((F.col("refund_amount") > 0) & (F.col("capture_amount") == 0))


def payment_age(payments: DataFrame, report_date: datetime.date) -> DataFrame:
    """Each unmatched capture or refund with the days from its last action to ``report_date``.

    Negative for later actions, null for payments without a readable date.
    """
    captures = unmatched_captures(payments).withColumn("exception", F.lit("Unmatched Capture"))
    refunds = unmatched_refunds(payments).withColumn("exception", F.lit("Unmatched Refund"))
    return captures.unionByName(refunds).select(
        *feeds.PAYMENT_KEY, "exception", "currency_symbol", "net_amount", "latest_action_date",
        F.datediff(F.lit(report_date), "latest_action_date").alias("age_days"),
    )


def _gateway_measures() -> list[Column]:
    return [
        F.count("action_id").alias("action_count"),
        sum0("amount").alias("amount"),
        sum0("settlement_amount").alias("settlement_amount"),
    ]


def checkout_by_action_type(typed: DataFrame) -> DataFrame:
    return typed.groupBy("action_type", "response_description").agg(*_gateway_measures())


def checkout_by_payment_method(typed: DataFrame) -> DataFrame:
    return typed.groupBy("payment_method_name").agg(*_gateway_measures())


def checkout_daily(typed: DataFrame) -> DataFrame:
    """Actions, captures, refunds and net per action date; undated actions form one row."""
    s = F.col("settlement_amount")
    return typed.groupBy("action_date").agg(
        F.count("action_id").alias("action_count"),
        sum0(F.when(s > 0, s)).alias("capture_amount"),
        (-sum0(F.when(s < 0, s))).cast(MONEY).alias("refund_amount"),
        sum0(s).alias("net_amount"),
    )


def checkout_summary(typed: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows, approved capture and refund amounts by action type, net, unmatched payments.

    Unlike the per-payment figures these split by action type: an approved
    refund's amount counts as given, so a negative refund lowers the total.
    """
    ok = F.col("is_approved")
    t = F.col("action_type")
    rows = _metrics(
        typed.agg(
            _count().alias("n"),
            sum0(F.when(ok & (t == "Capture"), F.col("amount"))).alias("cap"),
            sum0(F.when(ok & (t == "Refund"), F.col("amount"))).alias("ref"),
        ),
        total_rows=F.col("n"), approved_capture_amount=F.col("cap"), approved_refund_amount=F.col("ref"),
    )
    cap, ref = F.col("capture_amount"), F.col("refund_amount")
    unmatched = _metrics(
        payments.agg(
            F.count_if((cap > 0) & (ref == 0)).alias("uc"),
            F.count_if((ref > 0) & (cap == 0)).alias("ur"),
        ),
        unmatched_capture_payments=F.col("uc"), unmatched_refund_payments=F.col("ur"),
    )
    names = ["total_rows", "approved_capture_amount", "approved_refund_amount",
             "unmatched_capture_payments", "unmatched_refund_payments"]
    out = _total_metrics([rows, unmatched], names, {"approved_capture_amount", "approved_refund_amount"})
    return out.select(
        "total_rows",
        "approved_capture_amount",
        "approved_refund_amount",
        (F.col("approved_capture_amount") - F.col("approved_refund_amount")).cast(MONEY).alias("net_settlement_amount"),
        "unmatched_capture_payments",
        "unmatched_refund_payments",
    )


# ---------------------------------------------------------------- transactions

POSTED, NOT_POSTED = "Posted", "Not Posted"


def posting_split(clean: DataFrame) -> DataFrame:
    """Rows with flag 1 (posted) or 0 (not posted, unreadable flags included) and their status."""
    flag = F.col("is_way4_posted")
    status = F.when(flag == 1, F.lit(POSTED)).when(flag == 0, F.lit(NOT_POSTED))
    return clean.withColumn("posting_status", status).filter(F.col("posting_status").isNotNull())


def _rows_and_amount() -> list[Column]:
    return [_count().alias("rows"), sum0("amount").alias("total_amount")]


def txn_by_posting_status(clean: DataFrame) -> DataFrame:
    return clean.groupBy("is_way4_posted").agg(*_rows_and_amount())


def txn_by_payment_type(clean: DataFrame) -> DataFrame:
    return clean.groupBy("payment_type").agg(*_rows_and_amount())


def txn_daily(clean: DataFrame) -> DataFrame:
    """Rows and amount per created date; rows without a readable date are left out."""
    return clean.filter(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(*_rows_and_amount())


def duplicate_rrn_auth(clean: DataFrame) -> DataFrame:
    return duplicate_rows(clean, "rrn_auth")


def duplicate_rrn_capt(clean: DataFrame) -> DataFrame:
    """Repeated capture numbers; missing numbers are one shared empty value."""
    return duplicate_rows(clean, "rrn_capt")


def duplicate_way4_ref(clean: DataFrame) -> DataFrame:
    """Posted rows whose posted reference repeats among posted rows only."""
    return duplicate_rows(clean.filter(F.col("is_way4_posted") == 1), "way4_ref")


def repeated_reference_rows(clean: DataFrame) -> DataFrame:
    """Rows whose authorisation number, capture number or posted reference repeats.

    One scan: each row yields up to three (kind, value) pairs, the posted
    reference only for posted rows; a single aggregate counts rows per pair
    (partial aggregation combines a hot value map-side), and a global
    aggregate sums the counts above one per kind. One row, zeros included.
    """
    posted = F.col("is_way4_posted") == 1
    pairs = F.array(
        F.struct(F.lit("rrn_auth").alias("kind"), F.col("rrn_auth").alias("value")),
        F.struct(F.lit("rrn_capt").alias("kind"), F.col("rrn_capt").alias("value")),
        F.when(posted, F.struct(F.lit("way4_ref").alias("kind"), F.col("way4_ref").alias("value"))),
    )
    keys = clean.select(F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p")).select("p.kind", "p.value")
    per_value = keys.groupBy("kind", "value").agg(_count().alias("n"))
    n = F.col("n")

    def repeated(kind: str) -> Column:
        return F.coalesce(F.sum(F.when((F.col("kind") == kind) & (n > 1), n)), F.lit(0)).cast("bigint")

    return per_value.agg(
        repeated("rrn_auth").alias("duplicate_rrn_auth_rows"),
        repeated("rrn_capt").alias("duplicate_rrn_capt_rows"),
        repeated("way4_ref").alias("duplicate_way4_ref_rows"),
    )


def txn_summary(clean: DataFrame) -> DataFrame:
    """Rows and amount for all, posted and unposted; rows with repeated references."""
    flag, amount = F.col("is_way4_posted"), F.col("amount")
    main = _metrics(
        clean.agg(
            _count().alias("n"), sum0(amount).alias("a"),
            F.count_if(flag == 1).alias("pn"), sum0(F.when(flag == 1, amount)).alias("pa"),
            F.count_if(flag == 0).alias("un"), sum0(F.when(flag == 0, amount)).alias("ua"),
        ),
        total_rows=F.col("n"), total_amount=F.col("a"), posted_rows=F.col("pn"),
        posted_amount=F.col("pa"), not_posted_rows=F.col("un"), not_posted_amount=F.col("ua"),
    )
    names = ["total_rows", "total_amount", "posted_rows", "posted_amount", "not_posted_rows",
             "not_posted_amount", "duplicate_rrn_auth_rows", "duplicate_rrn_capt_rows",
             "duplicate_way4_ref_rows"]
    return _total_metrics([main, repeated_reference_rows(clean)], names, {"total_amount", "posted_amount", "not_posted_amount"})


# ---------------------------------------------------------------- CMS

def cms_by_transaction_type(clean: DataFrame) -> DataFrame:
    return clean.groupBy("trans_type").agg(_count().alias("rows"), sum0("settl_amount").alias("total_amount"))


def cms_daily(clean: DataFrame) -> DataFrame:
    """Rows and amount per transaction date; undated rows are left out."""
    return (
        clean.filter(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(_count().alias("rows"), sum0("settl_amount").alias("total_amount"))
    )


def duplicate_targets(clean: DataFrame) -> DataFrame:
    """Rows whose target repeats; blank targets are one shared value."""
    return duplicate_rows(clean, "target_number")


def cms_summary(clean: DataFrame) -> DataFrame:
    """Rows, amount, distinct targets, rows with repeated targets, date range; one row.

    Everything comes from one per-target aggregate (one exchange), then a
    global aggregate over the targets.
    """
    per_target = clean.groupBy("target_number").agg(
        _count().alias("n"),
        F.sum("settl_amount").alias("amt"),
        F.min("trans_date").alias("lo"),
        F.max("trans_date").alias("hi"),
    )
    n = F.col("n")
    return per_target.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total_rows"),
        sum0("amt").alias("total_amount"),
        F.count(F.lit(1)).alias("unique_targets"),
        F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)).cast("bigint").alias("duplicate_target_rows"),
        F.min("lo").alias("earliest_trans_date"),
        F.max("hi").alias("latest_trans_date"),
    )

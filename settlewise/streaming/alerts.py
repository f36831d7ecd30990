"""Alerts for gateway captures that stay without a card-system posting, while both feeds arrive.

Two streams with progress of their own keep two tables: the captures, and per
reference and week the first and last posting. All postings of a capture's own
week are near enough; of the weeks beside it, the last or first one tells. So a
capture meets three rows however many postings its reference has, and a posting
that comes late simply withdraws the alert.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.operators import feeds
from settlewise.sources.tables import prepare_feed
from settlewise.streaming.upsert import read_upserted, upserter

WAIT_DAYS = 7
ALERT_COLUMNS = ("row_id", "reference", "payment_id", "settlement_amount", "action_date_utc", "due_at")


def _week(at: str):
    return F.floor(F.unix_date(F.to_date(at)) / WAIT_DAYS)


def _start(rows: DataFrame, table_dir: str, checkpoint_dir: str, keys: list[str], mode: str):
    return (
        rows.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upserter(table_dir, keys))
        .trigger(availableNow=True)
        .start()
    )


def start_captures(raw_gateway: DataFrame, table_dir: str, checkpoint_dir: str):
    """Keep every dated capture with a reference in ``table_dir``."""
    typed = feeds.type_checkout(prepare_feed(raw_gateway, "gateway_actions"))
    captures = typed.filter((F.col("settlement_amount") > 0) & (F.col("reference") != "") & F.col("action_date_utc").isNotNull())
    rows = captures.select("row_id", "reference", "payment_id", "settlement_amount", "action_date_utc")
    return _start(rows, table_dir, checkpoint_dir, ["row_id"], "append")


def start_postings(raw_cms: DataFrame, table_dir: str, checkpoint_dir: str):
    """Keep the first and last posting of each reference and week in ``table_dir``."""
    cms = feeds.clean_cms(prepare_feed(raw_cms, "cms_postings")).filter((F.col("target_number") != "") & F.col("trans_date").isNotNull())
    weeks = cms.groupBy(F.col("target_number").alias("posted_reference"), _week("trans_date").alias("posted_week")).agg(
        F.min("trans_date").alias("first_posting"), F.max("trans_date").alias("last_posting")
    )
    return _start(weeks, table_dir, checkpoint_dir, ["posted_reference", "posted_week"], "update")


def unposted_captures(spark: SparkSession, captures_dir: str, postings_dir: str, until: datetime.datetime) -> DataFrame:
    """Captures due by ``until`` without a posting of their reference within the waiting time before or after."""
    wait = F.make_dt_interval(F.lit(WAIT_DAYS))
    due = read_upserted(spark, captures_dir).withColumn("due_at", F.col("action_date_utc") + wait).filter(F.col("due_at") <= F.lit(until))
    postings = read_upserted(spark, postings_dir)
    near = due.select("row_id", "reference", "action_date_utc", F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("beside")).join(
        postings, (F.col("reference") == F.col("posted_reference")) & (_week("action_date_utc") + F.col("beside") == F.col("posted_week"))
    )
    at = F.col("action_date_utc")
    posted = near.filter((F.col("last_posting") >= at - wait) & (F.col("first_posting") <= at + wait)).select("row_id").distinct()
    return due.join(posted, "row_id", "left_anti").select(*ALERT_COLUMNS)

"""Daily close of the gateway's settlement while actions arrive.

A day closes ``GRACE_DAYS`` after its end, by UTC. Actions received by then are on
time; later ones, undated ones and those without a time of receipt are adjustments.

Three tables grow with the stream, one folder per micro-batch, which a replay of
that batch writes again: ``arrived`` holds each batch's sums by day, ``closed_days``
each closed day's figures, written once, and ``adjustments`` every adjustment. A
day is written once an action is received after its close. Actions arrive in order
of receipt; should one break that order and come after its day was written, it is
booked as an adjustment, so that closed figures stand and no amount is lost.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.functions.numbers import sum0
from settlewise.operators import feeds
from settlewise.sources.tables import prepare_feed
from settlewise.streaming.upsert import BATCH

GRACE_DAYS = 1
ARRIVED, CLOSED_DAYS, ADJUSTMENTS = "arrived", "closed_days", "adjustments"
COLUMNS = ("action_date", "closed_rows", "closed_amount", "adjustment_rows", "adjustment_amount")


def _close() -> Column:
    """The moment at which ``action_date`` closes."""
    return F.timestamp_seconds((F.unix_date("action_date").cast("bigint") + 1 + GRACE_DAYS) * 86400)


def _latest_receipt(arrived: DataFrame):
    """The last time of receipt, as microseconds since 1970; None before the first."""
    return arrived.agg(F.max(F.unix_micros("latest_received_at"))).first()[0]


def _closed_by(latest: int | None) -> Column:
    return F.lit(False) if latest is None else F.coalesce(F.unix_micros(_close()) < latest, F.lit(False))


def close_batch(rows: DataFrame, batch_id: int, table_dir: str) -> None:
    """Book one micro-batch of typed gateway actions and write the days that it closes."""
    spark = rows.sparkSession

    def place(table: str) -> str:
        return os.path.join(table_dir, table, f"{BATCH}={batch_id}")

    def arrived() -> DataFrame:
        return spark.read.parquet(os.path.join(table_dir, ARRIVED))

    before = _latest_receipt(arrived().filter(F.col(BATCH) < batch_id)) if batch_id else None
    on_time = F.coalesce(F.col("received_at") <= _close(), F.lit(False)) & ~_closed_by(before)
    booked = rows.withColumn("on_time", on_time)
    booked.filter(~F.col("on_time")).drop("on_time").write.mode("overwrite").parquet(place(ADJUSTMENTS))
    sums = booked.groupBy("action_date", "on_time").agg(
        F.count(F.lit(1)).alias("rows"), sum0("settlement_amount").alias("amount"), F.max("received_at").alias("latest_received_at")
    )
    sums.write.mode("overwrite").parquet(place(ARRIVED))

    so_far = arrived().filter(F.col(BATCH) <= batch_id)
    closing = so_far.filter(F.col("on_time") & _closed_by(_latest_receipt(so_far)) & ~_closed_by(before))
    figures = closing.groupBy("action_date").agg(F.sum("rows").alias("closed_rows"), sum0("amount").alias("closed_amount"))
    figures.write.mode("overwrite").parquet(place(CLOSED_DAYS))


def start_daily_close(raw_gateway: DataFrame, table_dir: str, checkpoint_dir: str):
    """Keep the three tables in ``table_dir`` current as gateway actions arrive, in order of receipt."""
    typed = feeds.type_checkout(prepare_feed(raw_gateway, "gateway_actions"))
    rows = typed.select("row_id", "reference", "payment_id", "action_id", "action_date", "settlement_amount", "received_at")
    return (
        rows.writeStream.queryName("daily_close")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: close_batch(batch, batch_id, table_dir))
        .trigger(availableNow=True)
        .start()
    )


def day_figures(spark: SparkSession, table_dir: str) -> DataFrame:
    """On-time and adjustment figures of every day; a day still open shows what has arrived so far."""

    def read(table: str) -> DataFrame:
        return spark.read.parquet(os.path.join(table_dir, table))

    closed = read(CLOSED_DAYS).drop(BATCH)
    arrived = read(ARRIVED)
    still_open = arrived.filter(F.col("on_time") & ~_closed_by(_latest_receipt(arrived))).select(
        "action_date", F.col("rows").alias("closed_rows"), F.col("amount").alias("closed_amount")
    )
    late = read(ADJUSTMENTS).select("action_date", F.lit(1).alias("adjustment_rows"), F.col("settlement_amount").alias("adjustment_amount"))
    parts = closed.unionByName(still_open).unionByName(late, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("closed_rows", "adjustment_rows")]
    amounts = [sum0(c).alias(c) for c in ("closed_amount", "adjustment_amount")]
    return parts.groupBy("action_date").agg(*counts, *amounts).select(*COLUMNS)

"""Upsert sink for streaming aggregates: append changed keys, read the latest of each.

A streaming aggregation in ``update`` mode emits, per micro-batch, the full
current values of every key that changed. This sink writes them to a folder of
the batch's own and changes no earlier file, so a batch costs the keys it
changed, and a stop at any point loses nothing: the replay writes the same
folder again, and until then each key has its value of the batch before.

Readers take each key's row of its latest batch. Old values stay on disk; to
shed them, write the result of ``read_upserted`` to a table of its own.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH, KEY = "_batch", "_key"


def upsert(batch: DataFrame, batch_id: int, table_dir: str, keys: Sequence[str]) -> None:
    """Write ``batch`` (full values of changed keys) as the newest values of the table at ``table_dir``.

    A null key (an undated day) is a key like any other.
    """
    keyed = batch.withColumn(KEY, F.to_json(F.struct(*keys)))
    keyed.write.mode("overwrite").parquet(os.path.join(table_dir, f"{BATCH}={batch_id}"))


def upserter(table_dir: str, keys: Sequence[str]):
    """A ``foreachBatch`` function that upserts each micro-batch into ``table_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id, table_dir, keys)

    return write


def earlier_batches(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame | None:
    """All rows that batches before ``batch_id`` wrote; None for the first batch."""
    return spark.read.parquet(table_dir).filter(F.col(BATCH) < batch_id) if batch_id else None


def read_upserted(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest row of every key. Each task sends at most one row per key to the shuffle."""
    newest = Window.partitionBy(KEY).orderBy(F.desc(BATCH))
    rows = spark.read.parquet(table_dir).withColumn("_rank", F.row_number().over(newest))
    return rows.filter(F.col("_rank") == 1).drop("_rank", KEY, BATCH)

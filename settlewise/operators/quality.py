"""Row-quality operators: blank and footer rows, first-row dedup, repeated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewise.operators.joins import own_shuffle


def drop_blank_rows(df: DataFrame, data_columns: Sequence[str]) -> DataFrame:
    """Drop rows whose data columns are all null; bookkeeping columns do not count."""
    return df.dropna(how="all", subset=list(data_columns))


def drop_total_rows(df: DataFrame, column: str = "invoice_description", marker: str = "Total") -> DataFrame:
    """Drop footer rows whose ``column`` is exactly ``marker``; null rows stay."""
    return df.filter(~F.col(column).eqNullSafe(marker))


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: str = "row_id") -> DataFrame:
    """Keep the row with the lowest ``order`` per key; null equals null.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per key: a key holding a
    large share of the rows cannot swamp the task that owns it. The result does
    not depend on partitioning because ``order`` is unique.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def duplicate_rows(df: DataFrame, key: str, copies: str = "copies") -> DataFrame:
    """Every row whose ``key`` value occurs more than once, with the number of copies.

    Counts come from a partial aggregate, so a hot value is combined map-side;
    the rows then meet the repeated values in a join that adaptive execution
    can split when one value dominates. No group is gathered into one task.
    """
    repeated = (
        df.groupBy(F.col(key).alias("_repeated"))
        .agg(F.count(F.lit(1)).alias(copies))
        .filter(F.col(copies) > 1)
    )
    return df.join(repeated, F.col(key) == own_shuffle(F.col("_repeated"))).drop("_repeated")

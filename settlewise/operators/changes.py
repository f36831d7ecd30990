"""What changed between two runs: digests per part of the keys first, then the rows of parts that differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "part"
# Parts that the keys are dealt into; only parts that differ between two runs are read again.
PARTS = 32


def in_parts(rows: DataFrame, key: str, parts: int = PARTS) -> DataFrame:
    """Add each row's part, which depends on its key alone, and bring the rows of a part together."""
    return rows.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")).repartition(PART)


def part_digests(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per part, the number of rows and a digest that does not depend on their order."""
    return rows.groupBy(PART).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("digest")
    )


def differing_parts(before: DataFrame, after: DataFrame) -> list[int]:
    """Parts whose digests differ; there are never more than the keys are dealt into."""
    other = after.select(F.col(PART).alias("_part"), F.col("rows").alias("_rows"), F.col("digest").alias("_digest"))
    same = F.col("rows").eqNullSafe(F.col("_rows")) & F.col("digest").eqNullSafe(F.col("_digest"))
    found = before.join(other, F.col(PART) == F.col("_part"), "full").filter(~same)
    return [r[0] for r in found.select(F.coalesce(PART, "_part")).collect()]


def changed_rows(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str], status: str) -> DataFrame:
    """One row per ``key`` whose ``columns`` differ: what happened to it, in which columns, and its ``status`` in both runs."""
    old = before.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_{c}") for c in columns])
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in columns]))
    added, removed = F.col("_key").isNull(), F.col(key).isNull()
    change = F.when(added, "Added").when(removed, "Removed").otherwise("Changed")
    return (
        after.select(key, *columns).join(old, F.col(key) == F.col("_key"), "full")
        .withColumn("differs", differs).filter(added | removed | (F.size("differs") > 0))
        .select(
            F.coalesce(key, "_key").alias(key), change.alias("change"),
            F.when(added | removed, F.array().cast("array<string>")).otherwise(F.col("differs")).alias("changed_columns"),
            F.col(f"_{status}").alias("status_before"), F.col(status).alias("status_after"),
        )
    )

"""Left outer equi-join that stays balanced when keys are blank or hot.

Two kinds of key would otherwise pile up in one task:

- Blank keys (null or empty) never match, yet a plain outer join still sends
  them all to one partition. Here each blank left row joins on a key of its
  own, a hash of the row, so they spread evenly, and the join condition keeps
  them from matching anything.
- A key held by very many right-side rows. Adaptive execution can split a
  skewed left side of a left outer join, but never the right side. Keys with
  more than ``rows_per_bucket`` right rows are therefore salted: their right
  rows spread over ``ceil(n / rows_per_bucket)`` buckets by a hash of a unique
  column (deterministic, so a retried task sees the same split), and each
  left row with such a key is repeated once per bucket. A hot key certainly
  has partners, so rows that found none only because of the salting are
  dropped; the result is exactly the left outer join.

The left side is read once, so chained hops do not recompute earlier ones.
At most (right rows / ``rows_per_bucket``) keys can be hot, so the table of hot
keys is sent to every task, and each side is shuffled only for the join itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Right-side rows per key beyond which the key is split into salted buckets.
DEFAULT_ROWS_PER_BUCKET = 100_000

# Prefix of the per-row join key given to blank left keys.
_BLANK_PREFIX = "\u0000blank:"


def own_shuffle(key) -> F.Column:
    """A text key under an expression that the planner does not equate with the key.

    Totals grouped by a key already lie where a join on it needs them, and then
    adaptive execution cannot split a hot key of that join. Joined on this, they
    are dealt out again (one row per key) and it can.
    """
    return F.concat(key, F.lit(""))


def _blank(df: DataFrame, name: str) -> F.Column:
    """Null, or empty for a text key."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, StringType):
        return c.isNull() | (c == "")
    return c.isNull()


def balanced_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    right_unique: str,
    rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON ``left_key = right_key``; blank keys never match.

    ``right_unique`` names a unique, non-null right column. Column names of the
    two sides must not collide. ``rows_per_bucket=None`` turns salting off, for
    a right side whose keys are unique.
    """
    # Keys are compared as text, so a blank left row's own key (text) fits any key type.
    lk, rk = F.col(left_key).cast("string"), F.col(right_key).cast("string")
    left_cols, right_cols = left.columns, right.columns

    right_keyed = right.filter(~_blank(right, right_key))
    if rows_per_bucket is None:
        hot = right_keyed.select(rk.alias("_hot_key"), F.lit(1).alias("_buckets")).filter(F.lit(False))
    else:
        hot = (
            right_keyed.groupBy(rk.alias("_hot_key"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > rows_per_bucket)
            .select("_hot_key", F.ceil(F.col("_n") / rows_per_bucket).cast("int").alias("_buckets"))
        )
    hot = F.broadcast(hot)

    blank = _blank(left, left_key)
    own_key = F.concat(F.lit(_BLANK_PREFIX), F.xxhash64(*[F.col(c) for c in left_cols]).cast("string"))
    left_tagged = (
        left.withColumn("_blank", blank)
        .withColumn("_join_key", F.when(F.col("_blank"), own_key).otherwise(lk))
        .join(hot, F.col("_join_key") == F.col("_hot_key"), "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
        .drop("_hot_key")
    )
    right_tagged = (
        right_keyed.join(hot, rk == F.col("_hot_key"), "left")
        .withColumn("_rsalt", F.pmod(F.xxhash64(F.col(right_unique)), F.coalesce(F.col("_buckets"), F.lit(1))).cast("int"))
        .drop("_hot_key", "_buckets")
    )
    cond = (F.col("_join_key") == rk) & (F.col("_salt") == F.col("_rsalt")) & ~F.col("_blank")
    joined = left_tagged.join(right_tagged, cond, "left")
    salting_miss = F.col("_buckets").isNotNull() & F.col(right_unique).isNull()
    return joined.filter(~salting_miss).select(*left_cols, *right_cols)

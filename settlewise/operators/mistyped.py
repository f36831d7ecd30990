"""References that are probably the same one mistyped, found through what is left of them without one character.

Two texts are one slip apart (a character replaced, added, left out, or swapped
with its neighbour) only if they agree once a character is taken out of one or
of both. Every reference is therefore listed under a hash of each text that is
one character shorter. References that meet there with an equal amount are
compared exactly. Few can meet in one place, since all of them differ from the
shorter text in a single character, so each place is gathered and the list is
made and shuffled once.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from settlewise.operators.presence import AMOUNT_COLUMNS, FEEDS, match_status

# An odd number with well-mixed bits, and the one that undoes it, modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_UNDO = pow(_BASE, -1, 1 << 64)


def shortened_hashes(text: str) -> np.ndarray:
    """Hashes of ``text`` and of every text left when one of its characters is taken out, in time linear in its length."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    codes = (codes * np.uint64(_BASE)) ^ (codes << np.uint64(29))
    powers = np.multiply.accumulate(np.full(len(codes), _BASE, np.uint64))
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers, dtype=np.uint64)])
    # What follows the missing character moves up by one place.
    without = upto[:-1] + (upto[-1] - upto[1:]) * np.uint64(_UNDO)
    return np.unique(np.append(without, upto[-1])).view(np.int64)


def one_slip_apart(a: str, b: str) -> bool:
    """Whether one character replaced, added or left out, or two neighbours swapped, turn ``a`` into ``b``."""
    start = len(os.path.commonprefix([a, b]))
    a, b = a[start:], b[start:]
    end = len(os.path.commonprefix([a[::-1], b[::-1]]))
    a, b = a[: len(a) - end], b[: len(b) - end]
    return max(len(a), len(b)) == 1 or (len(a) == len(b) == 2 and a == b[::-1])


@F.pandas_udf(ArrayType(LongType()))
def _listed_under(keys: pd.Series) -> pd.Series:
    return keys.map(shortened_hashes)


@F.pandas_udf(BooleanType())
def _near(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([one_slip_apart(x, y) for x, y in zip(a, b)], dtype=bool)


def _status(held: Column) -> Column:
    """The match label of a key from the bits of the feeds that hold it."""
    flags = [F.getbit(held, F.lit(i)) for i in range(len(FEEDS))]
    return match_status(flags, [f.group for f in FEEDS], F.bit_count(held))


def mistyped_references(labelled: DataFrame) -> DataFrame:
    """Pairs of references one slip apart that no feed holds both of and that have an equal amount.

    Takes the labelled match. Signs do not matter and zero amounts do not count.
    The amount is part of what references meet under, so common beginnings or
    frequent amounts alone bring none together.
    """
    held = sum((F.col(f.column) * 2**i for i, f in enumerate(FEEDS)), F.lit(0)).cast("int")
    amounts = F.array_distinct(F.filter(F.array(*[F.abs(c) for c in AMOUNT_COLUMNS]), lambda a: a > 0))
    keys = labelled.filter(F.col("match_key") != "").select("match_key", held.alias("held"), amounts.alias("amounts")).filter(F.size("amounts") > 0)
    listed = keys.withColumn("listed", F.explode(_listed_under("match_key"))).withColumn("amount", F.explode("amounts")).drop("amounts")
    # Most references are alone in their places; these leave before anything is gathered.
    place = ("listed", "amount")
    shared = listed.withColumn("_references", F.count(F.lit(1)).over(Window.partitionBy(*place))).filter("_references > 1")
    gathered = shared.groupBy(*place).agg(F.collect_list(F.struct("match_key", "held")).alias("all"))
    others = F.filter("all", lambda o: (F.col("one.match_key") < o["match_key"]) & (F.col("one.held").bitwiseAND(o["held"]) == 0))
    pairs = gathered.select("amount", "all", F.explode("all").alias("one")).select("amount", "one", F.explode(others).alias("other")).select(
        "one.match_key", F.col("other.match_key").alias("other_match_key"), "one.held", F.col("other.held").alias("other_held"), "amount"
    )
    met = pairs.groupBy("match_key", "other_match_key", "held", "other_held").agg(F.max("amount").alias("amount"))
    return met.filter(_near("match_key", "other_match_key")).select(
        F.col("match_key").alias("reference"), F.col("other_match_key").alias("other_reference"), "amount",
        _status(F.col("held")).alias("match_status"), _status(F.col("other_held")).alias("other_match_status"),
    )

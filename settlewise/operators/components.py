"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.sources.bundles import shared_dir

# Edges per partition between rounds; smaller graphs would spend their time on near-empty files.
EDGES_PER_PARTITION = 50_000


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link each node's larger (or, if ``small``, smaller) neighbours to the least node next to it."""
    reverse = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    # Edges are held as (larger, smaller), so the small star needs no reversed copy.
    near = edges if small else edges.unionByName(reverse)
    least = near.groupBy(F.col("a").alias("_node")).agg(F.min("b").alias("_least"))
    joined = near.join(least, F.col("a") == F.col("_node"))
    if small:
        linked = joined.select(F.col("b").alias("a"), F.col("_least").alias("b")).unionByName(
            least.select(F.col("_node").alias("a"), F.col("_least").alias("b"))
        )
    else:
        linked = joined.filter(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.least("a", "_least").alias("b")
        )
    return linked.filter(F.col("a") > F.col("b")).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (its least id) of every node that an edge links to another.

    Large-star and small-star steps alternate until the edges no longer change,
    which takes a number of rounds that grows with the logarithm of the longest
    chain. Nothing but a count and a checksum of the edges reaches the driver.
    Each round is written to the checkpoint folder, so a lost executor does not
    set the rounds back. Null ids and edges from a node to itself are ignored.
    """
    shared_dir(edges.sparkSession)
    x, y = F.col(a), F.col(b)
    current = edges.filter(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct().checkpoint()
    mark = None
    while True:
        row = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == mark:
            break
        mark = tuple(row)
        parts = 1 + row[0] // EDGES_PER_PARTITION
        stars = _star(current, small=False).coalesce(parts)
        current = _star(stars, small=True).coalesce(parts).checkpoint()
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )

"""Assign rows to shards on a consistent-hash ring with virtual nodes and bounded loads.

Each shard has many virtual nodes on a ring of ``CELLS`` cells, and each row's
key hashes to a cell. A row belongs to the next virtual node clockwise; when
that shard is full, it goes on clockwise to the next one that is not. Shards
hold equally many rows, at most one apart, and only the overflow moves.

Only the number of rows per cell reaches the driver (at most ``CELLS`` numbers
at any table size). It walks the ring once and returns, per cell, which ranks
go to which shard. The rows find their rank within the cell by a window over
narrow columns, so one task never holds more than a cell's keys.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 65_536
VIRTUAL_NODES = 128


def _next_open(node: int, following: list[int]) -> int:
    """The first virtual node from ``node`` on whose shard has room, shortening the way for later calls."""
    seen = []
    while following[node] != node:
        seen.append(node)
        node = following[node]
    for n in seen:
        following[n] = node
    return node


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order."""

    def cell(shard: int, copy: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{copy}".encode(), digest_size=8).digest()) % CELLS

    return sorted((cell(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def place_cells(counts: dict[int, int], nodes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, end rank, shard, slot of the first rank) for all rows of each cell.

    ``counts`` has the rows per cell. First every shard takes rows of its own
    arcs up to its capacity, then the overflow goes on clockwise.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    following = list(range(len(nodes)))
    placed, overflow = [], []
    node = 0

    def take(cell: int, rank: int, end: int, shard: int) -> int:
        n = min(end - rank, room[shard] - used[shard])
        if n:
            placed.append((cell, rank, rank + n, shard, used[shard]))
            used[shard] += n
        return rank + n

    for cell in sorted(counts):
        while node < len(nodes) and nodes[node][0] < cell:
            node += 1
        home = node % len(nodes)
        rank = take(cell, 0, counts[cell], nodes[home][1])
        if rank < counts[cell]:
            overflow.append((cell, rank, home))
    for cell, rank, at in overflow:
        while rank < counts[cell]:
            at = _next_open(at, following)
            shard = nodes[at][1]
            rank = take(cell, rank, counts[cell], shard)
            if used[shard] == room[shard]:
                following[at] = (at + 1) % len(nodes)
    return placed


def assign_shards(rows: DataFrame, key: Column | str, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its gapless position there from 0.

    ``rows`` should be narrow (ids and sizes, not texts) and is read twice.
    Rows with equal keys are told apart by their other columns; null keys hash
    like a value. Existing columns named ``shard`` and ``slot`` are replaced.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    key = F.col(key) if isinstance(key, str) else key
    place = F.xxhash64(key, *[F.col(c) for c in kept])
    located = rows.select(*kept, place.alias("_place")).withColumn("_cell", F.pmod("_place", F.lit(CELLS)).cast("int"))
    counts = {r["_cell"]: r["n"] for r in located.groupBy("_cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return rows.select(*kept, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    pieces = spark.createDataFrame(
        place_cells(counts, ring_nodes(shards, virtual_nodes), shards),
        "_at int, _from long, _end long, shard int, _slot long",
    )
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_place")) - 1
    # A few ranges per cell at most, so their table is bounded by the ring's size.
    fits = (F.col("_cell") == F.col("_at")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_end"))
    joined = located.withColumn("_rank", rank.cast("long")).join(F.broadcast(pieces), fits)
    return joined.select(*kept, "shard", (F.col("_slot") + F.col("_rank") - F.col("_from")).alias("slot"))

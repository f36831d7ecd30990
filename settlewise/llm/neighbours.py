"""Approximate nearest neighbours by cosine over learned partitions.

The neighbour graph of a bounded sample is cut into equal parts with few edges
between them, by halving it again and again along its slowest mode. A small
softmax classifier learns in which parts the neighbours of a vector lie. Every
vector is indexed under its most probable part; a query is sent to its several
most probable parts, as many as the sample needs for the wanted recall, and all
their vectors are reranked by exact cosine in double precision.

Parts are processed in blocks of bounded size on both sides, so neither a large
part nor a vector that occurs a million times lands in one task. Vectors that
are null, empty or zero, or hold null or non-finite components, take no part;
neither do rows whose length differs from the most common one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 16
SAMPLE_ROWS = 4000
TARGET_RECALL = 0.97
BLOCK_ROWS = 8192


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def neighbour_lists(x: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` nearest other rows of each unit vector."""
    out = np.empty((len(x), k), np.int64)
    for a in range(0, len(x), 1024):
        near = x[a : a + 1024] @ x.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        out[a : a + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(near: np.ndarray, parts: int, steps: int = 60, seed: int = 3) -> np.ndarray:
    """Part of each node of a neighbour graph; sizes differ by one or so and few edges are cut."""
    part = np.zeros(len(near), np.int64)
    rng = np.random.default_rng(seed)
    for _ in range(int(math.log2(parts))):
        cut = np.zeros(len(near), np.int64)
        for p in np.unique(part):
            nodes = np.flatnonzero(part == p)
            local = np.full(len(near), -1)
            local[nodes] = np.arange(len(nodes))
            edges = local[near[nodes]]
            inside = edges >= 0
            degree = inside.sum(1) + 1
            value = rng.normal(size=len(nodes))
            for _ in range(steps):
                value = (value + np.where(inside, value[edges], 0).sum(1)) / degree
                back = np.bincount(edges[inside], weights=np.repeat(value, inside.sum(1)), minlength=len(nodes))
                value = (value + back / np.maximum(np.bincount(edges[inside], minlength=len(nodes)), 1)) / 2
                value -= value.mean()
                value /= np.linalg.norm(value) + 1e-12
            cut[nodes[np.argsort(value, kind="stable")[len(nodes) // 2 :]]] = 1
        part = part * 2 + cut
    return part


@dataclass
class PartitionIndex:
    """Classifier weights (bias last) per part, the vectors' length, and how many parts a query visits."""

    weights: np.ndarray
    length: int
    probes: int

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """Parts of each unit vector, most probable first."""
        return np.argsort(-(x @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def fit_partitions(x: np.ndarray, parts: int = PARTS, recall: float = TARGET_RECALL, k: int = 10) -> PartitionIndex:
    """Learn the partition from sample rows ``x`` and choose the number of probes."""
    x = _unit(np.unique(x, axis=0))
    if len(x) <= 8 * parts:  # too few to learn from: one part that every query visits
        return PartitionIndex(np.zeros((x.shape[1] + 1, 1)), x.shape[1], 1)
    near = neighbour_lists(x, k)
    part = balanced_parts(near, parts)
    target = np.stack([np.bincount(p, minlength=parts) for p in np.column_stack([part[near], part])]) / (k + 1)
    w = np.zeros((x.shape[1] + 1, parts))
    inputs = np.column_stack([x, np.ones(len(x))])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, 301):
        z = inputs @ w
        z = np.exp(z - z.max(1, keepdims=True))
        grad = inputs.T @ (z / z.sum(1, keepdims=True) - target) / len(x)
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        w -= 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    index = PartitionIndex(w, x.shape[1], parts)
    order = index.ranked(x)
    rank = np.argsort(order, axis=1)  # place of each part in a query's order
    needed = np.sort(np.take_along_axis(rank, order[near[:, :5], 0], axis=1).ravel())
    index.probes = int(needed[min(len(needed) - 1, math.ceil(recall * len(needed)))]) + 1
    return index


def usable_vectors(rows: DataFrame, vector: str) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(v) > 0) & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def within_range(vector: str) -> Column:
    """The vector times a power of two that brings its largest component near one.

    Its direction stays exactly the same, and squares neither overflow nor vanish.
    """
    v = F.col(vector).cast("array<double>")
    size = F.floor(F.log2(F.array_max(F.transform(v, lambda x: F.abs(x)))))
    factor = F.pow(F.lit(2.0), -F.greatest(F.lit(-1000), F.least(F.lit(1000), size)))
    return F.transform(v, lambda x: x * factor)


def build_index(vectors: DataFrame, id: str, vector: str, parts: int = PARTS, sample_rows: int = SAMPLE_ROWS) -> PartitionIndex | None:
    """Fit on about ``sample_rows`` distinct vectors, picked by a hash of the vector so that copies count once."""
    usable = vectors.filter(usable_vectors(vectors, vector))
    sizes = usable.groupBy(F.size(vector).alias("length")).agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct(F.xxhash64(vector)).alias("distinct")
    )
    top = sizes.orderBy(F.desc("n"), "length").first()
    if top is None:
        return None
    draw = F.pmod(F.xxhash64(vector), F.lit(1_000_000)) / 1_000_000
    sample = usable.filter((F.size(vector) == top["length"]) & (draw < sample_rows / top["distinct"]))
    rows = sample.select(within_range(vector).alias("v")).distinct().toArrow().column("v")
    flat = rows.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return fit_partitions(flat.reshape(-1, top["length"]), parts) if len(flat) else PartitionIndex(
        np.zeros((top["length"] + 1, 1)), top["length"], 1
    )


def _nearest(queries: np.ndarray, query_ids: np.ndarray, found: np.ndarray, ids: np.ndarray, k: int):
    """(query id, id, cosine) of the ``k`` nearest rows for each query; ties go to the smaller id."""
    # Of equal vectors only the k + 1 smallest ids can be among the nearest k others.
    order = np.lexsort((ids, np.unique(found, axis=0, return_inverse=True)[1].ravel()))
    found, ids = found[order], ids[order]
    new = np.append(True, (found[1:] != found[:-1]).any(1))
    begin = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    few = np.arange(len(new)) - begin <= k
    found, ids = found[few], ids[few]
    norms, query_norms = np.sqrt((found**2).sum(1)), np.sqrt((queries**2).sum(1))
    for a in range(0, len(queries), 256):
        near = (queries[a : a + 256] @ found.T) / norms / query_norms[a : a + 256, None]
        near[query_ids[a : a + 256, None] == ids] = -np.inf
        for q, row in enumerate(near, start=a):
            n = min(k, np.isfinite(row).sum())
            if not n:
                continue
            close = np.flatnonzero(row >= np.partition(row, len(row) - n)[len(row) - n] - 1e-12)
            # Sums in one fixed order, so that equal vectors score equally in every task.
            exact = np.array([math.fsum(found[c] * queries[q]) for c in close]) / (norms[close] * query_norms[q])
            for c in np.lexsort((ids[close], -exact))[:n]:
                if ids[close[c]] != query_ids[q]:
                    yield query_ids[q], ids[close[c]], exact[c]


def search(
    vectors: DataFrame, queries: Column, index: PartitionIndex | None, id: str, vector: str, k: int = 5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's ``id`` and ``score`` for the rows that ``queries`` selects.

    All other rows are candidates. ``id`` must be unique and integral.
    """
    result = f"query_id long, {id} long, score double"
    if index is None:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id} long, score double")
    usable = vectors.filter(usable_vectors(vectors, vector) & (F.size(vector) == index.length))
    usable = usable.select(F.col(id).cast("long").alias("id"), within_range(vector).alias("v"), queries.alias("asks"))

    @F.pandas_udf("array<int>")
    def route(column):
        import pandas as pd

        order = index.ranked(_unit(np.stack(column))) if len(column) else np.empty((0, 1))
        return pd.Series([row[: index.probes].astype(np.int32) for row in order])

    routed = usable.withColumn("parts", route("v"))
    stored = routed.select("id", "v", F.col("parts")[0].alias("part"))
    asked = routed.filter("asks").select("id", "v", F.explode("parts").alias("part"))
    # One number per part and side reaches the driver.
    n_stored = {r["part"]: r["count"] for r in stored.groupBy("part").count().collect()}
    n_asked = {r["part"]: r["count"] for r in asked.groupBy("part").count().collect()}

    def blocks(counts: dict[int, int]) -> Column:
        pairs = [F.lit(x) for p in range(index.weights.shape[1]) for x in (p, math.ceil(max(counts.get(p, 0), 1) / block_rows))]
        return F.create_map(*pairs)[F.col("part")]

    def all_of(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    own = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    stored = stored.select("id", "v", "part", (own % blocks(n_stored)).alias("block"), all_of(blocks(n_asked)).alias("turn"))
    asked = asked.select("id", "v", "part", (own % blocks(n_asked)).alias("turn"), all_of(blocks(n_stored)).alias("block"))

    def rerank(left, right):
        import pandas as pd

        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], id: [], "score": []}).astype({"query_id": "int64", id: "int64"})
        found = _nearest(np.stack(left["v"]), left["id"].to_numpy(), np.stack(right["v"]), right["id"].to_numpy(), k)
        return pd.DataFrame(list(found), columns=["query_id", id, "score"])

    keys = ["part", F.col("block").cast("long"), F.col("turn").cast("long")]
    near = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(rerank, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", id, "score")

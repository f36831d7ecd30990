"""Documents that hold passages of a benchmark, exact or slightly edited.

Texts and items are sequences of word hashes. Each edit breaks at most three of
an item's runs of three words, so a passage at the allowed distance keeps the
others, at places in the text that lie close together. Only where that many are
found is the exact edit distance in words calculated: no passage is missed,
wherever its edits are. Items under three words are too short to tell and never
match. Null and empty texts match nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.llm.words import runs, word_hashes

SIMILARITY = 0.8
SEED_WORDS = 3
# Largest total number of item words that is sent to every task.
MAX_ITEM_WORDS = 20_000_000


def allowed_edits(n: int, similarity: float = SIMILARITY) -> int:
    """Word edits an item of ``n`` words may have: its share, but few enough that a run of three words stays."""
    return max(0, min(math.floor(n * (1 - similarity) + 1e-9), (n - SEED_WORDS) // SEED_WORDS))


def passage_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Least number of word edits that turn ``item`` into any stretch of ``text``."""
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for i, word in enumerate(item, start=1):
        best = np.empty_like(row)
        best[0] = i
        best[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(best - steps) + steps
    return int(row.min())


@dataclass
class BenchmarkIndex:
    """Items as word hashes, with the runs of three words that lead to them."""

    ids: list
    items: list[np.ndarray]

    def __post_init__(self):
        if sum(map(len, self.items)) > MAX_ITEM_WORDS:
            raise ValueError(f"the benchmark exceeds {MAX_ITEM_WORDS} words; check it in parts")
        self.lengths = np.array([len(x) for x in self.items], np.int64)
        self.width = int(self.lengths.max(initial=1))
        self.edits = np.array([allowed_edits(len(x)) for x in self.items], np.int64)
        # Runs of three words that a passage with that many edits still shares.
        self.shared = self.lengths - SEED_WORDS + 1 - SEED_WORDS * self.edits
        seeds = [runs(x, SEED_WORDS) for x in self.items]
        order = np.argsort(np.concatenate(seeds)) if seeds else np.empty(0, np.int64)
        if seeds:
            self.seeds = np.concatenate(seeds)[order]
            self.seed_item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])[order]
            self.seed_at = np.concatenate([np.arange(len(s)) for s in seeds])[order]
            # One bit per value of a seed's lowest 22 bits rules most words of a text out at once.
            self.maybe = np.zeros(1 << 22, bool)
            self.maybe[self.seeds & np.uint64((1 << 22) - 1)] = True

    def find(self, text: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, first word, edits) of the closest passage of each item that the text holds."""
        if not self.items or len(text) < SEED_WORDS:
            return []
        found = runs(text, SEED_WORDS)
        at = np.flatnonzero(self.maybe[found & np.uint64((1 << 22) - 1)])
        low, high = np.searchsorted(self.seeds, found[at]), np.searchsorted(self.seeds, found[at], "right")
        n = high - low
        if not n.any():
            return []
        hit = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        # Where the item would begin; edits shift this by their number at most, to either side.
        span = len(text) + 2 * self.width
        places, n = np.unique(self.seed_item[hit] * span + np.repeat(at, n) - self.seed_at[hit] + self.width, return_counts=True)
        item = places // span
        sums = np.append(0, np.cumsum(n))
        together = sums[np.searchsorted(places, places + 2 * self.edits[item], "right")] - sums[:-1]
        near = np.flatnonzero(together >= self.shared[item])
        # Places with most runs come first, as an exact passage there ends the search for its item.
        near = near[np.argsort(-n[near], kind="stable")]
        best: dict[int, tuple[int, int]] = {}
        for i, s in zip(item[near].tolist(), np.maximum(places[near] % span - self.width, 0).tolist(), strict=True):
            if i in best and best[i][0] == 0:
                continue
            size, edits = len(self.items[i]), int(self.edits[i])
            distance = passage_distance(self.items[i], text[max(0, s - edits) : s + size + edits])
            if distance <= edits and (i not in best or distance < best[i][0]):
                best[i] = distance, s
        return [(i, s, distance) for i, (distance, s) in best.items()]


def benchmark_index(benchmark: DataFrame) -> BenchmarkIndex:
    """Index of ``benchmark`` (item_id, text), a curated set whose size is checked before it is sent out."""
    rows = benchmark.select("item_id", "text").filter(F.col("text").isNotNull()).toLocalIterator()
    ids, items, size = [], [], 0
    for row in rows:
        item = word_hashes(row["text"])
        size += len(item)
        if size > MAX_ITEM_WORDS:
            raise ValueError(f"the benchmark exceeds {MAX_ITEM_WORDS} words; check it in parts")
        if len(item) >= SEED_WORDS:
            ids.append(row["item_id"])
            items.append(item)
    return BenchmarkIndex(ids, items)


def find_benchmark_passages(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word`` (its place in the text) and ``edits`` for every item a document holds."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc, shared.value.ids[i], start, edits)
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                for i, start, edits in shared.value.find(word_hashes(text))
            ]
            if rows:
                doc_ids, item_ids, starts, edits = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, batch.schema.field("doc_id").type), pa.array(item_ids, pa.int64()),
                     pa.array(starts, pa.int64()), pa.array(edits, pa.int32())],
                    ["doc_id", "item_id", "first_word", "edits"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, item_id long, first_word long, edits int")

"""Near-duplicate documents by DartMinHash signatures, banded joins and an exact check.

A text is the set of its runs of five words. Hashed darts are thrown into the
region that each run spans (its weight by a range of ranks); of the darts that
land, the earliest per coordinate is kept. Two texts agree on a coordinate with
the probability of their weighted Jaccard similarity, and only about
``k log k`` darts per text are drawn, however long it is.

Coordinates are joined in bands. Within a bucket no pairs are listed: each text
is compared with a few leaders. As long as this yields new links, buckets that
still span several classes draw more new leaders from their smallest
classes. The texts of buckets that are still open then are joined by their rarest runs, of which
two similar texts always share one, so no link between them is left to chance. A link needs an exact
similarity at or above the threshold. Texts linked directly or through others form a class.

Texts with equal runs are one before any comparison, so large groups of copies
cost as much as one text. A text of which more than the allowed share of runs
occurs in no other text can have no link and leaves before the search. Null texts and texts without a word resemble nothing
and are a class of their own each. Repeated rows of a doc_id count once.
"""

from __future__ import annotations

import contextlib
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.words import mix, runs, word_hashes
from settlewise.operators.components import connected_components
from settlewise.sources.bundles import shared_dir

RUN_WORDS = 5
SIMILARITY = 0.8
# 20 bands of 5 coordinates find a pair of similarity 0.8 with probability 0.9996.
BANDS, BAND_ROWS = 20, 5
# Draws of leaders, which bring most links cheaply; the join by rare runs finds the others.
DRAWS = 2
# Texts or pairs that a Python task takes at a time.
ROWS_PER_BATCH = 1000

# Ranks are cut at powers of two; each range of ranks holds darts of its own.
_EDGES = np.concatenate([[0.0], 2.0 ** np.arange(-10, 41)])
# Darts are generated for this many regions at a time, which bounds the memory of a task.
_REGIONS_AT_ONCE = 200_000


def _dart_counts(uniform: np.ndarray, mean: float) -> np.ndarray:
    """Poisson-distributed numbers of darts from uniform hashes."""
    ks = np.arange(int(mean + 12 * math.sqrt(mean) + 12))
    logs = ks * math.log(mean) - mean - np.cumsum(np.log(np.maximum(ks, 1)))
    return np.searchsorted(np.cumsum(np.exp(logs)), uniform)


def _earliest_darts(owner: np.ndarray, items: np.ndarray, weights: np.ndarray, reach: np.ndarray, k: int):
    """(owner * k + coordinate, dart) of the earliest dart per owner and coordinate up to rank ``reach`` of the owner."""
    copies = np.ceil(weights).astype(np.int64)
    at = np.repeat(np.arange(len(items)), copies)
    layer = np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
    owner, weights, reach = owner[at], weights[at] - layer, reach[at]
    seeds = mix(items[at] + mix(layer.astype(np.uint64)))
    slots, ranks, darts = [], [], []
    for level, (low, high) in enumerate(zip(_EDGES, _EDGES[1:], strict=False)):
        inside = np.flatnonzero(reach > low)
        if not len(inside):
            break
        cell = mix(seeds[inside] + np.uint64((level + 1) << 40))
        n = _dart_counts((cell >> np.uint64(11)) * 2.0**-53, high - low)
        source = np.repeat(np.arange(len(inside)), n)
        number = np.arange(len(source)) - np.repeat(np.cumsum(n) - n, n)
        dart = mix(cell[source] + number.astype(np.uint64) + np.uint64(1))
        source = inside[source]
        landed = ((dart >> np.uint64(16)) & np.uint64(0xFFFF)) * 2.0**-16 < weights[source]
        source, dart = source[landed], dart[landed]
        slots.append(owner[source] * k + ((dart & np.uint64(0xFFFF)) * np.uint64(k) >> np.uint64(16)).astype(np.int64))
        ranks.append((low + (high - low) * ((dart >> np.uint64(32)) * 2.0**-32)).astype(np.float32))
        darts.append(dart)
    slot, rank, dart = np.concatenate(slots), np.concatenate(ranks), np.concatenate(darts)
    order = np.argsort((slot.astype(np.uint64) << np.uint64(32)) | rank.view(np.uint32))
    slot, dart = slot[order], dart[order]
    first = np.flatnonzero(np.diff(slot, prepend=-1))
    return slot[first], dart[first]


def dart_signatures(items: list[np.ndarray], k: int, weights: list[np.ndarray] | None = None) -> np.ndarray:
    """Signatures of ``k`` coordinates for weighted sets, one row each.

    ``items`` are non-empty arrays of distinct 64-bit hashes, ``weights`` their
    positive weights (1 if not given); weights near 1 or above suit best. If
    a coordinate gets no dart, the set's darts are drawn over more ranks.
    """
    out = np.zeros((len(items), k), np.uint64)
    weights = weights or [np.ones(len(x)) for x in items]
    waiting, darts = np.arange(len(items)), k * (math.log(k) + 2)
    while len(waiting):
        owner = np.repeat(np.arange(len(waiting)), [len(items[i]) for i in waiting])
        reach = np.array([darts / weights[i].sum() for i in waiting])
        slot, dart = _earliest_darts(
            owner, np.concatenate([items[i] for i in waiting]), np.concatenate([weights[i] for i in waiting]), reach[owner], k
        )
        found = np.zeros(len(waiting) * k, np.uint64)
        found[slot] = dart
        out[waiting] = found.reshape(-1, k)
        full = np.bincount(slot // k, minlength=len(waiting)) == k
        waiting, darts = waiting[~full], darts * 2
    return out


def _groups(sets: list[np.ndarray]) -> Iterator[slice]:
    """Slices of ``sets`` that hold about ``_REGIONS_AT_ONCE`` items each."""
    start = size = 0
    for i, s in enumerate(sets):
        size += len(s) + 500
        if size > _REGIONS_AT_ONCE:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(sets):
        yield slice(start, len(sets))


def banded_signatures(documents: DataFrame, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """``doc_id``, ``content`` (digest of the set of runs) and ``bands`` of every text that has words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(runs(word_hashes(t), RUN_WORDS)) for t in batch.column("text").to_pylist()]
            some = [i for i, s in enumerate(sets) if len(s)]
            ids = batch.column("doc_id").take(pa.array(some, pa.int64()))
            sets = [sets[i] for i in some]
            for part in _groups(sets):
                coordinates = dart_signatures(sets[part], bands * band_rows).reshape(-1, bands, band_rows)
                keys = np.zeros(coordinates.shape[:2], np.uint64)
                for r in range(band_rows):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, :, r] + np.arange(bands, dtype=np.uint64))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids[part],
                    "content": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets[part]], pa.binary()),
                    "bands": pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                })

    return documents.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, content binary, bands array<bigint>"
    )


def outline(items: np.ndarray) -> bytes:
    """A bitmap of a set of 32-bit hashes: a power of two of bits, four to eight per hash, marked by the hashes' low bits."""
    bits = np.zeros(max(8, 1 << (4 * len(items) - 1).bit_length()), bool)
    bits[items & np.uint32(len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def most_similar(a: bytes, size_a: int, b: bytes, size_b: int) -> float:
    """The highest similarity that two non-empty sets with these outlines and sizes can have.

    A bit marked in one outline alone stands for at least one hash that the other set lacks.
    """
    bits = 8 * min(len(a), len(b))
    folded = []
    for marks in (a, b):
        x, width = int.from_bytes(marks, "little"), 8 * len(marks)
        while width > bits:
            width //= 2
            x = (x >> width) | (x & ((1 << width) - 1))
        folded.append(x)
    x, y = folded
    shared = min(size_a - (x & ~y).bit_count(), size_b - (y & ~x).bit_count())
    return shared / (size_a + size_b - shared)


def _run_sets(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (the sorted 32-bit hashes of the text's runs of words) and their ``outline``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(runs(word_hashes(t), RUN_WORDS).astype(np.uint32)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "runs": pa.array([s.view(np.int32) for s in sets], pa.list_(pa.int32())),
                "outline": pa.array([outline(s) for s in sets], pa.binary()),
            })

    return documents.select("doc_id", "text").mapInArrow(
        collect, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, runs array<int>, outline binary"
    )


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Exact similarity of two non-empty arrays of distinct hashes."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def _too_distinct(sets: DataFrame, similarity: float) -> DataFrame:
    """``doc_id`` of the texts that can resemble no other, as too many of their runs occur nowhere else.

    Of a text's runs, another text holds at most those that are not its own
    alone, so their share bounds its similarity to any text.
    """
    each = sets.select("doc_id", F.explode("runs").alias("run"))
    alone = each.groupBy("run").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("_last")).filter("doc_id = _last")
    own = alone.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_own"))
    sizes = sets.select("doc_id", F.size("runs").alias("_size"))
    return sizes.join(own, "doc_id").filter((F.col("_size") - F.col("_own")) / F.col("_size") < similarity).select("doc_id")


def _shared_buckets(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose bucket holds more than one text."""
    ends = keys.groupBy("bucket").agg(F.min("text_id").alias("_a"), F.max("text_id").alias("_b")).filter("_a < _b")
    return keys.join(ends.select("bucket"), "bucket")


def _orders(draw: int) -> list[Column]:
    """Random orders of a bucket's texts, each of which gives a leader.

    By the first, all buckets of a group tend to have the same leader, so the first
    draw uses it alone and links most of a large group with one comparison per text.
    The others are each bucket's own. Each later draw has four times as many, up
    to 64, as the links still missing are those of texts with ever fewer of them.
    """
    own = [F.xxhash64(F.lit(draw), F.lit(i), "text_id", "bucket") for i in range(4 ** min(draw - 1, 3) - 1)]
    return [F.xxhash64(F.lit(draw), "text_id"), *own]


def _rare_run_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """``a`` and ``b``: all pairs of texts of different classes that can reach ``similarity``, and few others.

    ``texts`` has ``text_id``, ``class_id`` and ``runs``. With the runs of all texts in one order, the rarest
    first, the first run that two similar texts share comes so early in both that enough others can follow.
    """
    each = texts.select("text_id", F.explode("runs").alias("run"))
    counts = each.groupBy("run").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = each.join(counts, "run").groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("_shared"))
    sized = texts.select("text_id", "class_id", F.size("runs").alias("size")).join(shared, "text_id")
    least = F.ceil(F.col("size") * similarity - 1e-6).cast("int")
    early = sized.filter(F.size("_shared") >= least).select(
        "text_id", "class_id", "size", F.size("_shared").alias("_n"),
        F.posexplode(F.slice("_shared", F.lit(1), F.size("_shared") - least + 1)).alias("_at", "_run"),
    )
    early = early.select("text_id", "class_id", "size", F.col("_run.run").alias("run"), (F.col("_n") - F.col("_at")).alias("left"))
    several = early.groupBy("run").agg(F.min("class_id").alias("_a"), F.max("class_id").alias("_b")).filter("_a < _b")
    early = early.join(several.select("run"), "run").checkpoint()
    x, y = early.alias("x"), early.alias("y")
    needed = (F.col("x.size") + F.col("y.size")) * (similarity / (1 + similarity)) - 1e-6
    met = x.join(y, (F.col("x.run") == F.col("y.run")) & (F.col("x.class_id") < F.col("y.class_id")) & (F.least("x.left", "y.left") >= needed))
    return met.select(F.least("x.text_id", "y.text_id").alias("a"), F.greatest("x.text_id", "y.text_id").alias("b")).distinct()


@contextlib.contextmanager
def _rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most so many rows at once to Python while jobs run, as long texts make large batches."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the least doc_id of its class, for every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.
    """
    with _rows_per_batch(documents.sparkSession, ROWS_PER_BATCH):
        return _classes(documents, similarity)


def _classes(documents: DataFrame, similarity: float) -> DataFrame:
    shared_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    signed = banded_signatures(documents).checkpoint()
    # One row per distinct set of runs; its least doc_id stands for all copies.
    copies = signed.groupBy("content").agg(F.min(F.struct("doc_id", "bands")).alias("_least"))
    texts = copies.select("content", F.col("_least.doc_id").alias("text_id"), "_least.bands").checkpoint()
    keys = texts.select("text_id", F.posexplode("bands").alias("band", "value"))
    keys = keys.select("text_id", F.xxhash64("band", "value").alias("bucket"))
    buckets = _shared_buckets(keys).checkpoint()
    sets = _run_sets(documents.join(buckets.select(F.col("text_id").alias("doc_id")).distinct(), "doc_id", "left_semi"))
    sets = sets.filter(F.size("runs") > 0).dropDuplicates(["doc_id"]).checkpoint()
    distinct = _too_distinct(sets, similarity).withColumnRenamed("doc_id", "text_id")
    buckets = _shared_buckets(buckets.join(distinct, "text_id", "left_anti")).checkpoint()

    @F.pandas_udf("double")
    def compare(a, b):
        import pandas as pd

        return pd.Series([jaccard(x, y) for x, y in zip(a, b, strict=True)], dtype=float)

    @F.pandas_udf("double")
    def bound(a, size_a, b, size_b):
        import pandas as pd

        return pd.Series([most_similar(*x) for x in zip(a, size_a, b, size_b, strict=True)], dtype=float)

    runs_of = sets.select("doc_id", "runs")
    outlines = sets.select("doc_id", "outline", F.size("runs").alias("size"))
    tried = classes = None

    def new_links(pairs: DataFrame) -> DataFrame:
        """The pairs not compared before that are similar."""
        nonlocal tried
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        # Most pairs fall by their outlines, so few runs are sent.
        compared = (
            pairs.join(outlines.toDF("a", "outline_a", "size_a"), "a")
            .join(outlines.toDF("b", "outline_b", "size_b"), "b")
            .select("a", "b", (bound("outline_a", "size_a", "outline_b", "size_b") >= similarity).alias("possible"))
            .checkpoint()
        )
        tried = compared.select("a", "b") if tried is None else tried.unionByName(compared.select("a", "b"))
        return (
            compared.filter("possible")
            .join(runs_of.toDF("a", "runs_a"), "a")
            .join(runs_of.toDF("b", "runs_b"), "b")
            .filter(compare("runs_a", "runs_b") >= similarity)
            .select("a", "b")
            .checkpoint()
        )

    def with_classes(rows: DataFrame) -> DataFrame:
        """``rows`` with the ``class_id`` of each text_id so far, and the ``size`` of that class."""
        if classes is None:
            return rows.withColumns({"class_id": F.col("text_id"), "size": F.lit(1).cast("long")})
        return rows.join(classes, F.col("text_id") == F.col("id"), "left").select(
            *[rows[c] for c in rows.columns], F.coalesce("component", "text_id").alias("class_id"), F.coalesce("size", F.lit(1)).alias("size")
        )

    def merged(new: DataFrame) -> DataFrame:
        """The classes after ``new`` links."""
        # Earlier classes enter as one link per text, however many links made them.
        known = new if classes is None else new.unionByName(classes.select(F.col("id").alias("a"), F.col("component").alias("b")))
        components = connected_components(known)
        sizes = components.groupBy(F.col("component").alias("_of")).agg(F.count(F.lit(1)).alias("size"))
        return components.join(sizes, F.col("component") == F.col("_of")).drop("_of").checkpoint()

    still_open = buckets
    for draw in range(1, DRAWS + 1):
        members = with_classes(still_open)
        leaders = members.groupBy("bucket").agg(
            F.array(*[F.min(F.struct("size", order, "text_id", "class_id")) for order in _orders(draw)]).alias("_leaders"),
            F.min("class_id").alias("_a"),
            F.max("class_id").alias("_b"),
        )
        # A bucket within one class needs no further look.
        leaders = leaders.filter("_a < _b").select(
            "bucket", F.array_distinct(F.transform("_leaders", lambda x: F.struct(x.text_id.alias("text_id"), x.class_id.alias("class_id")))).alias("_leaders")
        ).checkpoint()
        others = F.filter("_leaders", lambda x: x.class_id != F.col("class_id"))
        # Buckets of a text often have the same leaders, so each text gets its leaders once.
        met = members.join(leaders, "bucket").groupBy("text_id").agg(F.array_distinct(F.flatten(F.collect_set(others))).alias("_met"))
        met = met.select("text_id", F.explode("_met").alias("leader"))
        still_open = buckets.join(leaders.select("bucket"), "bucket", "left_semi")
        new = new_links(met.select(F.least("text_id", "leader.text_id").alias("a"), F.greatest("text_id", "leader.text_id").alias("b")).distinct())
        if new.isEmpty():
            break
        classes = merged(new)

    members = with_classes(still_open)
    spans = members.groupBy("bucket").agg(F.min("class_id").alias("_a"), F.max("class_id").alias("_b")).filter("_a < _b")
    rest = members.join(spans.select("bucket"), "bucket").select("text_id", "class_id").distinct()
    new = new_links(_rare_run_pairs(rest.join(runs_of.withColumnRenamed("doc_id", "text_id"), "text_id").checkpoint(), similarity))
    if not new.isEmpty():
        classes = merged(new)

    named = texts.select("content", F.col("text_id").alias("class_id"))
    if classes is not None:
        named = texts.join(classes, F.col("text_id") == F.col("id"), "left").select(
            "content", F.coalesce("component", "text_id").alias("class_id")
        )
    found = signed.select("doc_id", "content").join(named, "content").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    ids = documents.select("doc_id").distinct()
    return ids.join(found, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))

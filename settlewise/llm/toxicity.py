"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight per term, each term has a short vector, and the product of two
terms' vectors is added when both occur. The machine so learns pairs that are
toxic only together, such as an insult next to the mention of a group, which
single weights miss.

Terms are the distinct lower-case words of the whole text and their first four,
five and six letters, which catch the inflected and joined forms of an insult.
A term that occurs twice or four times counts as further terms, since a stem may
be harmless once. All are hashed to 64 bits.
A bounded sample of labelled rows is used to fit. All of its rows count, but those
that resemble others count less, so that a group of copies weighs as much as one
text and does not make any of its words look telling. All terms that go with the
label more or less often than chance allows (by the G-test) take part, so the
thousands of other words of a long text add no noise. Terms are counted in tasks, and
only those that tell reach the driver, which fits the machine. The fitted machine
is small and travels with the tasks. Null and empty texts get the score of a
text without any known term. Null labels are not learned from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.llm.words import mix, runs, word_hashes
from settlewise.sources.bundles import shared_dir

THRESHOLD = 0.7
STEMS = (4, 5, 6)
# Parts in which the terms of the labelled rows are counted.
HASH_PARTS = 16


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def text_terms(text: str | None) -> np.ndarray:
    """Distinct hashes of the terms of a text, sorted; none for a null text."""
    found, times = np.unique(word_hashes(text, STEMS), return_counts=True)
    return np.unique(np.concatenate([found, found[times >= 2] + np.uint64(2), found[times >= 4] + np.uint64(4)]))


@dataclass
class ToxicityModel:
    """Bias, and per known term (by its hash) a weight and a vector."""

    bias: float = -4.0
    terms: dict[int, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((0, 1)))

    def score(self, hashes: np.ndarray) -> float:
        """Probability of the label for a text with these term hashes."""
        known = [self.terms[h] for h in self.terms.keys() & hashes.tolist()]
        v = self.vectors[known]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        return float(_sigmoid(self.bias + float(self.weights[known].sum()) + pairs))


def _parts(terms: np.ndarray) -> list[np.ndarray]:
    """The terms of a row by the part of the hashes that they fall into."""
    part = terms % np.uint64(HASH_PARTS)
    return [terms[part == i] for i in range(HASH_PARTS)]


def _telling(rows: list[np.ndarray], labels: np.ndarray, shares: np.ndarray, min_rows: float = 2.5, least: float = 15.0) -> np.ndarray:
    """``telling_terms``, all counted at once."""
    n, toxic = shares.sum(), (shares * labels).sum()

    def term(seen, expected):
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0)

    terms, which = np.unique(np.concatenate(rows), return_inverse=True)
    lengths = [len(r) for r in rows]
    with_term = np.bincount(which, weights=np.repeat(shares, lengths), minlength=len(terms))
    toxic_with = np.bincount(which, weights=np.repeat(shares * labels, lengths), minlength=len(terms))
    g = 2 * (
        term(toxic_with, with_term * toxic / n)
        + term(with_term - toxic_with, with_term * (n - toxic) / n)
        + term(toxic - toxic_with, (n - with_term) * toxic / n)
        + term(n - with_term - toxic + toxic_with, (n - with_term) * (n - toxic) / n)
    )
    return terms[(g >= least) & (with_term >= min_rows)]


def telling_terms(
    rows: list[np.ndarray], labels: np.ndarray, shares: np.ndarray, min_rows: float = 2.5, least: float = 15.0
) -> np.ndarray:
    """Hashes of the terms whose share of labelled rows differs clearly from chance by the G-test.

    A row counts as much as its entry in ``shares`` says. Terms are counted one part
    of their hashes after another, since counting takes several times the room of the
    terms themselves.
    """
    parts = ([r[r % np.uint64(HASH_PARTS) == part] for r in rows] for part in range(HASH_PARTS))
    return np.sort(np.concatenate([_telling(part, labels, shares, min_rows, least) for part in parts]))


def fit_machine(
    rows: list[np.ndarray],
    labels: np.ndarray,
    shares: np.ndarray | None = None,
    terms: np.ndarray | None = None,
    factors: int = 4,
    steps: int = 150,
    l2: float = 1e-4,
    seed: int = 7,
) -> ToxicityModel:
    """Fit the machine on distinct term hashes per row by gradient steps on the log loss.

    Rows count by their ``shares``, or all alike. ``terms`` are those to learn from, sorted; the telling ones if not given.
    """
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(bias=4.0 if len(labels) and labels[0] else -4.0)
    shares = np.ones(len(labels)) if shares is None else shares
    terms = telling_terms(rows, labels, shares) if terms is None else terms
    x = np.stack([np.isin(terms, r) for r in rows]).astype(np.float32) if len(terms) else np.zeros((len(rows), 0), np.float32)
    rng = np.random.default_rng(seed)
    shares = shares / shares.sum()
    base = float(shares @ labels)
    params = [np.array([np.log(base / (1 - base))]), np.zeros(len(terms)), rng.normal(0, 0.05, (len(terms), factors))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        bias, w, v = params
        xv = x @ v
        pairs = 0.5 * (xv**2 - x @ v**2).sum(1)
        error = (_sigmoid(bias + x @ w + pairs) - labels) * shares
        xe = x * error[:, None]
        grads = [np.array([error.sum()]), xe.sum(0) + l2 * w, xe.T @ xv - xe.sum(0)[:, None] * v + l2 * v]
        for i, g in enumerate(grads):
            first, second = moments[i]
            first = 0.9 * first + 0.1 * g
            second = 0.999 * second + 0.001 * g**2
            moments[i] = first, second
            params[i] = params[i] - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(float(params[0][0]), {int(t): i for i, t in enumerate(terms)}, params[1], params[2])


def _sketch(hashes: np.ndarray) -> bytes:
    """Least hashes of the text's runs of five words in eight orders; copies agree in at least one."""
    found = runs(hashes, 5)
    return b"".join(mix(found + np.uint64(i)).min(initial=2**64 - 1).tobytes() for i in range(8)) if len(found) else b""


def row_shares(sketches: list[bytes]) -> np.ndarray:
    """How much each row counts: 1 over the number of rows like it, itself included.

    Two rows agree in as many parts of their sketches as they share runs of words, so
    a half-alike row adds about a half to that number. The order of rows has no say.
    """
    alike = np.zeros(len(sketches))
    whole = np.array([len(s) > 0 for s in sketches], bool)
    if whole.any():
        parts = np.stack([np.frombuffer(s, np.uint64) for s in sketches if s])
        for part in parts.T:
            _, which, times = np.unique(part, return_inverse=True, return_counts=True)
            alike[whole] += times[which] / parts.shape[1]
    return 1 / np.maximum(alike, 1)


def _in_order(rows: pa.Table) -> list[tuple]:
    """The rows in a fixed order, so that sums come out alike however the table is partitioned."""
    return sorted(zip(*(c.to_pylist() for c in rows.columns), strict=True))


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, max_rows: int = 8_000
) -> ToxicityModel:
    """Fit on at most about ``max_rows`` rows of ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    ``learn_from`` narrows the label rows. A larger set is thinned evenly by a
    hash of doc_id, so the share of toxic rows stays as it is.
    """
    marked = labels.filter(F.col("toxic").isNotNull())
    marked = marked.filter(learn_from) if learn_from is not None else marked
    marked = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n = marked.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = documents.select("doc_id", "text").join(marked.filter(draw < max_rows / max(n, 1)), "doc_id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            labels = batch.column("toxic").cast(pa.int32())
            terms = [text_terms(t) for t in texts]
            sketches = [_sketch(word_hashes(t)) for t in texts]
            rows = zip(labels.to_pylist(), terms, sketches, strict=True)
            yield pa.RecordBatch.from_pydict({
                "row": pa.array([hashlib.blake2b(t.tobytes() + s, digest_size=16, salt=str(y).encode()).digest() for y, t, s in rows], pa.binary()),
                "toxic": labels,
                "terms": pa.array([[p.tobytes() for p in _parts(t)] for t in terms], pa.list_(pa.binary())),
                "sketch": pa.array(sketches, pa.binary()),
            })

    shared_dir(documents.sparkSession)
    rows = sample.mapInArrow(hashed, "row binary, toxic int, terms array<binary>, sketch binary").checkpoint()
    marks = _in_order(rows.select("row", "toxic", "sketch").toArrow())
    labels = np.array([toxic for _, toxic, _ in marks], float)
    if not len(labels) or labels.min() == labels.max():
        return fit_machine([], labels)
    shares = row_shares([sketch for _, _, sketch in marks])
    share_of = {row: share for (row, _, _), share in zip(marks, shares, strict=True)}

    def tell(part: pa.Table) -> pa.Table:
        found = _in_order(part.select(["row", "toxic", "terms"]))
        toxic, weights = np.array([y for _, y, _ in found], float), np.array([share_of[row] for row, _, _ in found])
        return pa.table({"term": _telling([np.frombuffer(t, np.uint64) for _, _, t in found], toxic, weights).view(np.int64)})

    parts = rows.select("row", "toxic", F.posexplode("terms").alias("part", "terms"))
    telling = np.sort(parts.groupBy("part").applyInArrow(tell, "term bigint").toArrow().column("term").to_numpy().view(np.uint64))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [np.frombuffer(b"".join(parts), np.uint64) for parts in batch.column("terms").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "terms": pa.array([t[np.isin(t, telling)].tobytes() for t in terms], pa.binary()),
            })

    found = _in_order(rows.select("row", "terms").mapInArrow(known, "row binary, terms binary").toArrow())
    return fit_machine([np.frombuffer(terms, np.uint64) for _, terms in found], labels, shares, telling)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity`` from 0 to 1, replacing a column of this name; the whole text alone decides."""

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series([model.score(text_terms(t)) for t in texts], dtype=float)

    return documents.withColumn("toxicity", score("text"))

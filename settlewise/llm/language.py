"""Language identification in two steps: the family first, then the language in it.

A text becomes counts of its hashed letter trigrams. One linear classifier per
family picks the language family; within it, a linear support vector machine
for each pair of languages votes, which separates close relatives better than
one model over all languages. The machines are fitted on a bounded sample of
labelled rows and are a few hundred kilobytes, so every task holds them.

Null texts and texts without a letter get language ``und`` and score 0. Null
labels are not learned from. With no labelled row at all, everything is ``und``.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

# Language families by ISO 639-1 code. A code not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "nb", "nn", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}

BUCKETS = 4096
# Signs that are no letters; fractions and raised or circled numbers among them, which Python counts as parts of words.
_NUMBERS = [c for c in map(chr, range(0x80, sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha()]
_NOT_LETTERS = re.compile(rf"[\W\d_{''.join(c for c in _NUMBERS if c <= '\uffff')}]+")
# The numbers above U+FFFF make a set that is slow to search, so only texts with such characters meet it.
_HIGH = re.compile("[\U00010000-\U0010ffff]")
_NOT_LETTERS_HIGH = re.compile(rf"[\W\d_{''.join(_NUMBERS)}]+")


def family_of(lang: str) -> str:
    return next((family for family, members in FAMILIES.items() if lang in members), lang)


def letters_only(text: str) -> str:
    """The lower-case text with one blank for every stretch of signs that are no letters, none at its ends."""
    letters = _NOT_LETTERS.sub(" ", text.lower())
    return (_NOT_LETTERS_HIGH.sub(" ", letters) if _HIGH.search(letters) else letters).strip()


def trigram_vector(text: str | None) -> np.ndarray | None:
    """Unit vector of the square roots of hashed letter-trigram counts; None without a letter.

    Trigrams are of UTF-8 bytes of the lower-case text, each word between blanks.
    """
    letters = letters_only(text) if text else ""
    if not letters:
        return None
    b = np.frombuffer(f" {letters} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    codes = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    hashed = (codes * np.uint32(2654435761)) >> np.uint32(32 - 12)
    v = np.sqrt(np.bincount(hashed, minlength=BUCKETS)).astype(np.float32)
    return v / np.linalg.norm(v)


def fit_svm(x: np.ndarray, positive: np.ndarray, steps: int = 150, l2: float = 1e-4) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss, classes weighted equally."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = np.zeros(x.shape[1] + 1, np.float32)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        slack = np.maximum(0, 1 - y * (x @ w[:-1] + w[-1]))
        pull = -2 * share * slack * y
        grad = np.append(x.T @ pull + l2 * w[:-1], pull.sum())
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad**2
        w -= 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return w


@dataclass
class LanguageModel:
    """Fitted machines: one per family against the rest, one per pair of languages in a family."""

    families: dict[str, list[str]] = field(default_factory=dict)
    family_weights: np.ndarray | None = None
    pair_weights: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a confidence from 0 to 1: the product of both steps' shares."""
        v = trigram_vector(text)
        if v is None or not self.families:
            return UNDETERMINED, 0.0
        margins = self.family_weights[:, :-1] @ v + self.family_weights[:, -1]
        odds = np.exp(3 * (margins - margins.max()))
        family = list(self.families)[int(margins.argmax())]
        votes = {lang: 0.0 for lang in self.families[family]}
        for (a, b), w in self.pair_weights.items():
            if a in votes and b in votes:
                share = 1 / (1 + np.exp(-3 * float(w[:-1] @ v + w[-1])))
                votes[a] += share
                votes[b] += 1 - share
        best = max(votes, key=votes.get)
        within = votes[best] / (len(votes) - 1) if len(votes) > 1 else 1.0
        return best, float(within * odds.max() / odds.sum())


def fit_language_model(documents: DataFrame, learn_from: Column | None = None, rows_per_language: int = 1000) -> LanguageModel:
    """Fit on about ``rows_per_language`` labelled texts of each language, picked by a hash of the text.

    ``documents`` needs ``text`` and ``lang``; ``learn_from`` narrows the rows
    that may be learned from. Each language's distinct texts are counted first, so
    rare ones are taken whole, copies count once and the sample stays bounded at any corpus size.
    """
    usable = documents.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    usable = usable.filter(learn_from) if learn_from is not None else usable
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not counts:
        return LanguageModel()
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = usable.filter(draw < share[F.col("lang")]).select("lang", "text").distinct()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trigram_vector(t) for t in batch.column("text").to_pylist()]
            kept = [i for i, v in enumerate(found) if v is not None]
            yield pa.RecordBatch.from_pydict({
                "lang": batch.column("lang").take(pa.array(kept, pa.int32())),
                # Most counts are zero, so little of a vector is left to send.
                "vector": pa.array([zlib.compress(found[i].astype(np.float16).tobytes(), 1) for i in kept], pa.binary()),
            })

    rows = sample.mapInArrow(vectors, "lang string, vector binary").toArrow().to_pydict()
    if not rows["lang"]:
        return LanguageModel()
    x = np.empty((len(rows["vector"]), BUCKETS), np.float32)
    for i, vector in enumerate(rows["vector"]):
        x[i] = np.frombuffer(zlib.decompress(vector), np.float16)
    langs = np.array(rows["lang"])
    model = LanguageModel()
    for lang in sorted(set(rows["lang"])):
        model.families.setdefault(family_of(lang), []).append(lang)
    family = np.array([family_of(lang) for lang in langs])
    model.family_weights = np.stack([fit_svm(x, family == f) for f in model.families])
    for members in model.families.values():
        for a, b in combinations(members, 2):
            both = (langs == a) | (langs == b)
            model.pair_weights[a, b] = fit_svm(x[both], langs[both] == a)
    return model


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score``, replacing columns of these names; the text alone decides."""

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "lang_score"])

    kept = [c for c in documents.columns if c not in ("lang_pred", "lang_score")]
    return documents.select(*kept, predict("text").alias("_lang")).select(*kept, "_lang.lang_pred", "_lang.lang_score")

"""Labelled rows that resemble each other count less, but none is left out, and their order has no say."""

from __future__ import annotations

import random

import numpy as np

from settlewise.llm import toxicity
from settlewise.llm.words import word_hashes


def _words(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def test_copies_share_one_row_and_other_texts_keep_theirs():
    rng = random.Random(3)
    copied, passage = _words(rng, 100), _words(rng, 60)
    texts = [copied] * 50 + [f"{passage} {_words(rng, 90)}" for _ in range(2)] + [_words(rng, 100) for _ in range(20)] + ["", None]
    shares = toxicity.row_shares([toxicity._sketch(word_hashes(t)) for t in texts])
    assert np.isclose(shares[:50].sum(), 1)
    assert (shares[50:52] > 0.5).all()  # different texts with a common passage are both learned from
    assert np.allclose(shares[52:], 1)


def test_model_does_not_depend_on_partitions(spark):
    rng = random.Random(5)
    # Made-up words; "grobnik" marks the rows labelled toxic.
    rows = [(i, f"{_words(rng, 20)} {'grobnik' if i % 4 == 0 else 'friendly'}", int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    models = [
        toxicity.fit_toxicity_model(table.drop("toxic").repartition(n), table.drop("text").repartition(n)) for n in (1, 7)
    ]
    assert models[0].terms == models[1].terms and models[0].bias == models[1].bias
    assert np.array_equal(models[0].weights, models[1].weights)
    assert models[0].score(toxicity.text_terms("a grobnik")) > toxicity.THRESHOLD > models[0].score(toxicity.text_terms("friendly"))


def test_every_telling_term_is_known():
    # Made-up rows: 700 marked words, each in ten labelled rows.
    marked = np.arange(1, 701, dtype=np.uint64) * np.uint64(8)
    rows = [np.sort(marked[(np.arange(700) % 70) == i % 70]) for i in range(700)] + [np.zeros(0, np.uint64)] * 2000
    labels = np.array([1.0] * 700 + [0.0] * 2000)
    assert len(toxicity.fit_machine(rows, labels, steps=2).terms) == 700

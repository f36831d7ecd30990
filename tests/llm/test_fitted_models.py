"""Fitting a model sends the driver little of the texts, so its memory does not depend on how long they are."""

from __future__ import annotations

import random

import pytest

from settlewise.llm import language, toxicity


@pytest.fixture
def received(spark, monkeypatch):
    """Sizes in bytes of the tables that reach the driver."""
    sizes, frame = [], type(spark.range(0))
    to_arrow = frame.toArrow

    def counted(self):
        table = to_arrow(self)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(frame, "toArrow", counted)
    return sizes


def _documents(spark):
    rng = random.Random(2)
    # Made-up words; "grobnik" marks the rows labelled toxic.
    rows = [
        (i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(500)) + " grobnik" * (i % 4 == 0), "en" if i % 2 else "de", int(i % 4 == 0))
        for i in range(200)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_only_telling_terms_reach_the_driver(spark, received):
    table = _documents(spark)
    model = toxicity.fit_toxicity_model(table.drop("toxic"), table.drop("text"))
    assert model.score(toxicity.text_terms("a grobnik")) > toxicity.THRESHOLD > model.score(toxicity.text_terms("a word"))
    assert 0 < sum(received) < 200 * 500  # a byte for each word


def test_language_vectors_are_sent_without_their_zeros(spark, received):
    model = language.fit_language_model(_documents(spark))
    assert model.families == {"germanic": ["de", "en"]}
    assert 0 < sum(received) < 200 * language.BUCKETS  # half of what they take in full

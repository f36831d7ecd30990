"""Clean a corpus in stages: toxicity, language, near-duplicates, benchmark passages, tokens.

Each stage takes the session, the documents that the stage before kept and the
folder of tables, and returns documents with the columns it was given; the last
returns token ids. ``run`` writes each stage's result as a table and reads it
again, so a lost executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm import bpe, contamination, language, near_duplicates, toxicity
from settlewise.sources.bundles import output_dir
from settlewise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).filter(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text shows one of the labelled languages; texts without letters go."""
    found = language.identify_language(docs, language.fit_language_model(docs))
    return found.filter(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, that with the least doc_id.

    Of repeated rows of a doc_id one stays. Rows without a doc_id are not compared and all stay.
    """
    named = docs.filter(F.col("doc_id").isNotNull())
    classes = near_duplicates.near_duplicate_classes(named)
    kept = named.join(classes.filter("doc_id = class_id").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).unionByName(docs.filter(F.col("doc_id").isNull()))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    index = contamination.benchmark_index(read_table(spark, sf_dir, "benchmark"))
    found = contamination.find_benchmark_passages(docs, index).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each run writes into a new folder."""
    folder = output_dir(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

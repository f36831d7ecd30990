"""The text operators applied to a folder of tables.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``pages``, ``benchmark`` and ``embeddings`` as Parquet tables, and
returns one result over all their rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm import bpe, byte_bpe, contamination, language, near_duplicates, neighbours, pages, sharding, token_files, toxicity, urls
from settlewise.sources.bundles import output_dir
from settlewise.sources.tables import read_table

SHARDS = 24
# URL rules: whole top-level domains, language sections of a site, and an exception within one.
URL_RULES = (
    (urls.ALLOW, "com/"),
    (urls.BLOCK, "example.com/en/"),
    (urls.ALLOW, "www.example.com/en/"),
    (urls.BLOCK, "net/es/"),
    (urls.BLOCK, "net/fr/"),
)


def _id_part(parts: int) -> Column:
    """Stable part of a document by its id, for keeping rows out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is kept out of training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _id_part(4) == 2
    model = language.fit_language_model(documents, learn_from=~held_out)
    return language.identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is kept out of training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _id_part(3) == 1
    model = toxicity.fit_toxicity_model(documents, read_table(spark, data_dir, "labels"), learn_from=~held_out)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return urls.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    table = read_table(spark, data_dir, "pages").select("page_id", "url", pages.extract_main_text("html").alias("text"))
    return table.withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, all shards holding equally many to within one."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).cast("long").alias("text_crc32"),
    )
    return sharding.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"), "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicate documents that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the decoded text of every document."""
    return bpe.encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), ids=False)


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same figures for every document with a byte-level vocabulary."""
    return byte_bpe.encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), ids=False)


def token_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files into a new shared folder and describe the records read back."""
    folder = output_dir(spark, "token_files", uuid.uuid4().hex)
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    manifest = token_files.write_token_files(read_table(spark, data_dir, "documents"), folder)
    return token_files.read_token_files(spark, folder, manifest).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item's text, with up to a fifth of its words edited."""
    index = contamination.benchmark_index(read_table(spark, data_dir, "benchmark"))
    return contamination.find_benchmark_passages(read_table(spark, data_dir, "documents"), index)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    index = neighbours.build_index(vectors, "vec_id", "embedding")
    return neighbours.search(vectors, F.col("vec_id") % 50 == 0, index, "vec_id", "embedding")

"""Export files from a folder, and the feed that each file's content fits.

Nothing about a file but its bytes decides its feed, so renamed and misplaced
exports are still landed. A file that cannot be read to its end, or that lacks a
required column of every feed, fits none and is set aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.sources import exports, workbooks

FILES_SCHEMA = "file_name string, modified_at timestamp, length bigint, content binary"


def _empty_files(spark: SparkSession, folder: str) -> list[tuple]:
    """Files without a byte, which Spark's file sources leave out."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    empty = []
    while listed.hasNext():
        status = listed.next()
        if status.getLen() == 0 and not status.getPath().getName().startswith(("_", ".")):
            empty.append((status.getPath().toString(), None, 0, bytearray()))
    return empty


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file in ``folder`` and its subfolders: full path as ``file_name``, time of change, length and content.

    As everywhere in Spark, names that begin with ``_`` or ``.`` count as hidden and are left out.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = files.select(F.col("path").alias("file_name"), F.col("modificationTime").alias("modified_at"), "length", "content")
    return files.unionByName(spark.createDataFrame(_empty_files(spark, folder), FILES_SCHEMA))


def workbook_feed(content: bytes) -> tuple[str | None, str | None]:
    """The first feed whose workbook layout and required columns the file has, or None and the reason."""
    reasons = []
    for feed, layout in workbooks.WORKBOOK_LAYOUTS.items():
        try:
            found = {name for _, _, name in workbooks.workbook_header(content, feed, *layout)}
            missing = [name for name in exports.REQUIRED_HEADERS[feed] if name not in found]
            if not missing:
                workbooks.uses_1904_dates(content)
                for _ in workbooks.iter_workbook_rows(content, feed, *layout):
                    pass  # a file damaged further on must not be landed in part
                return feed, None
            reasons.append(f"{feed}: lacks {', '.join(missing)}")
        except MemoryError:
            raise
        except Exception as broken:  # whatever a foreign or damaged file makes the parsers raise
            reasons.append(f"{feed}: {type(broken).__name__} {broken}".rstrip())
    return None, "; ".join(reasons)


def tell_feeds(files: DataFrame) -> DataFrame:
    """``file_name``, ``length``, ``feed`` and ``reason`` of each file; ``feed`` is null and ``reason`` given if none fits."""

    def run(batches):
        for pdf in batches:
            told = [workbook_feed(bytes(content)) for content in pdf["content"]]
            pdf["feed"], pdf["reason"] = [feed for feed, _ in told], [reason for _, reason in told]
            yield pdf[["file_name", "length", "feed", "reason"]]

    spread = files.select("file_name", "length", "content").repartition(
        files.sparkSession.sparkContext.defaultParallelism, F.col("file_name")
    )
    books = spread.mapInPandas(run, "file_name string, length bigint, feed string, reason string")
    # Bytes that are no UTF-8 text count as no text, here and not in a filter, which might run after the decoding.
    text = F.when(F.is_valid_utf8(F.col("content").cast("string")), F.col("content"))
    texts = exports.require_columns(files.select("file_name", F.lit("cms").alias("feed"), text.alias("content")))
    texts = texts.select("file_name", "ok", F.array_join("missing_columns", ", ").alias("missing"))
    fits_text = F.col("feed").isNull() & F.col("ok")
    return books.join(texts, "file_name").select(
        "file_name",
        "length",
        F.when(fits_text, "cms").otherwise(F.col("feed")).alias("feed"),
        F.when(F.col("feed").isNull() & ~F.col("ok"), F.concat("reason", F.lit("; cms: lacks "), "missing")).alias("reason"),
    )

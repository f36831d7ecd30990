"""Incremental jobs: the daily and per-payment gateway reports, and export landing.

Each job reads arriving files as a Structured Streaming source, reuses the
batch operators unchanged (they are plain DataFrame transformations), and
keeps its state and progress in a checkpoint folder, so a stopped job resumes
where it left off without losing or double-counting rows. No watermark is
set: rows may arrive days late and none may be dropped, so per-key state is
kept for every key (use the RocksDB state store provider for large state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settlewise.operators import feeds, reports
from settlewise.sources.tables import prepare_feed
from settlewise.streaming.upsert import upserter


def arriving(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving under ``path`` (a folder or a glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to process everything that has arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start_upsert(aggregated: DataFrame, table_dir: str, checkpoint_dir: str, keys, name: str):
    return (
        aggregated.writeStream.outputMode("update")
        .queryName(name)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upserter(table_dir, keys))
        .trigger(availableNow=True)
        .start()
    )


def checkout_daily_stream(raw_gateway: DataFrame, table_dir: str, checkpoint_dir: str):
    """Keep the gateway daily totals in ``table_dir`` current as actions arrive.

    ``raw_gateway`` is a stream of raw gateway rows. Each micro-batch upserts
    the days it changed, undated actions included under a null day.
    """
    typed = feeds.type_checkout(prepare_feed(raw_gateway, "gateway_actions"))
    daily = reports.checkout_daily(typed)
    return _start_upsert(daily, table_dir, checkpoint_dir, ["action_date"], "checkout_daily")


def payment_recon_stream(raw_gateway: DataFrame, table_dir: str, checkpoint_dir: str):
    """Keep per-payment captures, refunds and net in ``table_dir`` current as actions arrive.

    The state per payment holds the same aggregates as the batch report, so
    the currency still comes from the lowest ``row_id`` and the latest date
    from the latest action, whatever order rows arrive in.
    """
    typed = feeds.type_checkout(prepare_feed(raw_gateway, "gateway_actions"))
    payments = reports.payment_recon(typed)
    return _start_upsert(payments, table_dir, checkpoint_dir, list(feeds.PAYMENT_KEY), "payment_recon")


# ---------------------------------------------------------------- export landing

def _read_or_none(spark: SparkSession, path: str):
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def land_exports_batch(files: DataFrame, batch_id: int, landing_dir: str) -> None:
    """Land one micro-batch of export files into the raw feed tables, once per file.

    Files already recorded in the manifest by an earlier batch are skipped,
    and a file seen twice within the batch is landed once. Every file's
    required columns are checked first; the job stops on a file that lacks one.
    Outputs go to ``batch_id=<n>`` folders that a replay of the same batch
    overwrites, so replays cannot land rows twice.
    """
    from settlewise.sources import delimited, exports, workbooks

    spark = files.sparkSession
    manifest_dir = f"{landing_dir}/_manifest"
    first = files.groupBy("file_name").agg(F.min_by(F.struct("feed", "content"), "modified_at").alias("f"))
    batch_files = first.select("file_name", "f.feed", "f.content")
    earlier = _read_or_none(spark, manifest_dir)
    if earlier is not None:
        done = earlier.filter(F.col("batch_id") < batch_id).select("file_name")
        batch_files = batch_files.join(done, "file_name", "left_anti")
    batch_files = batch_files.persist()
    try:
        exports.check_required_columns(exports.require_columns(batch_files))
        sheets = workbooks.workbook_rows(batch_files, tuple(workbooks.WORKBOOK_LAYOUTS)).persist()
        texts = delimited.scan_delimited(batch_files).persist()
        counts = []
        for feed in workbooks.WORKBOOK_LAYOUTS:
            rows = sheets.filter(F.col("feed") == feed).drop("feed")
            rows.write.mode("overwrite").parquet(f"{landing_dir}/{feed}/batch_id={batch_id}")
            counts.append(rows.groupBy("file_name").count())
        texts.write.mode("overwrite").parquet(f"{landing_dir}/cms/batch_id={batch_id}")
        counts.append(texts.groupBy("file_name").count())
        landed = counts[0]
        for c in counts[1:]:
            landed = landed.unionByName(c)
        manifest = batch_files.select("file_name", "feed").join(landed, "file_name", "left").select(
            "file_name", "feed", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("data_rows")
        )
        manifest.write.mode("overwrite").parquet(f"{manifest_dir}/batch_id={batch_id}")
        sheets.unpersist()
        texts.unpersist()
    finally:
        batch_files.unpersist()


def land_exports_stream(export_files: DataFrame, landing_dir: str, checkpoint_dir: str):
    """Land export files as they arrive into raw ledger, gateway, transaction and CMS tables."""
    return (
        export_files.writeStream.queryName("land_exports")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: land_exports_batch(df, batch_id, landing_dir))
        .trigger(availableNow=True)
        .start()
    )


def landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per landed file with the number of rows landed from it."""
    return spark.read.parquet(f"{landing_dir}/_manifest").select("file_name", "feed", "data_rows")

"""Report bundles: named result tables written as one Parquet dataset each.

A bundle is a folder with one dataset per table. Every run of a job writes into
a folder of its own. Once all its tables are complete the run is published: one
row in the register of its bundle's name says where it lies and which input it
was made from. Readers ask for the current run, the one published last, so a
rerun replaces what they get, a run that stopped part-way is never read, and
whoever still reads an earlier run is not disturbed. Runs stay until their
folders are removed, which is left to the owner of the shared folder.

Stage tables such as ``clean_data`` are reloaded by name with their types
intact, which also cuts the lineage between a feed job and the jobs that read
its output.
"""

from __future__ import annotations

import datetime
import hashlib
import os
import tempfile
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

WRITTEN_SCHEMA = StructType([StructField("table", StringType(), False), StructField("rows", LongType(), False)])

# Folder under the shared checkpoint folder that holds this library's output.
OUTPUT_FOLDER = "settlewise"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as the session names it in ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder set on the SparkContext. Only a local
    session with neither gets a fresh temporary folder; on a cluster the
    setting is required, since executors must all see the folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="settlewise-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this library's output under the shared folder."""
    return os.path.join(shared_dir(spark), OUTPUT_FOLDER, *parts)


def new_run(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the bundle called ``name``."""
    started = datetime.datetime.now(datetime.UTC).strftime("%Y%m%dT%H%M%S")
    return output_dir(spark, "bundles", name, f"{started}-{uuid.uuid4().hex[:8]}")


REGISTER_SCHEMA = "run string, input string, published_at bigint"


def _register(spark: SparkSession, name: str) -> str:
    return output_dir(spark, "bundles", name, "register")


def publish(spark: SparkSession, name: str, run: str, source: str) -> None:
    """Make the complete ``run`` the current one of ``name``; ``source`` says what input it was made from."""
    now = int(datetime.datetime.now(datetime.UTC).timestamp() * 1_000_000)
    row = spark.createDataFrame([(run, source, now)], REGISTER_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(_register(spark, name))


def current_run(spark: SparkSession, name: str, source: str | None = None) -> str | None:
    """Folder of the run of ``name`` published last, from ``source`` if given; None if there is none."""
    try:
        runs = spark.read.schema(REGISTER_SCHEMA).parquet(_register(spark, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if source is not None:
        runs = runs.filter(F.col("input") == source)
    return runs.agg(F.max_by("run", F.struct("published_at", "run"))).first()[0]


def input_version(spark: SparkSession, *paths: str) -> str:
    """A digest of the files at ``paths``: their names, sizes and times of change, not their contents."""
    files = spark.read.format("binaryFile").load(list(paths)).select("path", "length", F.unix_micros("modificationTime"))
    return hashlib.sha256(repr(sorted(map(tuple, files.collect()))).encode("utf-8")).hexdigest()


# Names the table of each row while several are written together, and then their folders.
TABLE = "table"
# Tables are written once or twice and kept, so smaller files are worth some more time.
COMPRESSION = "zstd"


def table_dir(bundle_dir: str, table: str) -> str:
    return os.path.join(bundle_dir, table)


def place_among(value: Column, cuts: Sequence, first: int = 0) -> Column:
    """How many of the rising ``cuts`` are at or below ``value``, counted from ``first`` and found by halving; nulls come last."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return F.when(value < cuts[middle], place_among(value, cuts[:middle], first)).otherwise(
        place_among(value, cuts[middle + 1 :], first + middle + 1)
    )


def write_table(
    df: DataFrame, bundle_dir: str, table: str, order_by=None, partition_by: tuple[str, ...] = (), files: tuple[int, Column] | None = None
) -> int:
    """Overwrite one table of a bundle and return the number of rows written.

    ``order_by`` sorts the written rows (a global sort by range partitioning),
    for tables that are read by people in order. Rows with the same values of
    ``partition_by`` get a folder of their own. The row count is observed
    while the write runs, so it costs no extra job.

    A global sort computes its rows twice, the first time to see how their order
    spreads. Callers that know it pass ``files``: their number, and each row's
    place among them, which must rise with ``order_by``.
    """
    path = table_dir(bundle_dir, table)
    observed = Observation(f"rows_written_{uuid.uuid4().hex}")
    # Observe after the sort: a global sort first samples its input in a
    # separate pass, which must not add to the count.
    if files:
        out = df.repartitionById(*files).sortWithinPartitions(*order_by)
    else:
        out = df.orderBy(*order_by) if order_by else df
    out.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option(
        "compression", COMPRESSION
    ).partitionBy(*partition_by).parquet(path)
    return int(observed.get["rows"])


def read_table(spark: SparkSession, bundle_dir: str, table: str, schema: StructType | None = None) -> DataFrame:
    """Reload a bundle table by name; with ``schema``, the declared types are enforced.

    Tables written together lie in folders called ``table=NAME``, others in ``NAME``.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_dir(bundle_dir, f"{{{table},{TABLE}={table}}}"))


def write_tables_together(df: DataFrame, bundle_dir: str, tables: dict[str, Column], order_by: Sequence[Column]) -> dict[str, int]:
    """Write several ordered tables of rows of ``df`` after one global sort; return the rows written to each.

    ``tables`` says by name which rows a table takes; a row may go into several. The rows are
    repeated only after they were dealt out in order, so more tables send no more data between tasks.
    """
    observed = Observation(f"rows_written_{uuid.uuid4().hex}")
    takers = F.array_compact(F.array(*[F.when(takes, F.lit(name)) for name, takes in tables.items()]))
    dealt = df.repartitionByRange(*order_by).withColumn(TABLE, F.explode(takers)).sortWithinPartitions(TABLE, *order_by)
    counted = dealt.observe(observed, *[F.count_if(F.col(TABLE) == name).alias(name) for name in tables])
    counted.write.mode("append").option("compression", COMPRESSION).partitionBy(TABLE).parquet(bundle_dir)
    rows = {name: int(observed.get[name]) for name in tables}
    for name in (n for n in tables if not rows[n]):
        # Spark makes no folder for a table without rows, so its columns are written here.
        write_table(df.filter(F.lit(False)), bundle_dir, name)
    return rows


# Tables of one bundle written at the same time; each write is itself a parallel job.
CONCURRENT_WRITES = 4


def write_bundle(tables: dict[str, DataFrame], bundle_dir: str, order: dict | None = None) -> DataFrame:
    """Write every table of a bundle; return one row per table with the rows written.

    The tables are independent, so their write jobs are submitted from a few
    threads at once and small tables do not leave the cluster idle in turn.
    """
    spark = next(iter(tables.values())).sparkSession
    order = order or {}
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        counts = {name: pool.submit(write_table, df, bundle_dir, name, order.get(name)) for name, df in tables.items()}
        written = [(name, future.result()) for name, future in counts.items()]
    return spark.createDataFrame(written, WRITTEN_SCHEMA)

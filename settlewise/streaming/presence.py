"""The four-way presence match kept current while the feeds arrive as streams.

Two streaming queries, each with its progress in its own checkpoint. Neither keeps
state beside the tables it writes: a batch looks up what earlier batches wrote for
its own keys, so memory does not grow with the number of keys, and a replayed
batch finds what it found the first time.

1. Ledger lines are typed as in the batch cleaner. Of the lines of a
   deduplication key (account, prefix, credit, posting time) the one with the
   lowest ``row_id`` counts. Changes are written as deltas: ``+1`` row and its
   amount for the reference of a new survivor, and ``-1`` row with the negated
   amount for one it displaces (a lower ``row_id`` arriving late).
2. Those deltas, stacked with one row per gateway action, transaction and CMS
   posting, are summed per match key and added to the key's figures so far; flags
   are "count above zero", and each changed key is upserted with its amounts,
   feed count and label.

After every row has arrived the table holds exactly the batch presence match.
Run the second query after the first has ended, since a replay of the first
writes its last batch of deltas again.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from settlewise import MONEY
from settlewise.functions.text import strip_text
from settlewise.operators import feeds, presence
from settlewise.sources.tables import prepare_feed
from settlewise.streaming.upsert import BATCH, earlier_batches, upsert

LEDGER_DELTA_SCHEMA = StructType([
    StructField("match_key", StringType()),
    StructField("rows", LongType()),
    StructField("amount", DecimalType(20, 4)),
])


def ledger_lines(raw_ledger: DataFrame) -> DataFrame:
    """Typed ledger lines with their deduplication key, reference and amount."""
    typed = feeds.type_ledger(feeds.ledger_without_blank_and_footer_rows(prepare_feed(raw_ledger, "gl_lines")))
    return typed.select(*feeds.LEDGER_DEDUP_KEY, "row_id", strip_text("reference").alias("match_key"), "amount")


def write_ledger_deltas(lines: DataFrame, batch_id: int, deltas_dir: str) -> None:
    """Write the changes that a batch of ledger lines makes to the surviving lines; a replay writes the same again."""
    keys = feeds.LEDGER_DEDUP_KEY
    stacked = lines.withColumn("_arrived", F.lit(True))
    earlier = earlier_batches(lines.sparkSession, deltas_dir, batch_id)
    if earlier is not None:
        arrived = lines.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = functools.reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        survivors = earlier.filter("rows > 0").join(arrived, same, "left_semi")
        stacked = stacked.unionByName(survivors.select(*lines.columns, F.lit(False).alias("_arrived")))
    line = F.struct("row_id", "match_key", "amount")
    lowest = stacked.groupBy(*keys).agg(
        F.min(F.when(F.col("_arrived"), line)).alias("new"), F.min(F.when(~F.col("_arrived"), line)).alias("old")
    ).filter(F.col("old").isNull() | (F.col("new.row_id") < F.col("old.row_id")))

    def delta(side: str, sign: int):
        amount = (F.col(f"{side}.amount") * sign).cast(MONEY)
        return F.when(F.col(side).isNotNull(), F.struct(f"{side}.row_id", f"{side}.match_key", F.lit(sign).cast("bigint").alias("rows"), amount.alias("amount")))

    deltas = lowest.select(*keys, F.inline(F.array_compact(F.array(delta("new", 1), delta("old", -1)))))
    deltas.write.mode("overwrite").parquet(os.path.join(deltas_dir, f"{BATCH}={batch_id}"))


def start_ledger_deltas(raw_ledger: DataFrame, deltas_dir: str, checkpoint_dir: str):
    return (
        ledger_lines(raw_ledger).writeStream
        .queryName("ledger_deltas")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda lines, batch_id: write_ledger_deltas(lines, batch_id, deltas_dir))
        .trigger(availableNow=True)
        .start()
    )


def _one_per_row(df: DataFrame, group: str, reference: str, amount: str) -> DataFrame:
    return df.select(
        F.lit(group).alias("report_group"),
        strip_text(reference).alias("match_key"),
        F.lit(1).cast("bigint").alias("rows"),
        F.col(amount).cast(MONEY).alias("amount"),
    )


def presence_changes(deltas: DataFrame, raw_gateway: DataFrame, raw_transactions: DataFrame, raw_cms: DataFrame) -> DataFrame:
    """What arriving rows of all four streams add to their match keys: feed, number of rows and amount."""
    gateway = feeds.type_checkout(prepare_feed(raw_gateway, "gateway_actions"))
    transactions = feeds.clean_transactions(prepare_feed(raw_transactions, "txn_log"))
    cms = feeds.clean_cms(prepare_feed(raw_cms, "cms_postings"))
    return (
        deltas.select(F.lit("GL").alias("report_group"), "match_key", "rows", F.col("amount").cast(MONEY).alias("amount"))
        .unionByName(_one_per_row(gateway, "Checkout", "reference", "settlement_amount"))
        .unionByName(_one_per_row(transactions, "Transactions", "contract_number", "amount"))
        .unionByName(_one_per_row(cms, "CMS", "target_number", "settl_amount"))
    )


def upsert_presence(changes: DataFrame, batch_id: int, table_dir: str) -> None:
    """Add a batch of changes to the figures of their match keys and upsert these keys, labelled."""
    counts = [f"_{f.column}_rows" for f in presence.FEEDS]
    sums = []
    for f, rows in zip(presence.FEEDS, counts):
        in_group = F.col("report_group") == f.group
        sums.append(F.coalesce(F.sum(F.when(in_group, F.col("rows"))), F.lit(0)).alias(rows))
        sums.append(F.coalesce(F.sum(F.when(in_group, F.col("amount"))), F.lit(0)).cast(MONEY).alias(f"{f.column}_amount"))
    figures = changes.groupBy("match_key").agg(*sums)
    earlier = earlier_batches(changes.sparkSession, table_dir, batch_id)
    if earlier is not None:
        columns = [*counts, *presence.AMOUNT_COLUMNS]
        known = earlier.join(changes.select("match_key"), "match_key", "left_semi")
        latest = known.groupBy("match_key").agg(F.max(F.struct(BATCH, *columns)).alias("_latest")).select("match_key", *[f"_latest.{c}" for c in columns])
        totals = [F.sum(c).cast(MONEY if c in presence.AMOUNT_COLUMNS else "bigint").alias(c) for c in columns]
        figures = figures.unionByName(latest).groupBy("match_key").agg(*totals)
    flags = [(F.col(rows) > 0).cast("int").alias(f.column) for f, rows in zip(presence.FEEDS, counts)]
    matrix = figures.select("match_key", *flags, *presence.AMOUNT_COLUMNS, *counts)
    upsert(presence.label_matches(matrix), batch_id, table_dir, ["match_key"])


def start_presence(changes: DataFrame, table_dir: str, checkpoint_dir: str):
    return (
        changes.writeStream
        .queryName("presence_matrix")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: upsert_presence(batch, batch_id, table_dir))
        .trigger(availableNow=True)
        .start()
    )

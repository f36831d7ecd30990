"""Landed feed tables: declared columns, read as text, missing tokens as null.

Each feed is a Parquet table holding the raw export text. ``row_id`` gives the
landing order (what "first" means for deduplication and currency choice) and
``export_file`` the file of origin. Only the declared columns are selected, so
the scan reads no column the jobs do not use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.functions.text import null_if_missing

# Raw text columns of each feed, in export order.
LEDGER_COLUMNS = ("account", "description", "invoice_description", "debit", "credit", "gl_date", "source")
GATEWAY_COLUMNS = (
    "reference", "payment_id", "action_id", "action_type", "response_description",
    "response_code", "payment_method_name", "currency_symbol", "amount", "action_date_utc",
)
TRANSACTION_COLUMNS = (
    "contract_number", "rrn_auth", "rrn_capt", "way4_ref", "is_way4_posted",
    "payment_type", "amount", "created",
)
CMS_COLUMNS = ("target_number", "settl_amount", "trans_date", "trans_type")

FEED_TABLES = {
    "gl_lines": LEDGER_COLUMNS,
    "gateway_actions": GATEWAY_COLUMNS,
    "txn_log": TRANSACTION_COLUMNS,
    "cms_postings": CMS_COLUMNS,
}

# Non-text columns a feed table carries besides its declared text columns.
EXTRA_COLUMNS = {"gateway_actions": ("received_at",)}


class MissingColumnsError(ValueError):
    """A feed or export file lacks columns a job needs."""

    def __init__(self, source: str, missing: list[str], found: list[str]):
        self.source, self.missing, self.found = source, missing, found
        super().__init__(f"{source}: missing columns {missing}; found {found}")


def require_columns(df: DataFrame, names, source: str = "input") -> DataFrame:
    """Stop before any work when ``df`` lacks one of ``names``, listing what it has."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(source, missing, list(df.columns))
    return df


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def prepare_feed(raw: DataFrame, name: str) -> DataFrame:
    """Project a raw feed onto its declared columns, missing tokens read as null."""
    text_cols = FEED_TABLES[name]
    extra = EXTRA_COLUMNS.get(name, ())
    require_columns(raw, ("row_id", "export_file", *text_cols, *extra), name)
    return raw.select(
        "row_id",
        "export_file",
        *[null_if_missing(F.col(c).cast("string")).alias(c) for c in text_cols],
        *extra,
    )


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table from ``data_dir`` with its declared columns, all as text."""
    return prepare_feed(read_table(spark, data_dir, name), name)

"""Build small raw feed DataFrames from hand-written rows."""

from __future__ import annotations

import datetime

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from settlewise.sources.tables import FEED_TABLES, EXTRA_COLUMNS, prepare_feed


def raw_feed(spark, name: str, rows: list[dict]):
    """A raw feed table as landed: row ids in order, declared columns as text."""
    text_cols = FEED_TABLES[name]
    extra = EXTRA_COLUMNS.get(name, ())
    fields = [StructField("row_id", LongType()), StructField("export_file", StringType())]
    fields += [StructField(c, StringType()) for c in text_cols]
    fields += [StructField(c, TimestampType()) for c in extra]
    data = []
    for i, r in enumerate(rows, start=1):
        rec = [r.get("row_id", i), r.get("export_file", f"exports/{name}/test.xlsx")]
        rec += [r.get(c) for c in text_cols]
        rec += [r.get(c, datetime.datetime(2024, 8, 1)) for c in extra]
        data.append(rec)
    return prepare_feed(spark.createDataFrame(data, StructType(fields)), name)

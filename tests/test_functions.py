"""Column functions on hand-picked values."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from settlewise.functions import (
    clean_text,
    coerce_number,
    coerce_timestamp,
    extract_reference,
    parse_amount,
    parse_dayfirst_timestamp,
    recon_key,
    source_group,
    strip_text,
    timestamp_text,
)


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_strip_text_unicode_whitespace(spark):
    got = _one_col(spark, ["　 a b \t", None, " x\u0085", "  "], strip_text)
    assert got == ["a b", "", "x", ""]


def test_strip_text_idempotent(spark):
    vals = [" a ", "\tb ", None, "c"]
    once = _one_col(spark, vals, strip_text)
    assert _one_col(spark, once, strip_text) == once


def test_clean_text_turns_no_break_spaces_into_spaces(spark):
    assert _one_col(spark, ["\ta b\n", "x  y"], clean_text) == ["a b", "x  y"]


def test_coerce_number(spark):
    got = _one_col(spark, ["1e3", "1,357.00", "(5)", None, "inf", " 12.34565 ", "-7", "unknown"], coerce_number)
    assert got == [Decimal("1000"), 0, 0, 0, 0, Decimal("12.3457"), Decimal("-7"), 0]


def test_parse_amount_removes_separators_and_quotes(spark):
    got = _one_col(spark, ['"1,357.00"', "2.350,00", "-50.00", None], parse_amount)
    assert got == [Decimal("1357"), Decimal("2.35"), Decimal("-50"), 0]


def test_coerce_timestamp_iso_forms_only(spark):
    got = _one_col(
        spark,
        ["2024-08-29 16:49:28", "2024-08-29T16:49:28.5", "2024-08-29", "17/08/2024 09:15", "2024-02-30", "pending", None],
        coerce_timestamp,
    )
    assert got == [
        datetime.datetime(2024, 8, 29, 16, 49, 28),
        datetime.datetime(2024, 8, 29, 16, 49, 28, 500000),
        datetime.datetime(2024, 8, 29),
        None, None, None, None,
    ]


def test_timestamp_text_drops_fraction(spark):
    df = spark.createDataFrame([("2024-08-29T16:49:28.999",)], "v string")
    assert df.select(timestamp_text(coerce_timestamp("v"))).first()[0] == "2024-08-29 16:49:28"


def test_parse_dayfirst_timestamp(spark):
    got = _one_col(
        spark,
        ["23/08/24 2:23", "01/01/70 0:00", "31/02/24 1:00", "23/08/2024 2:23", "5/7/68 23:59", None],
        parse_dayfirst_timestamp,
    )
    assert got == [
        datetime.datetime(2024, 8, 23, 2, 23),
        datetime.datetime(1970, 1, 1, 0, 0),
        None,
        None,
        datetime.datetime(2068, 7, 5, 23, 59),
        None,
    ]


def test_extract_reference(spark):
    vals = ["pay 401-t-12345678::x", "abc::401-T-1", "1401-T-9", "::x", None, "401-T-٣٤٥::x"]
    got = _one_col(spark, vals, lambda c: extract_reference(clean_text(c)))
    assert got == ["401-T-12345678", "ABC", "401-T-9", "", "", "401-T-٣٤٥"]


def test_source_group_case_sensitive(spark):
    got = _one_col(spark, ["TASHEEL", "AutoCopy", "Spreadsheet", "manual", "Payables"], lambda c: source_group(strip_text(c)))
    assert got == ["Auto", "Auto", "Manual", "manual", "Payables"]


def test_recon_key_keeps_empty_slots(spark):
    df = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    assert df.select(recon_key(["x", "y", "z"])).first()[0] == "a||b"

"""Column expressions shared by every feed; all are native Spark expressions."""

from settlewise.functions.keys import (
    description_prefix,
    extract_reference,
    recon_key,
    settlement_amount,
    source_group,
    approval_flag,
)
from settlewise.functions.numbers import coerce_number, parse_amount, sum0
from settlewise.functions.text import clean_text, null_if_missing, strip_text
from settlewise.functions.times import (
    calendar_date,
    coerce_timestamp,
    parse_dayfirst_timestamp,
    timestamp_text,
)

__all__ = [
    "approval_flag",
    "calendar_date",
    "clean_text",
    "coerce_number",
    "coerce_timestamp",
    "description_prefix",
    "extract_reference",
    "null_if_missing",
    "parse_amount",
    "parse_dayfirst_timestamp",
    "recon_key",
    "settlement_amount",
    "source_group",
    "strip_text",
    "sum0",
    "timestamp_text",
]

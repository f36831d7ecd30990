"""Feed cleaners: raw export text to typed, keyed rows.

Each cleaner takes the raw feed (declared columns as text, missing tokens as
null; see ``settlewise.sources.tables``) and returns typed rows. Only the
ledger (first-row dedup) and gateway (latest action per payment) cleaners
shuffle; the transaction and CMS cleaners are single projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise import MONEY
from settlewise.functions.keys import (
    approval_flag,
    description_prefix,
    extract_reference,
    recon_key,
    settlement_amount,
    source_group,
)
from settlewise.functions.numbers import coerce_number, parse_amount
from settlewise.functions.text import clean_text, strip_text
from settlewise.functions.times import (
    calendar_date,
    coerce_timestamp,
    date_text,
    parse_dayfirst_timestamp,
)
from settlewise.operators.joins import own_shuffle
from settlewise.operators.quality import dedup_keep_first, drop_blank_rows, drop_total_rows
from settlewise.sources.tables import LEDGER_COLUMNS, require_columns

# Ledger lines equal in these parts are one line exported twice; debit is not
# part of the key, so re-exports that differ only in debit collapse.
LEDGER_DEDUP_KEY = ("account", "prefix", "credit", "gl_date")

CLEAN_LEDGER_COLUMNS = (
    "row_id", "export_file", "account", "description", "invoice_description", "debit", "credit",
    "gl_date", "source", "source_group", "prefix", "reference", "amount", "transaction_date",
    "recon_key",
)
CLEAN_CHECKOUT_COLUMNS = (
    "row_id", "export_file", "reference", "payment_id", "action_id", "action_type",
    "response_description", "response_code", "payment_method_name", "currency_symbol", "amount",
    "action_date_utc", "action_date", "received_at", "is_approved", "settlement_amount",
    "latest_action_date", "recon_key",
)
CLEAN_TRANSACTION_COLUMNS = (
    "row_id", "export_file", "contract_number", "rrn_auth", "rrn_capt", "way4_ref",
    "is_way4_posted", "payment_type", "amount", "created", "transaction_date", "recon_key",
)
CLEAN_CMS_COLUMNS = (
    "row_id", "export_file", "target_number", "settl_amount", "trans_date", "trans_type",
    "transaction_date", "recon_key",
)

PAYMENT_KEY = ("reference", "payment_id")


# ---------------------------------------------------------------- ledger

def ledger_without_blank_and_footer_rows(raw: DataFrame) -> DataFrame:
    """Raw ledger lines less all-null rows and ``Total`` footer rows."""
    return drop_total_rows(drop_blank_rows(raw, LEDGER_COLUMNS))


def type_ledger(rows: DataFrame) -> DataFrame:
    """Per-line typing and derived columns of the ledger, before deduplication."""
    description = clean_text("description")
    debit, credit = coerce_number("debit"), coerce_number("credit")
    gl_date = coerce_timestamp("gl_date")
    return rows.select(
        "row_id",
        "export_file",
        "account",
        description.alias("description"),
        "invoice_description",
        debit.alias("debit"),
        credit.alias("credit"),
        gl_date.alias("gl_date"),
        "source",
        source_group(strip_text("source")).alias("source_group"),
        description_prefix(description).alias("prefix"),
        extract_reference(description).alias("reference"),
        (debit - credit).cast(MONEY).alias("amount"),
        calendar_date(gl_date).alias("transaction_date"),
    )


def clean_ledger(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated journal lines with reference, prefix, source group and key."""
    require_columns(raw, ("row_id", *LEDGER_COLUMNS), "ledger")
    typed = type_ledger(ledger_without_blank_and_footer_rows(raw))
    kept = dedup_keep_first(typed, LEDGER_DEDUP_KEY)
    key = recon_key([
        F.col("account"),
        F.col("prefix"),
        F.col("credit").cast("string"),
        date_text("transaction_date"),
    ])
    return kept.withColumn("recon_key", key).select(*CLEAN_LEDGER_COLUMNS)


# ---------------------------------------------------------------- gateway

def type_checkout(raw: DataFrame) -> DataFrame:
    """Per-action typing of the gateway feed: approval and signed settlement.

    Needs no shuffle; the presence match uses it directly because it does not
    need the per-payment latest date.
    """
    require_columns(raw, ("action_date_utc",), "gateway")
    amount = coerce_number("amount")
    ts = coerce_timestamp("action_date_utc")
    approved = approval_flag("response_description")
    action_type = strip_text("action_type")
    return raw.select(
        "row_id",
        "export_file",
        strip_text("reference").alias("reference"),
        strip_text("payment_id").alias("payment_id"),
        "action_id",
        action_type.alias("action_type"),
        strip_text("response_description").alias("response_description"),
        "response_code",
        strip_text("payment_method_name").alias("payment_method_name"),
        strip_text("currency_symbol").alias("currency_symbol"),
        amount.alias("amount"),
        ts.alias("action_date_utc"),
        calendar_date(ts).alias("action_date"),
        "received_at",
        approved.alias("is_approved"),
        settlement_amount(action_type, approved, amount).alias("settlement_amount"),
    )


def latest_action_times(typed: DataFrame) -> DataFrame:
    """Latest action time per payment (reference, payment id), approved or not."""
    return typed.groupBy(*PAYMENT_KEY).agg(F.max("action_date_utc").alias("latest_action_utc"))


def with_latest_action(typed: DataFrame) -> DataFrame:
    """Put each payment's latest action time on all of its actions.

    A partial max per payment, joined back on the payment key. The keys are
    stripped text and never null, so an inner join keeps every row, and
    adaptive execution may split a payment that holds a large share of rows on
    either side.
    """
    latest = latest_action_times(typed).select(*[F.col(c).alias(f"_{c}") for c in PAYMENT_KEY], "latest_action_utc")
    same = [F.col(c) == own_shuffle(F.col(f"_{c}")) for c in PAYMENT_KEY]
    return typed.join(latest, same).drop(*[f"_{c}" for c in PAYMENT_KEY])


def clean_checkout(raw: DataFrame) -> DataFrame:
    """Typed gateway actions with approval, settlement, latest action date and key."""
    rows = with_latest_action(type_checkout(raw))
    latest = calendar_date("latest_action_utc")
    return (
        rows.withColumn("latest_action_date", latest)
        .withColumn("recon_key", recon_key(["reference", "payment_id", date_text(latest)]))
        .select(*CLEAN_CHECKOUT_COLUMNS)
    )


# ---------------------------------------------------------------- transactions

def clean_transactions(raw: DataFrame) -> DataFrame:
    """Typed transaction log: stripped references, amount, time, posting flag and key."""
    require_columns(raw, ("row_id", "contract_number", "rrn_capt", "way4_ref", "is_way4_posted"), "transactions")
    created = coerce_timestamp("created")
    ref_cols = ("contract_number", "rrn_auth", "rrn_capt", "way4_ref", "payment_type")
    return raw.select(
        "row_id",
        "export_file",
        *[strip_text(c).alias(c) for c in ref_cols],
        coerce_number("is_way4_posted").cast("double").alias("is_way4_posted"),
        coerce_number("amount").alias("amount"),
        created.alias("created"),
        calendar_date(created).alias("transaction_date"),
    ).withColumn(
        "recon_key", recon_key(["contract_number", "rrn_capt", "way4_ref"])
    ).select(*CLEAN_TRANSACTION_COLUMNS)


# ---------------------------------------------------------------- CMS

def clean_cms(raw: DataFrame) -> DataFrame:
    """Typed posted settlements: stripped target and type, amount, day-first date, key."""
    require_columns(raw, ("row_id", "target_number", "settl_amount", "trans_date"), "cms")
    trans_date = parse_dayfirst_timestamp("trans_date")
    target = strip_text("target_number")
    return raw.select(
        "row_id",
        "export_file",
        target.alias("target_number"),
        parse_amount("settl_amount").alias("settl_amount"),
        trans_date.alias("trans_date"),
        strip_text("trans_type").alias("trans_type"),
        calendar_date(trans_date).alias("transaction_date"),
        target.alias("recon_key"),
    )

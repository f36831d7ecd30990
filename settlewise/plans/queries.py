"""Named queries over a folder of landed feed tables.

Every function takes ``(spark, data_dir)``, reads the feed tables it needs
from ``data_dir`` (``gl_lines``, ``gateway_actions``, ``txn_log``,
``cms_postings``, ``export_files``; one Parquet dataset each) and returns a
DataFrame. Queries whose job writes a bundle write it under the session's
shared folder (see ``settlewise.sources.bundles.shared_dir``).
"""

from __future__ import annotations

import datetime
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.functions import keys as key_fns
from settlewise.functions import numbers as number_fns
from settlewise.functions.text import clean_text as clean_text_fn, strip_text as strip_text_fn
from settlewise.functions.times import (
    calendar_date,
    coerce_timestamp as coerce_timestamp_fn,
    parse_dayfirst_timestamp as dayfirst_fn,
    timestamp_text,
)
from settlewise.operators import controls, feeds, mistyped, pairing, presence, reports, timeline
from settlewise.operators.quality import drop_blank_rows as drop_blank_rows_op
from settlewise.operators.quality import drop_total_rows as drop_total_rows_op
from settlewise.plans import jobs
from settlewise.sources import bundles
from settlewise.sources.tables import LEDGER_COLUMNS, read_feed, read_table, table_path

# First and last day of the reporting period.
PERIOD_START = datetime.date(2024, 7, 1)
REPORT_DATE = datetime.date(2024, 9, 30)
PREVIOUS_REPORT_DATE = datetime.date(2024, 8, 31)

LEDGER, GATEWAY, TRANSACTIONS, CMS = FEEDS = ("gl_lines", "gateway_actions", "txn_log", "cms_postings")


def _ledger(spark, data_dir):
    return feeds.clean_ledger(read_feed(spark, data_dir, LEDGER))


def _checkout(spark, data_dir):
    return feeds.clean_checkout(read_feed(spark, data_dir, GATEWAY))


def _checkout_typed(spark, data_dir):
    return feeds.type_checkout(read_feed(spark, data_dir, GATEWAY))


def _transactions(spark, data_dir):
    return feeds.clean_transactions(read_feed(spark, data_dir, TRANSACTIONS))


def _cms(spark, data_dir):
    return feeds.clean_cms(read_feed(spark, data_dir, CMS))


def _raw_feeds(spark, data_dir):
    return [read_feed(spark, data_dir, n) for n in FEEDS]


def _union(spark, data_dir, with_details: bool = True) -> DataFrame:
    return presence.union_raw_feeds(*_raw_feeds(spark, data_dir), with_details=with_details)


# ---------------------------------------------------------------- column functions

def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway references and payment ids, stripped; null becomes empty."""
    raw = read_feed(spark, data_dir, GATEWAY)
    return raw.select("row_id", strip_text_fn("reference").alias("reference"), strip_text_fn("payment_id").alias("payment_id"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger descriptions with non-breaking spaces made plain, then stripped."""
    return read_feed(spark, data_dir, LEDGER).select("row_id", clean_text_fn("description").alias("description"))


def description_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_feed(spark, data_dir, LEDGER)
    return raw.select("row_id", key_fns.description_prefix(clean_text_fn("description")).alias("prefix"))


def extract_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_feed(spark, data_dir, LEDGER)
    return raw.select("row_id", key_fns.extract_reference(clean_text_fn("description")).alias("reference"))


def source_group(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_feed(spark, data_dir, LEDGER)
    source = strip_text_fn("source")
    return raw.select("row_id", source.alias("source"), key_fns.source_group(source).alias("source_group"))


def coerce_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction amounts as exact decimals; junk and missing values are 0."""
    return read_feed(spark, data_dir, TRANSACTIONS).select("row_id", number_fns.coerce_number("amount").alias("amount"))


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, CMS).select("row_id", number_fns.parse_amount("settl_amount").alias("settl_amount"))


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, TRANSACTIONS).select("row_id", coerce_timestamp_fn("created").alias("created"))


def parse_dayfirst_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, CMS).select("row_id", dayfirst_fn("trans_date").alias("trans_date"))


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's creation day and its creation time as text to the second."""
    created = coerce_timestamp_fn("created")
    return read_feed(spark, data_dir, TRANSACTIONS).select(
        "row_id", calendar_date(created).alias("created_date"), timestamp_text(created).alias("created_text")
    )


def recon_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _transactions(spark, data_dir).select("row_id", "recon_key")


def approval_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_feed(spark, data_dir, GATEWAY)
    return raw.select(
        "row_id",
        strip_text_fn("response_description").alias("response_description"),
        key_fns.approval_flag("response_description").alias("is_approved"),
    )


def settlement_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checkout_typed(spark, data_dir).select("row_id", "action_type", "is_approved", "amount", "settlement_amount")


def ledger_net_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit minus credit of every ledger row, blank and footer rows included."""
    raw = read_feed(spark, data_dir, LEDGER)
    debit, credit = number_fns.coerce_number("debit"), number_fns.coerce_number("credit")
    return raw.select("row_id", debit.alias("debit"), credit.alias("credit"), (debit - credit).cast("decimal(20,4)").alias("amount"))


# ---------------------------------------------------------------- row quality

def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_feed(spark, data_dir, LEDGER)
    return drop_blank_rows_op(raw, LEDGER_COLUMNS).select("row_id", *LEDGER_COLUMNS)


def drop_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_total_rows_op(read_feed(spark, data_dir, LEDGER)).select("row_id", "invoice_description")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir).select("row_id", "account", "prefix", "credit", "gl_date")


def latest_action_date(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feeds.with_latest_action(_checkout_typed(spark, data_dir))
    return rows.select(
        "row_id", "reference", "payment_id", "latest_action_utc", calendar_date("latest_action_utc").alias("latest_action_date")
    )


def posting_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.posting_split(_transactions(spark, data_dir)).select("row_id", "is_way4_posted", "posting_status")


# ---------------------------------------------------------------- clean feeds

def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir)


def clean_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checkout(spark, data_dir)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _transactions(spark, data_dir)


def clean_cms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cms(spark, data_dir)


# ---------------------------------------------------------------- ledger reports

def gl_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gl_by_source(_ledger(spark, data_dir))


def gl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_feed(spark, data_dir, LEDGER)
    return reports.gl_summary(feeds.ledger_without_blank_and_footer_rows(raw), feeds.clean_ledger(raw))


# ---------------------------------------------------------------- gateway reports

def payment_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_recon(_checkout_typed(spark, data_dir))


def unmatched_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unmatched_captures(payment_recon(spark, data_dir))


def payment_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched captures and refunds with their age at the end of the period."""
    return reports.payment_age(payment_recon(spark, data_dir), REPORT_DATE)


def unmatched_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unmatched_refunds(payment_recon(spark, data_dir))


def checkout_by_action_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.checkout_by_action_type(_checkout_typed(spark, data_dir))


def checkout_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.checkout_by_payment_method(_checkout_typed(spark, data_dir))


def checkout_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.checkout_daily(_checkout_typed(spark, data_dir))


def checkout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = _checkout_typed(spark, data_dir)
    return reports.checkout_summary(typed, reports.payment_recon(typed))


# ---------------------------------------------------------------- transaction reports

def txn_by_posting_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.txn_by_posting_status(_transactions(spark, data_dir))


def txn_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.txn_by_payment_type(_transactions(spark, data_dir))


def txn_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.txn_daily(_transactions(spark, data_dir))


def txn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.txn_summary(_transactions(spark, data_dir))


def duplicate_rrn_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_rrn_auth(_transactions(spark, data_dir)).select("row_id", "rrn_auth", "copies")


def duplicate_rrn_capt(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_rrn_capt(_transactions(spark, data_dir)).select("row_id", "rrn_capt", "copies")


def duplicate_way4_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_way4_ref(_transactions(spark, data_dir)).select("row_id", "way4_ref", "copies")


# ---------------------------------------------------------------- CMS reports

def cms_by_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cms_by_transaction_type(_cms(spark, data_dir))


def cms_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cms_daily(_cms(spark, data_dir))


def cms_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cms_summary(_cms(spark, data_dir))


def duplicate_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_targets(_cms(spark, data_dir)).select("row_id", "target_number", "copies")


# ---------------------------------------------------------------- presence match

def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union(spark, data_dir).select(*presence.UNION_COLUMNS)


def reconcile_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The presence job: clean the four raw feeds, match them, write the presence bundle.

    Returns the written ``match_status_all`` table: one labelled row per
    payment reference with flags, amounts per feed and feed count.
    """
    write_report_bundle(spark, data_dir)
    run = bundles.current_run(spark, "presence", _source(spark, data_dir, *FEEDS))
    return bundles.read_table(spark, run, "match_status_all").select(*presence.LABELLED_COLUMNS)


def _labelled(spark, data_dir) -> DataFrame:
    return presence.reconcile_presence(_union(spark, data_dir, with_details=False))


def reconcile_presence_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.reconcile_presence(_union(spark, data_dir, with_details=False), include_blank=False)


def match_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    m = presence.match_matrix(_union(spark, data_dir, with_details=False))
    return m.select("match_key", *presence.PRESENCE_COLUMNS, *presence.AMOUNT_COLUMNS)


def presence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.presence_matrix(_union(spark, data_dir, with_details=False))


def amount_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.amount_matrix(_union(spark, data_dir, with_details=False))


def match_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.match_buckets(_labelled(spark, data_dir))


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.match_summary(_labelled(spark, data_dir))


def pairwise_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.pairwise_match_summary(presence_matrix(spark, data_dir))


def settlement_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """References in all four feeds whose amounts do not cancel the ledger's."""
    return presence.settlement_breaks(_labelled(spark, data_dir))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.source_coverage(presence_matrix(spark, data_dir))


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.source_totals(_union(spark, data_dir))


def source_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.source_grand_total(_union(spark, data_dir))


def approx_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.approx_source_totals(_union(spark, data_dir))


def approx_feed_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.approx_feed_key_counts(_union(spark, data_dir, with_details=False))


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence.daily_control_totals(_union(spark, data_dir, with_details=False))


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-feed totals as written: feeds by name, the grand total last."""
    return jobs.grand_total_last(presence.source_grand_total(_union(spark, data_dir)))


# ---------------------------------------------------------------- chain match

def _chain_inputs(spark, data_dir):
    return (
        _ledger(spark, data_dir),
        _transactions(spark, data_dir),
        _cms(spark, data_dir),
        _checkout_typed(spark, data_dir),
    )



def match_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """References cleared, still open or new between the last two month ends."""
    return presence.match_rollforward(_union(spark, data_dir, with_details=False), PREVIOUS_REPORT_DATE, REPORT_DATE)


def link_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all feeds grouped into cases by shared identifiers; their members are written too."""
    clean = (_ledger(spark, data_dir), _checkout_typed(spark, data_dir), _transactions(spark, data_dir), _cms(spark, data_dir))
    return jobs.run_case_job(*clean, bundles.new_run(spark, "cases"))


def pair_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted transactions paired one to one with card-system postings, and the rows left over."""
    return pairing.pair_postings(_transactions(spark, data_dir), _cms(spark, data_dir))


def pair_near_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that exact pairing left over, paired when their amounts differ only by a small fee or rounding."""
    return pairing.pair_near_amounts(pair_postings(spark, data_dir))


def combined_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-system postings that settle several gateway captures of a reference in one sum."""
    return pairing.combined_postings(_checkout_typed(spark, data_dir), _cms(spark, data_dir))


def state_at_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gateway's last action and settled amount of a reference at the moment of each card-system posting."""
    return timeline.state_at_posting(_checkout_typed(spark, data_dir), _cms(spark, data_dir))


def in_transit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money settled but not yet posted, and posted ahead of settlement, at each day's end of the period."""
    return timeline.in_transit_daily(_checkout_typed(spark, data_dir), _cms(spark, data_dir), PERIOD_START, REPORT_DATE)


def mistyped_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References one character apart, held by different feeds with an equal amount."""
    return mistyped.mistyped_references(_labelled(spark, data_dir))


def exception_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and postings left without a partner, with their age and likely explanation."""
    feeds_used = (_transactions(spark, data_dir), _cms(spark, data_dir), _checkout_typed(spark, data_dir))
    return jobs.run_worklist_job(*feeds_used, _labelled(spark, data_dir), REPORT_DATE, bundles.new_run(spark, "worklist"))


ARRIVALS = {LEDGER: "gl_arrivals", TRANSACTIONS: "txn_arrivals", CMS: "cms_arrivals"}
# End of the reporting period, in UTC.
CLOSING = datetime.datetime(2024, 10, 1, tzinfo=datetime.UTC)


def _arrived(spark, data_dir: str, table: str) -> DataFrame:
    """Rows of a raw feed that had arrived at the closing."""
    raw = read_feed(spark, data_dir, table)
    by_closing = F.col("received_at") <= F.lit(CLOSING)
    if table not in ARRIVALS:
        return raw.filter(by_closing)
    return raw.join(read_table(spark, data_dir, ARRIVALS[table]).filter(by_closing).select("row_id"), "row_id", "left_semi")


def run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """References that late arrivals added to, removed from or changed in the match since the closing."""
    closing = presence.union_raw_feeds(*[_arrived(spark, data_dir, t) for t in FEEDS], with_details=False)
    return jobs.run_change_job(presence.reconcile_presence(closing), _labelled(spark, data_dir), bundles.new_run(spark, "changes"))


def control_totals_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals by feed, date and match bucket, with every subtotal."""
    return controls.control_totals_levels(_union(spark, data_dir, with_details=False))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day, how late rows arrived after their transaction date."""
    parts = [_checkout_typed(spark, data_dir).select(F.lit("Checkout").alias("report_group"), F.col("action_date").alias("transaction_date"), "received_at")]
    for group, clean, arrivals in (("GL", _ledger, "gl_arrivals"), ("Transactions", _transactions, "txn_arrivals"), ("CMS", _cms, "cms_arrivals")):
        rows = clean(spark, data_dir).select(F.lit(group).alias("report_group"), "row_id", "transaction_date")
        parts.append(rows.join(read_table(spark, data_dir, arrivals).select("row_id", "received_at"), "row_id", "left").drop("row_id"))
    return controls.feed_lateness(functools.reduce(DataFrame.unionByName, parts))


def unusual_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures above a limit learned from the four weeks before, counted per method, currency and day; they are written too."""
    return jobs.run_capture_limits(_checkout_typed(spark, data_dir), bundles.new_run(spark, "unusual_captures"))


# ---------------------------------------------------------------- jobs writing bundles

def _source(spark, data_dir: str, *tables: str) -> str:
    """Version of the tables that a bundle is made from."""
    return bundles.input_version(spark, *[table_path(data_dir, t) for t in tables])


def _publish_run(spark, data_dir: str, name: str, tables: tuple[str, ...], job: Callable[[str], DataFrame]) -> DataFrame:
    """Run ``job`` into a new folder and make it the current run of the bundle ``name``; returns what the job does."""
    source, run = _source(spark, data_dir, *tables), bundles.new_run(spark, name)
    written = job(run)
    bundles.publish(spark, name, run, source)
    return written


def ledger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger job: clean the ledger and write its three-table bundle."""
    return _publish_run(spark, data_dir, "ledger", (LEDGER,), lambda run: jobs.run_ledger_job(read_feed(spark, data_dir, LEDGER), run))


def checkout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gateway job: clean the actions and write its eight-table bundle."""
    return _publish_run(spark, data_dir, "checkout", (GATEWAY,), lambda run: jobs.run_checkout_job(read_feed(spark, data_dir, GATEWAY), run))


def transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction job: clean the log and write its ten-table bundle."""
    return _publish_run(
        spark, data_dir, "transactions", (TRANSACTIONS,), lambda run: jobs.run_transaction_job(read_feed(spark, data_dir, TRANSACTIONS), run)
    )


def cms_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CMS job: clean the settlements and write its five-table bundle."""
    return _publish_run(spark, data_dir, "cms", (CMS,), lambda run: jobs.run_cms_job(read_feed(spark, data_dir, CMS), run))


def write_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The presence job: match the four feeds and write its nine-table bundle."""
    return _publish_run(spark, data_dir, "presence", FEEDS, lambda run: jobs.run_presence_job(*_raw_feeds(spark, data_dir), run))


# Each feed job's bundle, and the cleaner whose rows are its ``clean_data``.
FEED_BUNDLES = {"ledger": (LEDGER, _ledger), "transactions": (TRANSACTIONS, _transactions), "cms": (CMS, _cms), "checkout": (GATEWAY, _checkout)}


def _stage_feed(spark, data_dir: str, feed: str) -> str:
    """Write the clean rows of a feed as the stage table ``clean_data``, as its feed job does first; returns the run's folder."""
    table, clean = FEED_BUNDLES[feed]
    name = f"{feed}_stage"
    _publish_run(spark, data_dir, name, (table,), lambda run: jobs.stage_clean_data(clean(spark, data_dir), run, ordered=False))
    return bundles.current_run(spark, name, _source(spark, data_dir, table))


def _staged_feed(spark, data_dir: str, feed: str) -> str:
    """Folder of the current ``clean_data`` of a feed job over these tables; the stage is written if no job has run yet."""
    source = _source(spark, data_dir, FEED_BUNDLES[feed][0])
    found = (bundles.current_run(spark, name, source) for name in (feed, f"{feed}_stage"))
    return next((run for run in found if run), None) or _stage_feed(spark, data_dir, feed)


def scan_stage_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean gateway rows as the stage table ``clean_data`` and reload them by name."""
    return bundles.read_table(spark, _stage_feed(spark, data_dir, "checkout"), jobs.CLEAN_DATA)


def reconcile_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain job: chain the feed jobs' clean rows and write the chain bundle.

    Returns the written chain rows: row ids, hop flags and status first, then
    every clean-feed column under its suffixed name.
    """
    staged = [_staged_feed(spark, data_dir, feed) for feed in FEED_BUNDLES]
    _publish_run(spark, data_dir, "chain", FEEDS, lambda run: jobs.run_chain_job(*staged, run, spark))
    return bundles.read_table(spark, bundles.current_run(spark, "chain", _source(spark, data_dir, *FEEDS)), "full_left_join")


# ---------------------------------------------------------------- export files

EXPORT_FILES = "export_files"


def _exports(spark, data_dir):
    return read_table(spark, data_dir, EXPORT_FILES)


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land gateway and transaction workbooks, one table per feed; return the landed rows."""
    landed = jobs.land_workbooks(_exports(spark, data_dir), bundles.new_run(spark, "landed_workbooks"), ("gateway", "transactions"))
    return landed.select("file_name", "feed", "sheet_row", "cells")


def scan_header_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land ledger workbooks (headers on sheet row 24); return the landed rows."""
    landed = jobs.land_workbooks(_exports(spark, data_dir), bundles.new_run(spark, "landed_ledger"), ("ledger",))
    return landed.select("file_name", "sheet_row", "cells")


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the tab-separated settlement exports; return the landed rows."""
    return jobs.land_delimited(_exports(spark, data_dir), bundles.new_run(spark, "landed_cms"))


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The presence match straight from the export files: land them, fill the feed tables, match."""
    tables = jobs.land_feed_tables(_exports(spark, data_dir), bundles.new_run(spark, "landed_feeds"))
    bundle = bundles.new_run(spark, "presence")
    jobs.run_presence_job(*[tables[n] for n in (LEDGER, GATEWAY, TRANSACTIONS, CMS)], bundle)
    return bundles.read_table(spark, bundle, "match_status_all").select(*presence.LABELLED_COLUMNS)


# ---------------------------------------------------------------- streams

def _stream_dirs(spark, name: str, data_dir: str) -> tuple[str, str]:
    """Output table and checkpoint folders of a stream reading ``data_dir``.

    Keyed by the source folder, so a stream over other input never resumes
    from this one's progress.
    """
    import hashlib

    digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    base = bundles.output_dir(spark, "streams", name, digest)
    return f"{base}/table", f"{base}/checkpoint"


def _arriving_table(spark, data_dir: str, name: str):
    """A landed table read as a stream of arriving files."""
    from settlewise.streaming.jobs import arriving

    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    # A one-name glob: the stream source needs a folder or pattern, not a file path.
    return arriving(spark, f"{path[:-1]}[{path[-1]}]", schema)


def stream_checkout_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway daily totals kept current by a restartable stream over arriving actions."""
    from settlewise.streaming import jobs as stream_jobs
    from settlewise.streaming.upsert import read_upserted

    table, checkpoint = _stream_dirs(spark, "checkout_daily", data_dir)
    stream_jobs.run_to_end(stream_jobs.checkout_daily_stream(_arriving_table(spark, data_dir, GATEWAY), table, checkpoint))
    return read_upserted(spark, table)


def stream_unposted_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures that still have no card-system posting a week later, while both feeds arrive."""
    from settlewise.streaming import alerts
    from settlewise.streaming import jobs as stream_jobs

    table, checkpoint = _stream_dirs(spark, "unposted_captures", data_dir)
    captures, postings = f"{table}_captures", f"{table}_postings"
    stream_jobs.run_to_end(alerts.start_captures(_arriving_table(spark, data_dir, GATEWAY), captures, f"{checkpoint}_captures"))
    stream_jobs.run_to_end(alerts.start_postings(_arriving_table(spark, data_dir, CMS), postings, f"{checkpoint}_postings"))
    return alerts.unposted_captures(spark, captures, postings, CLOSING.replace(tzinfo=None))


def stream_payment_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-payment figures kept current by a restartable stream over arriving actions."""
    from settlewise.streaming import jobs as stream_jobs
    from settlewise.streaming.upsert import read_upserted

    table, checkpoint = _stream_dirs(spark, "payment_recon", data_dir)
    stream_jobs.run_to_end(stream_jobs.payment_recon_stream(_arriving_table(spark, data_dir, GATEWAY), table, checkpoint))
    return read_upserted(spark, table).select(*reports.PAYMENT_RECON_COLUMNS)


def stream_land_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land arriving export files into the raw feed tables, each file once; one row per file."""
    from settlewise.streaming import jobs as stream_jobs

    landing, checkpoint = _stream_dirs(spark, "land_exports", data_dir)
    stream_jobs.run_to_end(stream_jobs.land_exports_stream(_arriving_table(spark, data_dir, "export_files"), landing, checkpoint))
    return stream_jobs.landed_files(spark, landing)


def stream_presence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The presence match kept current by restartable streams over the four arriving feeds."""
    from settlewise.streaming import jobs as stream_jobs
    from settlewise.streaming import presence as stream_presence
    from settlewise.streaming.upsert import read_upserted

    table, checkpoint = _stream_dirs(spark, "presence_match", data_dir)
    deltas_dir, deltas_checkpoint = f"{table}_ledger_deltas", f"{checkpoint}_ledger_deltas"
    ledger = _arriving_table(spark, data_dir, LEDGER)
    stream_jobs.run_to_end(stream_presence.start_ledger_deltas(ledger, deltas_dir, deltas_checkpoint))
    deltas = spark.readStream.schema(stream_presence.LEDGER_DELTA_SCHEMA).parquet(deltas_dir)
    changes = stream_presence.presence_changes(
        deltas,
        _arriving_table(spark, data_dir, GATEWAY),
        _arriving_table(spark, data_dir, TRANSACTIONS),
        _arriving_table(spark, data_dir, CMS),
    )
    stream_jobs.run_to_end(stream_presence.start_presence(changes, table, checkpoint))
    return read_upserted(spark, table).select(*presence.LABELLED_COLUMNS)


def stream_close_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway settlement closed day by day as actions arrive; what comes after a day's close is an adjustment."""
    from settlewise.streaming import daily_close
    from settlewise.streaming import jobs as stream_jobs

    table, checkpoint = _stream_dirs(spark, "close_days", data_dir)
    stream_jobs.run_to_end(daily_close.start_daily_close(_arriving_table(spark, data_dir, GATEWAY), table, checkpoint))
    return daily_close.day_figures(spark, table)

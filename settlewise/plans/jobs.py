"""Batch jobs: clean a feed (or all four), compute its tables, write a bundle.

Each feed job writes its clean rows first as the stage table ``clean_data``
and computes every other table from that written copy, so the cleaning
(deduplication, per-payment latest date) runs once and later stages start
from a short lineage. Jobs return one row per written table with its row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from settlewise.operators import chain as chain_ops
from settlewise.operators import cases, changes, controls, feeds, mistyped, pairing, presence, reports
from settlewise.sources import bundles
from settlewise.sources.tables import prepare_feed, require_columns

CLEAN_DATA = "clean_data"


def _asc(*cols: str):
    return [F.col(c).asc_nulls_last() for c in cols]


def stage_clean_data(clean: DataFrame, bundle_dir: str, ordered: bool = True) -> DataFrame:
    """Write clean rows as the bundle's stage table and reload them with their types.

    ``ordered`` writes them in file order (by ``row_id``), for tables people
    read; stages only other jobs read skip that sort.
    """
    schema = clean.schema
    bundles.write_table(clean, bundle_dir, CLEAN_DATA, order_by=_asc("row_id") if ordered else None)
    return bundles.read_table(clean.sparkSession, bundle_dir, CLEAN_DATA, schema)


def _written(staged_count: int, rest: DataFrame, spark) -> DataFrame:
    first = spark.createDataFrame([(CLEAN_DATA, staged_count)], bundles.WRITTEN_SCHEMA)
    return rest.unionByName(first)


# ---------------------------------------------------------------- ledger

def run_ledger_job(raw: DataFrame, bundle_dir: str) -> DataFrame:
    """Ledger bundle: ``summary``, ``by_source`` and ``clean_data``."""
    clean = stage_clean_data(feeds.clean_ledger(raw), bundle_dir)
    before = feeds.ledger_without_blank_and_footer_rows(raw)
    tables = {
        "summary": reports.gl_summary(before, clean),
        "by_source": reports.gl_by_source(clean),
    }
    written = bundles.write_bundle(tables, bundle_dir, {"by_source": _asc("source_group")})
    return _written(clean.count(), written, raw.sparkSession)


# ---------------------------------------------------------------- gateway

def run_checkout_job(raw: DataFrame, bundle_dir: str) -> DataFrame:
    """Gateway bundle: summary, payments, both exception lists, three totals, clean rows."""
    require_columns(raw, ("action_date_utc",), "gateway")
    clean = stage_clean_data(feeds.clean_checkout(raw), bundle_dir)
    bundles.write_table(reports.payment_recon(clean), bundle_dir, "payment_recon", _asc("reference", "payment_id"))
    payments = bundles.read_table(raw.sparkSession, bundle_dir, "payment_recon")
    tables = {
        "summary": reports.checkout_summary(clean, payments),
        "unmatched_captures": reports.unmatched_captures(payments),
        "unmatched_refunds": reports.unmatched_refunds(payments),
        "by_action_type": reports.checkout_by_action_type(clean),
        "by_payment_method": reports.checkout_by_payment_method(clean),
        "daily_summary": reports.checkout_daily(clean),
    }
    order = {
        "unmatched_captures": _asc("reference", "payment_id"),
        "unmatched_refunds": _asc("reference", "payment_id"),
        "by_action_type": _asc("action_type", "response_description"),
        "by_payment_method": _asc("payment_method_name"),
        "daily_summary": _asc("action_date"),
    }
    written = bundles.write_bundle(tables, bundle_dir, order)
    spark = raw.sparkSession
    extra = spark.createDataFrame([("payment_recon", payments.count())], bundles.WRITTEN_SCHEMA)
    return _written(clean.count(), written.unionByName(extra), spark)


# ---------------------------------------------------------------- transactions

def run_transaction_job(raw: DataFrame, bundle_dir: str) -> DataFrame:
    """Transaction bundle: summary, three totals, posting split, three duplicate lists, clean rows."""
    clean = stage_clean_data(feeds.clean_transactions(raw), bundle_dir)
    split = reports.posting_split(clean)
    tables = {
        "summary": reports.txn_summary(clean),
        "by_posting_status": reports.txn_by_posting_status(clean),
        "by_payment_type": reports.txn_by_payment_type(clean),
        "daily_summary": reports.txn_daily(clean),
        "posted": split.filter(F.col("posting_status") == reports.POSTED).drop("posting_status"),
        "not_posted": split.filter(F.col("posting_status") == reports.NOT_POSTED).drop("posting_status"),
        "duplicate_rrnauth": reports.duplicate_rrn_auth(clean),
        "duplicate_rrncapt": reports.duplicate_rrn_capt(clean),
        "duplicate_way4ref": reports.duplicate_way4_ref(clean),
    }
    order = {
        "by_posting_status": _asc("is_way4_posted"),
        "by_payment_type": _asc("payment_type"),
        "daily_summary": _asc("transaction_date"),
        "posted": _asc("row_id"),
        "not_posted": _asc("row_id"),
        "duplicate_rrnauth": _asc("row_id"),
        "duplicate_rrncapt": _asc("row_id"),
        "duplicate_way4ref": _asc("row_id"),
    }
    written = bundles.write_bundle(tables, bundle_dir, order)
    return _written(clean.count(), written, raw.sparkSession)


# ---------------------------------------------------------------- CMS

def run_cms_job(raw: DataFrame, bundle_dir: str) -> DataFrame:
    """CMS bundle: summary, type and daily totals, duplicate targets, clean rows."""
    clean = stage_clean_data(feeds.clean_cms(raw), bundle_dir)
    tables = {
        "summary": reports.cms_summary(clean),
        "by_transaction_type": reports.cms_by_transaction_type(clean),
        "daily_summary": reports.cms_daily(clean),
        "duplicate_targets": reports.duplicate_targets(clean),
    }
    order = {
        "by_transaction_type": _asc("trans_type"),
        "daily_summary": _asc("transaction_date"),
        "duplicate_targets": _asc("row_id"),
    }
    written = bundles.write_bundle(tables, bundle_dir, order)
    return _written(clean.count(), written, raw.sparkSession)


# ---------------------------------------------------------------- presence

def grand_total_last(df: DataFrame) -> DataFrame:
    """Per-feed rows by name, then the ``Grand Total`` row."""
    return df.orderBy((F.col("report_name") == "Grand Total").asc(), F.col("report_name").asc_nulls_last())


def presence_tables(union: DataFrame, labelled: DataFrame) -> dict[str, DataFrame]:
    """The nine presence-match tables from stacked clean feeds and their labelled match."""
    buckets = presence.match_buckets(labelled)
    tables = {
        "summary": presence.source_grand_total(union),
        "pairwise_summary": presence.pairwise_match_summary(labelled),
        "match_status_all": labelled,
    }
    for name, _, _ in presence.BUCKETS:
        tables[name.lower()] = buckets.filter(F.col("bucket") == name).drop("bucket")
    tables["all_clean_data"] = union
    tables["match_summary"] = presence.match_summary(labelled)
    tables["source_coverage"] = presence.source_coverage(labelled)
    return tables


# Rows per file of the stacked feeds, and the most files of one feed.
ROWS_PER_FILE = 250_000
MOST_FILES = 1_000


def files_by_feed_and_row(raw_feeds: dict[str, DataFrame]) -> tuple[int, Column] | None:
    """Files for rows in the order of ``report_name`` and ``source_row_id``: how many, and each row's.

    Takes the raw feeds by report name. Only their row ids are read, to cut each feed into files of about equal size.
    None if row ids are no numbers, as in tables landed from export files; an ordinary sort then has to find the limits.
    """
    if not all(isinstance(raw.schema["row_id"].dataType, NumericType) for raw in raw_feeds.values()):
        return None
    shares = [i / MOST_FILES for i in range(1, MOST_FILES)]
    spreads = None
    for name, raw in raw_feeds.items():
        spread = raw.agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows"), F.percentile_approx("row_id", shares).alias("cuts"))
        spreads = spread if spreads is None else spreads.unionByName(spread)
    n, file = 0, F.lit(0)
    for name, rows, cuts in sorted(map(tuple, spreads.collect())):
        wanted = min(-(-rows // ROWS_PER_FILE), MOST_FILES)
        chosen = sorted({cuts[i * MOST_FILES // wanted - 1] for i in range(1, wanted)}) if cuts else []
        file = F.when(F.col("report_name") == name, bundles.place_among(F.col("source_row_id"), chosen, n)).otherwise(file)
        n += len(chosen) + 1
    return n, file


def run_presence_job(ledger_raw, checkout_raw, transactions_raw, cms_raw, bundle_dir: str) -> DataFrame:
    """Clean the four raw feeds, match them and write the nine-table bundle.

    The stacked clean feeds are written first (``all_clean_data``), then the match
    (``match_status_all``) from that copy, and the other tables from these two, so
    the cleaners and the match run once.
    """
    union = presence.union_raw_feeds(ledger_raw, checkout_raw, transactions_raw, cms_raw)
    spark = union.sparkSession
    schema = union.schema
    raw_feeds = {"GL": ledger_raw, "Checkout": checkout_raw, "Transactions": transactions_raw, "CMS": cms_raw}
    files = files_by_feed_and_row({feed.report_name: raw_feeds[feed.group] for feed in presence.FEEDS})
    n_union = bundles.write_table(union, bundle_dir, "all_clean_data", _asc("report_name", "source_row_id"), files=files)
    staged = bundles.read_table(spark, bundle_dir, "all_clean_data", schema)
    n_match = bundles.write_table(presence.reconcile_presence(staged), bundle_dir, "match_status_all", _asc("match_key"))
    tables = presence_tables(staged, bundles.read_table(spark, bundle_dir, "match_status_all"))
    del tables["all_clean_data"], tables["match_status_all"]
    order = {
        "matched_all": _asc("match_key"),
        "partial_matches": _asc("match_key"),
        "completely_not_matched": _asc("match_key"),
    }
    summary = grand_total_last(tables.pop("summary"))
    written = bundles.write_bundle({"summary": summary, **tables}, bundle_dir, order)
    extra = spark.createDataFrame([("all_clean_data", n_union), ("match_status_all", n_match)], bundles.WRITTEN_SCHEMA)
    return written.unionByName(extra)


# ---------------------------------------------------------------- chain

def run_chain_job(ledger_dir: str, transactions_dir: str, cms_dir: str, checkout_dir: str, bundle_dir: str, spark) -> DataFrame:
    """Chain the four feed jobs' ``clean_data`` stage tables; write the chain bundle.

    Writes ``full_left_join`` (all chain rows with every feed column),
    ``fully_matched``, ``partial_not_matched`` and ``summary``. The first three
    are in the order of their row ids and share one sort.
    """
    ledger = bundles.read_table(spark, ledger_dir, CLEAN_DATA)
    transactions = bundles.read_table(spark, transactions_dir, CLEAN_DATA)
    cms = bundles.read_table(spark, cms_dir, CLEAN_DATA)
    checkout = bundles.read_table(spark, checkout_dir, CLEAN_DATA)
    wide = chain_ops.chain_details(ledger, transactions, cms, checkout)
    matched = F.col("overall_status") == chain_ops.FULLY_MATCHED
    details = {"full_left_join": F.lit(True), "fully_matched": matched, "partial_not_matched": ~matched}
    rows = bundles.write_tables_together(wide, bundle_dir, details, _asc(*chain_ops.ROW_IDS))
    full = bundles.read_table(spark, bundle_dir, "full_left_join")
    written = bundles.write_bundle({"summary": chain_ops.chain_summary(ledger, full)}, bundle_dir)
    return written.unionByName(spark.createDataFrame(list(rows.items()), bundles.WRITTEN_SCHEMA))


# ---------------------------------------------------------------- cases

def run_case_job(ledger: DataFrame, checkout: DataFrame, transactions: DataFrame, cms: DataFrame, bundle_dir: str) -> DataFrame:
    """Group the clean feeds' rows into cases; write ``members`` and, from that copy, ``cases``. Returns the cases."""
    spark = ledger.sparkSession
    bundles.write_table(cases.identified_rows(ledger, checkout, transactions, cms), bundle_dir, "identified_rows")
    members = cases.case_members(bundles.read_table(spark, bundle_dir, "identified_rows"))
    bundles.write_table(members, bundle_dir, "members")
    bundles.write_table(cases.summarise_cases(bundles.read_table(spark, bundle_dir, "members")), bundle_dir, "cases")
    return bundles.read_table(spark, bundle_dir, "cases")


# ---------------------------------------------------------------- changes between runs

def run_change_job(before: DataFrame, after: DataFrame, bundle_dir: str) -> DataFrame:
    """Write two labelled matches as ``before`` and ``after`` and return the references that differ.

    Both are written by parts of their keys; only parts whose digests differ are read again.
    """
    spark, columns = after.sparkSession, presence.LABELLED_COLUMNS
    runs = []
    for name, labelled in (("before", before), ("after", after)):
        bundles.write_table(changes.in_parts(labelled, "match_key"), bundle_dir, name, partition_by=(changes.PART,))
        runs.append(bundles.read_table(spark, bundle_dir, name, labelled.withColumn(changes.PART, F.lit(0)).schema))
    parts = changes.differing_parts(*[changes.part_digests(run, columns) for run in runs])
    differing = [run.filter(F.col(changes.PART).isin(parts)) for run in runs]
    return changes.changed_rows(*differing, "match_key", columns[1:], "match_status")


# ---------------------------------------------------------------- exceptions

def run_worklist_job(transactions: DataFrame, cms: DataFrame, checkout: DataFrame, labelled: DataFrame, report_date, bundle_dir: str) -> DataFrame:
    """Write the rows that exact pairing leaves over and return them with their age and likely explanation."""
    spark = cms.sparkSession
    alone = pairing.pair_postings(transactions, cms).filter(F.col("status") != "Paired")
    bundles.write_table(alone, bundle_dir, "left_over")
    left_over = bundles.read_table(spark, bundle_dir, "left_over")
    # Both sides of the worklist look these pairs up, so they are written and found once.
    bundles.write_table(pairing.pair_near_amounts(left_over).select("txn_row_id", "cms_row_id"), bundle_dir, "near_amounts")
    near = bundles.read_table(spark, bundle_dir, "near_amounts")
    combined = pairing.combined_postings(checkout, cms)
    return pairing.worklist(left_over, transactions, cms, near, combined, mistyped.mistyped_references(labelled), report_date)


# ---------------------------------------------------------------- unusual captures

def run_capture_limits(checkout: DataFrame, bundle_dir: str) -> DataFrame:
    """Write each day's ``limits`` and the ``unusual_captures`` above them; returns the limits with the number of these.

    Quantile sketches keep a random choice of values, so limits are written once and read from then on.
    """
    spark = checkout.sparkSession
    captured = controls.captures(checkout)
    bundles.write_table(controls.capture_limits(captured), bundle_dir, "limits")
    limits = bundles.read_table(spark, bundle_dir, "limits")
    bundles.write_table(controls.above_limit(captured, limits), bundle_dir, "unusual_captures")
    return controls.count_above_limit(limits, bundles.read_table(spark, bundle_dir, "unusual_captures"))


# ---------------------------------------------------------------- landing export files

def land_workbooks(export_files: DataFrame, landing_dir: str, feeds_to_land) -> DataFrame:
    """Parse the workbooks of ``feeds_to_land`` and write one landed table per feed.

    Stops before any work if a file lacks a required column. Each workbook is
    parsed once, into a table that the sorted ones are written from. Returns the
    landed rows, reloaded from what was written.
    """
    from settlewise.sources import exports, workbooks

    spark = export_files.sparkSession
    files = export_files.filter(F.col("feed").isin(*feeds_to_land))
    exports.check_required_columns(exports.require_columns(files))
    bundles.write_table(workbooks.workbook_rows(files, tuple(feeds_to_land)), landing_dir, "parsed")
    rows = bundles.read_table(spark, landing_dir, "parsed")
    out = None
    for feed in feeds_to_land:
        bundles.write_table(rows.filter(F.col("feed") == feed), landing_dir, feed, _asc("file_name", "sheet_row"))
        landed = bundles.read_table(spark, landing_dir, feed)
        out = landed if out is None else out.unionByName(landed)
    return out


def land_delimited(export_files: DataFrame, landing_dir: str, feed: str = "cms") -> DataFrame:
    """Parse the tab-separated files of ``feed`` and write them as a landed table.

    Stops before any work if a file lacks a required column.
    """
    from settlewise.sources import delimited, exports

    exports.check_required_columns(exports.require_columns(export_files.filter(F.col("feed") == feed)))
    bundles.write_table(delimited.scan_delimited(export_files, feed), landing_dir, feed, _asc("file_name", "data_row"))
    return bundles.read_table(export_files.sparkSession, landing_dir, feed)


def land_feed_tables(export_files: DataFrame, landing_dir: str) -> dict[str, DataFrame]:
    """Land all export files and write the four raw feed tables from them, by table name.

    Stops before any work if a file lacks a required column.
    """
    from settlewise.sources import exports, workbooks

    spark = export_files.sparkSession
    books = tuple(workbooks.WORKBOOK_LAYOUTS)
    land_workbooks(export_files, landing_dir, books)
    land_delimited(export_files, landing_dir)
    first_days = workbooks.date_systems(export_files, books)
    tables = {}
    for feed, table in exports.TABLE_OF_FEED.items():
        landed = bundles.read_table(spark, landing_dir, feed)
        bundles.write_table(exports.feed_table(landed, feed, first_days if feed in books else None), landing_dir, table)
        tables[table] = prepare_feed(bundles.read_table(spark, landing_dir, table), table)
    return tables


def import_folder(spark: SparkSession, folder: str, bundle_dir: str) -> DataFrame:
    """Land and match every export file found in ``folder``, whatever its name or place.

    Writes ``told_files`` (each file's feed, told from its content), ``set_aside`` (files
    that fit no feed, with the reason), the four raw feed tables and the presence
    bundle of the landed rows. Returns one row per file with the rows landed from it.
    """
    from settlewise.sources import folders

    files = folders.read_folder(spark, folder)
    bundles.write_table(folders.tell_feeds(files), bundle_dir, "told_files")
    told = bundles.read_table(spark, bundle_dir, "told_files")
    bundles.write_table(told.filter(F.col("feed").isNull()).drop("feed"), bundle_dir, "set_aside")
    fitting = files.join(told.filter(F.col("feed").isNotNull()).select("file_name", "feed"), "file_name")
    tables = land_feed_tables(fitting, bundle_dir)
    run_presence_job(*[tables[name] for name in ("gl_lines", "gateway_actions", "txn_log", "cms_postings")], bundle_dir)
    landed = None
    for table in tables.values():
        rows = table.groupBy(F.col("export_file").alias("file_name")).agg(F.count(F.lit(1)).alias("data_rows"))
        landed = rows if landed is None else landed.unionByName(rows)
    return told.join(landed, "file_name", "left").select(
        "file_name", "feed", "length", F.coalesce("data_rows", F.lit(0).cast("bigint")).alias("data_rows")
    )

"""Reference SQL for the queries, in DuckDB's dialect, as an independent statement of their results.

Each constant computes one query's rows from the raw feed tables, registered
as views under their table names (``gl_lines``, ``gateway_actions``,
``txn_log``, ``cms_postings``). The SQL restates the cleaning rules directly
(missing tokens, Unicode stripping, exact numbers, ISO and day-first times)
rather than reusing the Spark code, so comparing the two checks both.
"""

from __future__ import annotations

from settlewise.functions.text import MISSING_TOKENS, WHITESPACE

# -------------------------------------------------------------- snippet helpers

_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUMBER_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_ISO_RE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?'"
_DAYFIRST_RE = r"'([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\s+([0-9]{1,2}):([0-9]{1,2})'"


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _strip(x: str) -> str:
    return f"trim(coalesce({x}, ''), {_WS})"


def _num(x: str) -> str:
    s = _strip(x)
    return f"coalesce(CASE WHEN regexp_full_match({s}, {_NUMBER_RE}) THEN try_cast({s} AS DECIMAL(20,4)) END, 0::DECIMAL(20,4))"


def _ts(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, {_ISO_RE}) THEN try_cast({s} AS TIMESTAMP) END)"


def _dayfirst(x: str) -> str:
    s = _strip(x)

    def g(i):
        return f"CAST(regexp_extract({s}, {_DAYFIRST_RE}, {i}) AS INTEGER)"

    year = f"(CASE WHEN {g(3)} >= 69 THEN 1900 + {g(3)} ELSE 2000 + {g(3)} END)"
    text = (
        f"printf('%04d-%02d-%02d %02d:%02d:00', {year}, {g(2)}, {g(1)}, {g(4)}, {g(5)})"
    )
    return f"(CASE WHEN regexp_full_match({s}, {_DAYFIRST_RE}) THEN try_cast({text} AS TIMESTAMP) END)"


def _date_text(x: str) -> str:
    return f"coalesce(strftime({x}, '%Y-%m-%d'), '')"


# -------------------------------------------------------------- shared CTEs

RAW_FEEDS_SQL = f"""
gl_raw AS (
  SELECT row_id, export_file, {_nt('account')}, {_nt('description')}, {_nt('invoice_description')},
         {_nt('debit')}, {_nt('credit')}, {_nt('gl_date')}, {_nt('source')}
  FROM gl_lines),
gw_raw AS (
  SELECT row_id, export_file, {_nt('reference')}, {_nt('payment_id')}, {_nt('action_id')}, {_nt('action_type')},
         {_nt('response_description')}, {_nt('response_code')}, {_nt('payment_method_name')},
         {_nt('currency_symbol')}, {_nt('amount')}, {_nt('action_date_utc')}, received_at
  FROM gateway_actions),
tx_raw AS (
  SELECT row_id, export_file, {_nt('contract_number')}, {_nt('rrn_auth')}, {_nt('rrn_capt')}, {_nt('way4_ref')},
         {_nt('is_way4_posted')}, {_nt('payment_type')}, {_nt('amount')}, {_nt('created')}
  FROM txn_log),
cms_raw AS (
  SELECT row_id, export_file, {_nt('target_number')}, {_nt('settl_amount')}, {_nt('trans_date')}, {_nt('trans_type')}
  FROM cms_postings)"""

_DESC = f"{_strip('replace(description, chr(160), chr(32))')}"

CLEAN_FEEDS_SQL = RAW_FEEDS_SQL + f""",
gl_kept AS (
  SELECT * FROM gl_raw
  WHERE NOT (account IS NULL AND description IS NULL AND invoice_description IS NULL AND debit IS NULL
             AND credit IS NULL AND gl_date IS NULL AND source IS NULL)
    AND invoice_description IS DISTINCT FROM 'Total'),
gl_typed AS (
  SELECT row_id, export_file, account, {_DESC} AS description, invoice_description,
         {_num('debit')} AS debit, {_num('credit')} AS credit, {_ts('gl_date')} AS gl_date, source,
         {_strip('source')} AS src
  FROM gl_kept),
gl_derived AS (
  SELECT *, substring(description, 1, 14) AS prefix,
         trim(split_part(description, '::', 1), {_WS}) AS head
  FROM gl_typed),
gl_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account, prefix, credit, gl_date ORDER BY row_id) AS rn
  FROM gl_derived),
clean_gl AS (
  SELECT row_id, export_file, account, description, invoice_description, debit, credit, gl_date, source,
         CASE WHEN src IN ('TASHEEL', 'TAQSEET2', 'AutoCopy') THEN 'Auto'
              WHEN src IN ('Manual', 'Spreadsheet') THEN 'Manual' ELSE src END AS source_group,
         prefix,
         upper(CASE WHEN regexp_matches(head, '\\p{{Nd}}{{3}}-[A-Za-z]-\\p{{Nd}}+')
                    THEN regexp_extract(head, '\\p{{Nd}}{{3}}-[A-Za-z]-\\p{{Nd}}+') ELSE head END) AS reference,
         CAST(debit - credit AS DECIMAL(20,4)) AS amount,
         CAST(gl_date AS DATE) AS transaction_date,
         coalesce(account, '') || '|' || prefix || '|' || CAST(credit AS VARCHAR) || '|'
           || {_date_text('CAST(gl_date AS DATE)')} AS recon_key
  FROM gl_ranked WHERE rn = 1),
gw_typed AS (
  SELECT row_id, export_file, {_strip('reference')} AS reference, {_strip('payment_id')} AS payment_id, action_id,
         {_strip('action_type')} AS action_type, {_strip('response_description')} AS response_description,
         response_code, {_strip('payment_method_name')} AS payment_method_name,
         {_strip('currency_symbol')} AS currency_symbol, {_num('amount')} AS amount,
         {_ts('action_date_utc')} AS action_date_utc, received_at
  FROM gw_raw),
gw_flags AS (
  SELECT *, CAST(action_date_utc AS DATE) AS action_date, response_description = 'Approved' AS is_approved,
         CAST(CASE WHEN response_description = 'Approved' AND action_type = 'Capture' THEN amount
                   WHEN response_description = 'Approved' AND action_type = 'Refund' THEN -amount
                   ELSE 0 END AS DECIMAL(20,4)) AS settlement_amount
  FROM gw_typed),
clean_gw AS (
  SELECT row_id, export_file, reference, payment_id, action_id, action_type, response_description, response_code,
         payment_method_name, currency_symbol, amount, action_date_utc, action_date, received_at, is_approved,
         settlement_amount,
         CAST(max(action_date_utc) OVER (PARTITION BY reference, payment_id) AS DATE) AS latest_action_date,
         reference || '|' || payment_id || '|'
           || {_date_text('CAST(max(action_date_utc) OVER (PARTITION BY reference, payment_id) AS DATE)')} AS recon_key
  FROM gw_flags),
clean_tx AS (
  SELECT row_id, export_file, {_strip('contract_number')} AS contract_number, {_strip('rrn_auth')} AS rrn_auth,
         {_strip('rrn_capt')} AS rrn_capt, {_strip('way4_ref')} AS way4_ref,
         CAST({_num('is_way4_posted')} AS DOUBLE) AS is_way4_posted, {_strip('payment_type')} AS payment_type,
         {_num('amount')} AS amount, {_ts('created')} AS created, CAST({_ts('created')} AS DATE) AS transaction_date,
         {_strip('contract_number')} || '|' || {_strip('rrn_capt')} || '|' || {_strip('way4_ref')} AS recon_key
  FROM tx_raw),
clean_cms AS (
  SELECT row_id, export_file, {_strip('target_number')} AS target_number,
         {_num("replace(replace(" + _strip('settl_amount') + ", ',', ''), '\"', '')")} AS settl_amount,
         {_dayfirst('trans_date')} AS trans_date, {_strip('trans_type')} AS trans_type,
         CAST({_dayfirst('trans_date')} AS DATE) AS transaction_date, {_strip('target_number')} AS recon_key
  FROM cms_raw),
union_feeds AS (
  SELECT 'GL / Account' AS report_name, 'GL' AS report_group, row_id AS source_row_id, recon_key, reference,
         transaction_date, amount, {_strip('reference')} AS match_key FROM clean_gl
  UNION ALL
  SELECT 'Checkout', 'Checkout', row_id, recon_key, reference, action_date, settlement_amount,
         {_strip('reference')} FROM clean_gw
  UNION ALL
  SELECT 'CKO Transaction', 'Transactions', row_id, recon_key, contract_number, transaction_date, amount,
         {_strip('contract_number')} FROM clean_tx
  UNION ALL
  SELECT 'CMS Posted', 'CMS', row_id, recon_key, target_number, transaction_date, settl_amount,
         {_strip('target_number')} FROM clean_cms),
matrix AS (
  SELECT match_key,
         CAST(max(CASE WHEN report_group = 'GL' THEN 1 ELSE 0 END) AS INTEGER) AS gl,
         CAST(max(CASE WHEN report_group = 'Checkout' THEN 1 ELSE 0 END) AS INTEGER) AS checkout,
         CAST(max(CASE WHEN report_group = 'Transactions' THEN 1 ELSE 0 END) AS INTEGER) AS transactions,
         CAST(max(CASE WHEN report_group = 'CMS' THEN 1 ELSE 0 END) AS INTEGER) AS cms,
         CAST(coalesce(sum(CASE WHEN report_group = 'GL' THEN amount END), 0) AS DECIMAL(20,4)) AS gl_amount,
         CAST(coalesce(sum(CASE WHEN report_group = 'Checkout' THEN amount END), 0) AS DECIMAL(20,4)) AS checkout_amount,
         CAST(coalesce(sum(CASE WHEN report_group = 'Transactions' THEN amount END), 0) AS DECIMAL(20,4)) AS transactions_amount,
         CAST(coalesce(sum(CASE WHEN report_group = 'CMS' THEN amount END), 0) AS DECIMAL(20,4)) AS cms_amount
  FROM union_feeds GROUP BY match_key),
labelled AS (
  SELECT *, CAST(gl + checkout + transactions + cms AS INTEGER) AS available_count,
         CASE WHEN gl + checkout + transactions + cms = 4 THEN 'Matched in All Reports'
              WHEN gl + checkout + transactions + cms = 1 THEN 'Completely Not Matched - Available only in '
                   || concat_ws(' and ', CASE WHEN gl = 1 THEN 'GL' END, CASE WHEN checkout = 1 THEN 'Checkout' END,
                                CASE WHEN transactions = 1 THEN 'Transactions' END, CASE WHEN cms = 1 THEN 'CMS' END)
              ELSE 'Partial Match - Available in '
                   || concat_ws(' and ', CASE WHEN gl = 1 THEN 'GL' END, CASE WHEN checkout = 1 THEN 'Checkout' END,
                                CASE WHEN transactions = 1 THEN 'Transactions' END, CASE WHEN cms = 1 THEN 'CMS' END)
                   || ' but Not Available in '
                   || concat_ws(' and ', CASE WHEN gl = 0 THEN 'GL' END, CASE WHEN checkout = 0 THEN 'Checkout' END,
                                CASE WHEN transactions = 0 THEN 'Transactions' END, CASE WHEN cms = 0 THEN 'CMS' END)
         END AS match_status
  FROM matrix),
payments AS (
  SELECT reference, payment_id, CAST(max(action_date_utc) AS DATE) AS latest_action_date,
         arg_min(currency_symbol, row_id) AS currency_symbol,
         CAST(coalesce(sum(CASE WHEN settlement_amount > 0 THEN settlement_amount END), 0) AS DECIMAL(20,4)) AS capture_amount,
         CAST(-coalesce(sum(CASE WHEN settlement_amount < 0 THEN settlement_amount END), 0) AS DECIMAL(20,4)) AS refund_amount,
         CAST(coalesce(sum(settlement_amount), 0) AS DECIMAL(20,4)) AS net_amount,
         count(action_id) AS action_count, min(action_date_utc) AS first_action_utc,
         max(action_date_utc) AS last_action_utc
  FROM gw_flags GROUP BY reference, payment_id),
chain AS (
  SELECT g.row_id AS gl_row_id, t.row_id AS txn_row_id, c.row_id AS cms_row_id, k.row_id AS checkout_row_id,
         g.prefix, t.contract_number, c.target_number
  FROM clean_gl g
  LEFT JOIN clean_tx t ON t.contract_number = trim(g.prefix, {_WS}) AND t.contract_number <> ''
  LEFT JOIN clean_cms c ON c.target_number = t.contract_number AND c.target_number <> ''
  LEFT JOIN clean_gw k ON k.reference = t.way4_ref AND k.reference <> ''),
chain_flags AS (
  SELECT gl_row_id, txn_row_id, cms_row_id, checkout_row_id,
         CASE WHEN txn_row_id IS NULL THEN 'Not Matched' ELSE 'Matched' END AS transaction_match,
         CASE WHEN cms_row_id IS NULL THEN 'Not Matched' ELSE 'Matched' END AS cms_match,
         CASE WHEN checkout_row_id IS NULL THEN 'Not Matched' ELSE 'Matched' END AS checkout_match,
         CASE WHEN txn_row_id IS NOT NULL AND cms_row_id IS NOT NULL AND checkout_row_id IS NOT NULL
              THEN 'Fully Matched' ELSE 'Partially/Not Matched' END AS overall_status
  FROM chain)"""


def _with(body: str) -> str:
    return f"WITH {CLEAN_FEEDS_SQL}\n{body}"


def _money_sum(x: str) -> str:
    return f"CAST(coalesce(sum({x}), 0) AS DECIMAL(20,4))"


# -------------------------------------------------------------- per-query SQL

STRIP_TEXT_SQL = _with("SELECT row_id, reference, payment_id FROM gw_typed")
CLEAN_TEXT_SQL = _with(f"SELECT row_id, {_DESC} AS description FROM gl_raw")
DESCRIPTION_PREFIX_SQL = _with(f"SELECT row_id, substring({_DESC}, 1, 14) AS prefix FROM gl_raw")
SOURCE_GROUP_SQL = _with(
    f"""SELECT row_id, {_strip('source')} AS source,
       CASE WHEN {_strip('source')} IN ('TASHEEL', 'TAQSEET2', 'AutoCopy') THEN 'Auto'
            WHEN {_strip('source')} IN ('Manual', 'Spreadsheet') THEN 'Manual' ELSE {_strip('source')} END AS source_group
FROM gl_raw"""
)
COERCE_NUMBER_SQL = _with(f"SELECT row_id, {_num('amount')} AS amount FROM tx_raw")
PARSE_AMOUNT_SQL = _with("SELECT row_id, settl_amount FROM clean_cms")
COERCE_TIMESTAMP_SQL = _with("SELECT row_id, created FROM clean_tx")
PARSE_DAYFIRST_TIMESTAMP_SQL = _with("SELECT row_id, trans_date FROM clean_cms")
FORMAT_DATES_SQL = _with(
    "SELECT row_id, CAST(created AS DATE) AS created_date, strftime(created, '%Y-%m-%d %H:%M:%S') AS created_text FROM clean_tx"
)
RECON_KEY_SQL = _with("SELECT row_id, recon_key FROM clean_tx")
APPROVAL_FLAG_SQL = _with("SELECT row_id, response_description, is_approved FROM gw_flags")
SETTLEMENT_AMOUNT_SQL = _with("SELECT row_id, action_type, is_approved, amount, settlement_amount FROM gw_flags")
LEDGER_NET_AMOUNT_SQL = _with(
    f"SELECT row_id, {_num('debit')} AS debit, {_num('credit')} AS credit, "
    f"CAST({_num('debit')} - {_num('credit')} AS DECIMAL(20,4)) AS amount FROM gl_raw"
)
DROP_BLANK_ROWS_SQL = _with(
    """SELECT row_id, account, description, invoice_description, debit, credit, gl_date, source FROM gl_raw
WHERE NOT (account IS NULL AND description IS NULL AND invoice_description IS NULL AND debit IS NULL
           AND credit IS NULL AND gl_date IS NULL AND source IS NULL)"""
)
DROP_TOTAL_ROWS_SQL = _with(
    "SELECT row_id, invoice_description FROM gl_raw WHERE invoice_description IS DISTINCT FROM 'Total'"
)
DEDUP_KEEP_FIRST_SQL = _with("SELECT row_id, account, prefix, credit, gl_date FROM clean_gl")
LATEST_ACTION_DATE_SQL = _with(
    """SELECT row_id, reference, payment_id,
       max(action_date_utc) OVER (PARTITION BY reference, payment_id) AS latest_action_utc,
       CAST(max(action_date_utc) OVER (PARTITION BY reference, payment_id) AS DATE) AS latest_action_date
FROM gw_flags"""
)
POSTING_SPLIT_SQL = _with(
    """SELECT row_id, is_way4_posted, CASE WHEN is_way4_posted = 1 THEN 'Posted' ELSE 'Not Posted' END AS posting_status
FROM clean_tx WHERE is_way4_posted IN (0, 1)"""
)

CLEAN_LEDGER_SQL = _with("SELECT * FROM clean_gl")
CLEAN_CHECKOUT_SQL = _with("SELECT * FROM clean_gw")
CLEAN_TRANSACTIONS_SQL = _with("SELECT * FROM clean_tx")
CLEAN_CMS_SQL = _with("SELECT * FROM clean_cms")

GL_BY_SOURCE_SQL = _with(
    f"""SELECT source_group, count(*) AS rows, {_money_sum('debit')} AS debit, {_money_sum('credit')} AS credit,
       CAST({_money_sum('debit')} - {_money_sum('credit')} AS DECIMAL(20,4)) AS net_amount
FROM clean_gl GROUP BY source_group"""
)
GL_SUMMARY_SQL = _with(
    f"""SELECT (SELECT count(*) FROM gl_kept) AS rows_before_dedup, count(*) AS rows_after_dedup,
       (SELECT count(*) FROM gl_kept) - count(*) AS duplicates_removed,
       {_money_sum('debit')} AS total_debit, {_money_sum('credit')} AS total_credit,
       CAST({_money_sum('debit')} - {_money_sum('credit')} AS DECIMAL(20,4)) AS net_amount
FROM clean_gl"""
)

PAYMENT_RECON_SQL = _with("SELECT * FROM payments")
UNMATCHED_CAPTURES_SQL = _with("SELECT * FROM payments WHERE capture_amount > 0 AND refund_amount = 0")
UNMATCHED_REFUNDS_SQL = _with("SELECT * FROM payments WHERE refund_amount > 0 AND capture_amount = 0")
CHECKOUT_BY_ACTION_TYPE_SQL = _with(
    f"""SELECT action_type, response_description, count(action_id) AS action_count, {_money_sum('amount')} AS amount,
       {_money_sum('settlement_amount')} AS settlement_amount
FROM gw_flags GROUP BY action_type, response_description"""
)
CHECKOUT_BY_PAYMENT_METHOD_SQL = _with(
    f"""SELECT payment_method_name, count(action_id) AS action_count, {_money_sum('amount')} AS amount,
       {_money_sum('settlement_amount')} AS settlement_amount
FROM gw_flags GROUP BY payment_method_name"""
)
CHECKOUT_DAILY_SQL = _with(
    f"""SELECT action_date, count(action_id) AS action_count,
       {_money_sum('CASE WHEN settlement_amount > 0 THEN settlement_amount END')} AS capture_amount,
       CAST(-{_money_sum('CASE WHEN settlement_amount < 0 THEN settlement_amount END')} AS DECIMAL(20,4)) AS refund_amount,
       {_money_sum('settlement_amount')} AS net_amount
FROM gw_flags GROUP BY action_date"""
)
CHECKOUT_SUMMARY_SQL = _with(
    f"""SELECT count(*) AS total_rows,
       {_money_sum("CASE WHEN is_approved AND action_type = 'Capture' THEN amount END")} AS approved_capture_amount,
       {_money_sum("CASE WHEN is_approved AND action_type = 'Refund' THEN amount END")} AS approved_refund_amount,
       CAST({_money_sum("CASE WHEN is_approved AND action_type = 'Capture' THEN amount END")}
            - {_money_sum("CASE WHEN is_approved AND action_type = 'Refund' THEN amount END")} AS DECIMAL(20,4))
         AS net_settlement_amount,
       (SELECT count(*) FROM payments WHERE capture_amount > 0 AND refund_amount = 0) AS unmatched_capture_payments,
       (SELECT count(*) FROM payments WHERE refund_amount > 0 AND capture_amount = 0) AS unmatched_refund_payments
FROM gw_flags"""
)

TXN_BY_POSTING_STATUS_SQL = _with(
    f"SELECT is_way4_posted, count(*) AS rows, {_money_sum('amount')} AS total_amount FROM clean_tx GROUP BY is_way4_posted"
)
TXN_BY_PAYMENT_TYPE_SQL = _with(
    f"SELECT payment_type, count(*) AS rows, {_money_sum('amount')} AS total_amount FROM clean_tx GROUP BY payment_type"
)
TXN_DAILY_SQL = _with(
    f"""SELECT transaction_date, count(*) AS rows, {_money_sum('amount')} AS total_amount
FROM clean_tx WHERE transaction_date IS NOT NULL GROUP BY transaction_date"""
)


def _duplicates(key: str, source: str = "clean_tx") -> str:
    return f"""SELECT row_id, {key}, copies FROM (
  SELECT row_id, {key}, count(*) OVER (PARTITION BY {key}) AS copies FROM {source}) WHERE copies > 1"""


DUPLICATE_RRN_AUTH_SQL = _with(_duplicates("rrn_auth"))
DUPLICATE_RRN_CAPT_SQL = _with(_duplicates("rrn_capt"))
DUPLICATE_WAY4_REF_SQL = _with(
    _duplicates("way4_ref", "(SELECT * FROM clean_tx WHERE is_way4_posted = 1)")
)
TXN_SUMMARY_SQL = _with(
    f"""SELECT count(*) AS total_rows, {_money_sum('amount')} AS total_amount,
       count(*) FILTER (WHERE is_way4_posted = 1) AS posted_rows,
       {_money_sum('CASE WHEN is_way4_posted = 1 THEN amount END')} AS posted_amount,
       count(*) FILTER (WHERE is_way4_posted = 0) AS not_posted_rows,
       {_money_sum('CASE WHEN is_way4_posted = 0 THEN amount END')} AS not_posted_amount,
       (SELECT count(*) FROM ({_duplicates('rrn_auth')})) AS duplicate_rrn_auth_rows,
       (SELECT count(*) FROM ({_duplicates('rrn_capt')})) AS duplicate_rrn_capt_rows,
       (SELECT count(*) FROM ({_duplicates('way4_ref', '(SELECT * FROM clean_tx WHERE is_way4_posted = 1)')}))
         AS duplicate_way4_ref_rows
FROM clean_tx"""
)

CMS_BY_TRANSACTION_TYPE_SQL = _with(
    f"SELECT trans_type, count(*) AS rows, {_money_sum('settl_amount')} AS total_amount FROM clean_cms GROUP BY trans_type"
)
CMS_DAILY_SQL = _with(
    f"""SELECT transaction_date, count(*) AS rows, {_money_sum('settl_amount')} AS total_amount
FROM clean_cms WHERE transaction_date IS NOT NULL GROUP BY transaction_date"""
)
DUPLICATE_TARGETS_SQL = _with(_duplicates("target_number", "clean_cms"))
CMS_SUMMARY_SQL = _with(
    f"""SELECT count(*) AS total_rows, {_money_sum('settl_amount')} AS total_amount,
       count(DISTINCT target_number) AS unique_targets,
       (SELECT count(*) FROM ({_duplicates('target_number', 'clean_cms')})) AS duplicate_target_rows,
       min(trans_date) AS earliest_trans_date, max(trans_date) AS latest_trans_date
FROM clean_cms"""
)

UNION_FEEDS_SQL = _with("SELECT * FROM union_feeds")
RECONCILE_PRESENCE_SQL = _with("SELECT * FROM labelled")
RECONCILE_PRESENCE_NONBLANK_SQL = _with("SELECT * FROM labelled WHERE match_key <> ''")
MATCH_MATRIX_SQL = _with("SELECT * FROM matrix")
PRESENCE_MATRIX_SQL = _with("SELECT match_key, gl, checkout, transactions, cms FROM matrix")
AMOUNT_MATRIX_SQL = _with("SELECT match_key, gl_amount, checkout_amount, transactions_amount, cms_amount FROM matrix")
MATCH_BUCKETS_SQL = _with(
    """SELECT match_key, available_count, match_status,
       CASE WHEN available_count = 4 THEN 'Matched_All' WHEN available_count = 1 THEN 'Completely_Not_Matched'
            ELSE 'Partial_Matches' END AS bucket
FROM labelled"""
)
MATCH_SUMMARY_SQL = _with(
    """SELECT count(*) FILTER (WHERE available_count = 4) AS matched_all,
       count(*) FILTER (WHERE available_count IN (2, 3)) AS partial_matches,
       count(*) FILTER (WHERE available_count = 1) AS completely_not_matched,
       count(*) AS total_keys
FROM labelled"""
)
PAIRWISE_MATCH_SUMMARY_SQL = _with(
    "\nUNION ALL\n".join(
        f"""SELECT '{lname}' AS left_feed, '{rname}' AS right_feed,
       count(*) FILTER (WHERE {l} = 1 AND {r} = 1) AS in_both,
       count(*) FILTER (WHERE {l} = 1 AND {r} = 0) AS only_left,
       count(*) FILTER (WHERE {l} = 0 AND {r} = 1) AS only_right FROM matrix"""
        for lname, l, rname, r in (
            ("GL", "gl", "CMS", "cms"), ("GL", "gl", "Transactions", "transactions"),
            ("GL", "gl", "Checkout", "checkout"), ("CMS", "cms", "Transactions", "transactions"),
            ("CMS", "cms", "Checkout", "checkout"), ("Transactions", "transactions", "Checkout", "checkout"),
        )
    )
)
SOURCE_COVERAGE_SQL = _with(
    "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS report_name, count(*) FILTER (WHERE {c} = 1) AS available_count,
       count(*) FILTER (WHERE {c} = 0) AS not_available_count FROM matrix"""
        for name, c in (("GL", "gl"), ("Checkout", "checkout"), ("Transactions", "transactions"), ("CMS", "cms"))
    )
)
SOURCE_TOTALS_SQL = _with(
    f"""SELECT report_name, count(*) AS rows, {_money_sum('amount')} AS total_amount,
       count(DISTINCT recon_key) AS unique_recon_keys
FROM union_feeds GROUP BY report_name"""
)
SOURCE_GRAND_TOTAL_SQL = _with(
    f"""SELECT report_name, count(*) AS rows, {_money_sum('amount')} AS total_amount,
       count(DISTINCT recon_key) AS unique_recon_keys
FROM union_feeds GROUP BY report_name
UNION ALL
SELECT 'Grand Total', count(*), {_money_sum('amount')}, count(DISTINCT recon_key) FROM union_feeds"""
)
DAILY_CONTROL_TOTALS_SQL = _with(
    f"""SELECT report_group, transaction_date, count(*) AS rows, {_money_sum('amount')} AS total_amount
FROM union_feeds GROUP BY report_group, transaction_date"""
)

CHAIN_GL_TRANSACTIONS_SQL = _with(
    f"""SELECT g.row_id AS gl_row_id, g.prefix, t.row_id AS txn_row_id, t.contract_number
FROM clean_gl g LEFT JOIN clean_tx t ON t.contract_number = trim(g.prefix, {_WS}) AND t.contract_number <> ''"""
)
CHAIN_CMS_SQL = _with(
    f"""SELECT g.row_id AS gl_row_id, t.row_id AS txn_row_id, c.row_id AS cms_row_id, c.target_number
FROM clean_gl g
LEFT JOIN clean_tx t ON t.contract_number = trim(g.prefix, {_WS}) AND t.contract_number <> ''
LEFT JOIN clean_cms c ON c.target_number = t.contract_number AND c.target_number <> ''"""
)
CHAIN_BUCKETS_SQL = _with(
    """SELECT gl_row_id, txn_row_id, cms_row_id, checkout_row_id, overall_status,
       CASE WHEN overall_status = 'Fully Matched' THEN 'Fully_Matched' ELSE 'Partial_Not_Matched' END AS bucket
FROM chain_flags"""
)
CHAIN_SUMMARY_SQL = _with(
    """SELECT (SELECT count(*) FROM clean_gl) AS total_gl_rows,
       count(*) FILTER (WHERE transaction_match = 'Matched') AS transaction_matched,
       count(*) FILTER (WHERE cms_match = 'Matched') AS cms_matched,
       count(*) FILTER (WHERE checkout_match = 'Matched') AS checkout_matched,
       count(*) FILTER (WHERE overall_status = 'Fully Matched') AS fully_matched_rows,
       count(*) FILTER (WHERE overall_status <> 'Fully Matched') AS partial_not_matched_rows
FROM chain_flags"""
)
CHAIN_LEDGER_COVERAGE_SQL = _with(
    """SELECT gl_row_id, count(*) AS joined_rows,
       bool_or(transaction_match = 'Matched') AS transaction_matched,
       bool_or(cms_match = 'Matched') AS cms_matched,
       bool_or(checkout_match = 'Matched') AS checkout_matched,
       bool_or(overall_status = 'Fully Matched') AS fully_matched
FROM chain_flags GROUP BY gl_row_id"""
)
EXTRACT_REFERENCE_SQL = _with(
    f"""SELECT row_id, upper(CASE WHEN regexp_matches(head, '\\p{{Nd}}{{3}}-[A-Za-z]-\\p{{Nd}}+')
       THEN regexp_extract(head, '\\p{{Nd}}{{3}}-[A-Za-z]-\\p{{Nd}}+') ELSE head END) AS reference
FROM (SELECT row_id, trim(split_part({_DESC}, '::', 1), {_WS}) AS head FROM gl_raw)"""
)

# The streams end with exactly the batch reports' rows.
STREAM_CHECKOUT_DAILY_SQL = CHECKOUT_DAILY_SQL
STREAM_PAYMENT_RECON_SQL = PAYMENT_RECON_SQL
# A day closes at the end of the day after it.
_ON_TIME = "coalesce(epoch_us(received_at) <= epoch_us(CAST(action_date + 2 AS TIMESTAMP)), false)"
STREAM_CLOSE_DAYS_SQL = _with(
    f"""SELECT action_date, count(*) FILTER (WHERE {_ON_TIME}) AS closed_rows,
       {_money_sum(f'CASE WHEN {_ON_TIME} THEN settlement_amount END')} AS closed_amount,
       count(*) FILTER (WHERE NOT {_ON_TIME}) AS adjustment_rows,
       {_money_sum(f'CASE WHEN NOT {_ON_TIME} THEN settlement_amount END')} AS adjustment_amount
FROM gw_flags GROUP BY action_date"""
)
STREAM_PRESENCE_MATRIX_SQL = RECONCILE_PRESENCE_SQL

# Rows the chain job writes, by their identifying columns; the written table
# carries further feed columns after these.
RECONCILE_CHAIN_SQL = _with("SELECT * FROM chain_flags")

PAIR_POSTINGS_SQL = _with("""
  SELECT txn_row_id, cms_row_id, coalesce(t.reference, c.reference) AS reference, coalesce(t.amount, c.amount) AS amount,
         CASE WHEN cms_row_id IS NULL THEN 'Missing in CMS' WHEN txn_row_id IS NULL THEN 'Missing in Transactions'
              ELSE 'Paired' END AS status
  FROM (SELECT row_id AS txn_row_id, contract_number AS reference, amount,
               row_number() OVER (PARTITION BY contract_number, amount ORDER BY row_id) AS nth
        FROM clean_tx WHERE is_way4_posted = 1) t
  FULL JOIN (SELECT row_id AS cms_row_id, target_number AS reference, settl_amount AS amount,
                    row_number() OVER (PARTITION BY target_number, settl_amount ORDER BY row_id) AS nth
             FROM clean_cms) c
  ON t.reference = c.reference AND t.amount = c.amount AND t.nth = c.nth AND t.reference <> ''""")

MATCH_ROLLFORWARD_SQL = _with("""
  SELECT match_key, available_before, available_after, match_status,
         CASE WHEN available_before = 4 THEN 'Matched'
              WHEN available_before > 0 AND available_after = 4 THEN 'Cleared'
              WHEN available_before > 0 THEN 'Still Open'
              WHEN available_after = 4 THEN 'New Matched' ELSE 'New Open' END AS movement
  FROM (
    SELECT match_key,
           CAST(count(DISTINCT report_group) FILTER (WHERE coalesce(transaction_date, DATE '1900-01-01') <= DATE '2024-08-31') AS INTEGER)
             AS available_before,
           CAST(count(DISTINCT report_group) AS INTEGER) AS available_after,
           list_sort(list(DISTINCT report_group)) AS held
    FROM union_feeds WHERE transaction_date IS NULL OR transaction_date <= DATE '2024-09-30' GROUP BY match_key) k
  JOIN (
    SELECT held, CASE WHEN len(held) = 4 THEN 'Matched in All Reports'
                      WHEN len(held) = 1 THEN 'Completely Not Matched - Available only in ' || held[1]
                      ELSE 'Partial Match - Available in ' || array_to_string(list_filter(feeds, lambda f: list_contains(held, f)), ' and ')
                        || ' but Not Available in '
                        || array_to_string(list_filter(feeds, lambda f: NOT list_contains(held, f)), ' and ') END AS match_status
    FROM (SELECT DISTINCT list_sort(list(DISTINCT report_group)) AS held, ['GL', 'Checkout', 'Transactions', 'CMS'] AS feeds
          FROM union_feeds WHERE transaction_date IS NULL OR transaction_date <= DATE '2024-09-30' GROUP BY match_key)) USING (held)""")

STATE_AT_POSTING_SQL = _with("""
  SELECT c.row_id, c.target_number, c.settl_amount, c.trans_date,
         arg_max(g.row_id, {'at': g.action_date_utc, 'id': g.row_id}) AS last_action_row_id,
         arg_max(g.action_type, {'at': g.action_date_utc, 'id': g.row_id}) AS last_action_type,
         arg_max(g.response_description, {'at': g.action_date_utc, 'id': g.row_id}) AS last_response,
         max(g.action_date_utc) AS last_action_utc,
         CAST(coalesce(sum(g.settlement_amount), 0) AS DECIMAL(20,4)) AS settled_amount
  FROM clean_cms c
  LEFT JOIN gw_flags g ON g.reference = c.target_number AND g.reference <> '' AND g.action_date_utc <= c.trans_date
  GROUP BY c.row_id, c.target_number, c.settl_amount, c.trans_date""")

IN_TRANSIT_DAILY_SQL = _with("""
  SELECT day, count(*) FILTER (WHERE balance > 0) AS open_references,
         CAST(coalesce(sum(balance) FILTER (WHERE balance > 0), 0) AS DECIMAL(20,4)) AS in_transit_amount,
         count(*) FILTER (WHERE balance < 0) AS ahead_references,
         CAST(coalesce(-sum(balance) FILTER (WHERE balance < 0), 0) AS DECIMAL(20,4)) AS ahead_amount
  FROM (SELECT CAST(unnest(generate_series(DATE '2024-07-01', DATE '2024-09-30', INTERVAL 1 DAY)) AS DATE) AS day)
  LEFT JOIN (
    SELECT d.day AS ended, reference, sum(amount) AS balance
    FROM (SELECT CAST(unnest(generate_series(DATE '2024-07-01', DATE '2024-09-30', INTERVAL 1 DAY)) AS DATE) AS day) d
    JOIN (SELECT reference, action_date AS moved, settlement_amount AS amount FROM gw_flags
          UNION ALL SELECT target_number, transaction_date, -settl_amount FROM clean_cms) m
      ON reference <> '' AND coalesce(moved, DATE '1900-01-01') <= d.day
    GROUP BY d.day, reference) ON ended = day
  GROUP BY day""")

COMBINED_POSTINGS_SQL = _with("""
  , captures AS (
    SELECT *, row_number() OVER w AS place, sum(settlement_amount) OVER w AS total
    FROM (SELECT * FROM gw_flags WHERE settlement_amount > 0 AND reference <> ''
          QUALIFY action_id IS NULL OR row_number() OVER (PARTITION BY action_id ORDER BY row_id) = 1)
    WINDOW w AS (PARTITION BY reference ORDER BY action_date_utc NULLS LAST, row_id ROWS UNBOUNDED PRECEDING))
  SELECT c.row_id AS cms_row_id, c.target_number AS reference, c.settl_amount,
         arg_min(a.row_id, a.place) AS first_row_id, arg_min(b.row_id, a.place) AS last_row_id,
         CAST(arg_min(b.place - a.place + 1, a.place) AS BIGINT) AS captures
  FROM clean_cms c
  JOIN captures a ON a.reference = c.target_number
  JOIN captures b ON b.reference = a.reference AND b.place > a.place AND b.total - a.total + a.settlement_amount = c.settl_amount
  WHERE c.settl_amount > 0
    AND NOT EXISTS (SELECT 1 FROM captures s WHERE s.reference = c.target_number AND s.settlement_amount = c.settl_amount)
  GROUP BY c.row_id, c.target_number, c.settl_amount""")

MISTYPED_REFERENCES_SQL = _with("""
  , amounts AS (
    SELECT DISTINCT match_key, abs(unnest([gl_amount, checkout_amount, transactions_amount, cms_amount])) AS amount FROM matrix WHERE match_key <> '')
  SELECT a.match_key AS reference, b.match_key AS other_reference, max(x.amount) AS amount,
         a.match_status, b.match_status AS other_match_status
  FROM amounts x JOIN amounts y ON x.amount = y.amount AND x.amount > 0 AND x.match_key < y.match_key
  JOIN labelled a ON a.match_key = x.match_key JOIN labelled b ON b.match_key = y.match_key
  WHERE a.gl * b.gl + a.checkout * b.checkout + a.transactions * b.transactions + a.cms * b.cms = 0
    AND damerau_levenshtein(a.match_key, b.match_key) = 1
  GROUP BY ALL""")

CONTROL_TOTALS_LEVELS_SQL = _with("""
  SELECT concat_ws(',', CASE WHEN grouping(report_group) = 0 THEN 'report_group' END,
                   CASE WHEN grouping(transaction_date) = 0 THEN 'transaction_date' END,
                   CASE WHEN grouping(bucket) = 0 THEN 'bucket' END) AS level,
         report_group, transaction_date, bucket, count(*) AS rows,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(20,4)) AS total_amount, count(DISTINCT match_key) AS match_keys
  FROM (SELECT u.*, CASE WHEN available_count = 4 THEN 'Matched_All' WHEN available_count = 1 THEN 'Completely_Not_Matched'
                         ELSE 'Partial_Matches' END AS bucket
        FROM union_feeds u JOIN labelled USING (match_key))
  GROUP BY CUBE (report_group, transaction_date, bucket)""")

FEED_LATENESS_SQL = _with("""
  , arrivals AS (
    SELECT 'GL' AS report_group, row_id AS source_row_id, received_at FROM gl_arrivals
    UNION ALL SELECT 'Checkout', row_id, received_at FROM gateway_actions
    UNION ALL SELECT 'Transactions', row_id, received_at FROM txn_arrivals
    UNION ALL SELECT 'CMS', row_id, received_at FROM cms_arrivals),
  delays AS (
    SELECT report_group, transaction_date,
           epoch_us(received_at) - epoch_us(CAST(transaction_date + 1 AS TIMESTAMP)) AS us,
           greatest(0, us // 1000000) AS delay
    FROM union_feeds LEFT JOIN arrivals USING (report_group, source_row_id) WHERE transaction_date IS NOT NULL)
  SELECT report_group, transaction_date, count(*) AS rows, count(*) FILTER (WHERE us IS NULL) AS unknown_rows,
         count(*) FILTER (WHERE us > 0) AS late_rows,
         quantile_disc(CASE WHEN us IS NOT NULL THEN delay END, 0.5) AS delay_50,
         quantile_disc(CASE WHEN us IS NOT NULL THEN delay END, 0.95) AS delay_95,
         quantile_disc(CASE WHEN us IS NOT NULL THEN delay END, 0.99) AS delay_99,
         max(CASE WHEN us IS NOT NULL THEN delay END) AS delay_max
  FROM delays GROUP BY report_group, transaction_date""")

STREAM_UNPOSTED_CAPTURES_SQL = _with("""
  SELECT row_id, reference, payment_id, settlement_amount, action_date_utc, action_date_utc + INTERVAL 7 DAY AS due_at
  FROM gw_flags g
  WHERE settlement_amount > 0 AND reference <> '' AND action_date_utc + INTERVAL 7 DAY <= TIMESTAMP '2024-10-01 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM clean_cms c WHERE c.target_number = g.reference
                    AND c.trans_date BETWEEN g.action_date_utc - INTERVAL 7 DAY AND g.action_date_utc + INTERVAL 7 DAY)""")


def _arrived_by_closing(sql: str) -> str:
    """The same SQL over the feed rows that had arrived at the end of the period."""
    closing = "received_at <= TIMESTAMPTZ '2024-10-01 00:00:00+00'"
    for table, arrivals in (("gl_lines", "gl_arrivals"), ("txn_log", "txn_arrivals"), ("cms_postings", "cms_arrivals")):
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE row_id IN (SELECT row_id FROM {arrivals} WHERE {closing}))")
    return sql.replace("FROM gateway_actions", f"FROM (SELECT * FROM gateway_actions WHERE {closing})")


_MATCH_COLUMNS = (
    "gl", "checkout", "transactions", "cms", "gl_amount", "checkout_amount", "transactions_amount", "cms_amount", "available_count", "match_status",
)
RUN_CHANGES_SQL = f"""
  SELECT coalesce(a.match_key, b.match_key) AS match_key,
         CASE WHEN b.match_key IS NULL THEN 'Added' WHEN a.match_key IS NULL THEN 'Removed' ELSE 'Changed' END AS change,
         CASE WHEN a.match_key IS NULL OR b.match_key IS NULL THEN []
              ELSE list_filter([{', '.join(f"CASE WHEN a.{c} <> b.{c} THEN '{c}' END" for c in _MATCH_COLUMNS)}], lambda x: x IS NOT NULL) END
           AS changed_columns,
         b.match_status AS status_before, a.match_status AS status_after
  FROM ({_with("SELECT * FROM labelled")}) a
  FULL JOIN ({_arrived_by_closing(_with("SELECT * FROM labelled"))}) b ON a.match_key = b.match_key
  WHERE a.match_key IS NULL OR b.match_key IS NULL OR {' OR '.join(f'a.{c} <> b.{c}' for c in _MATCH_COLUMNS)}"""

# Same rows as the per-feed totals with the grand total; the order is checked by tests.
ORDERED_REPORT_SQL = SOURCE_GRAND_TOTAL_SQL

# The reloaded stage table holds exactly the clean gateway rows.
SCAN_STAGE_OUTPUT_SQL = CLEAN_CHECKOUT_SQL


def _written_tables(tables) -> str:
    """(table, rows) for a bundle: each table's row count from its own reference SQL."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS \"table\", CAST((SELECT count(*) FROM ({sql})) AS BIGINT) AS rows" for name, sql in tables
    )


def _bucket(name: str) -> str:
    return f"SELECT * FROM ({MATCH_BUCKETS_SQL}) WHERE bucket = '{name}'"


def _posting(status: str) -> str:
    return f"SELECT * FROM ({POSTING_SPLIT_SQL}) WHERE posting_status = '{status}'"


LEDGER_REPORT_SQL = _written_tables([
    ("summary", GL_SUMMARY_SQL), ("by_source", GL_BY_SOURCE_SQL), ("clean_data", CLEAN_LEDGER_SQL),
])
CHECKOUT_REPORT_SQL = _written_tables([
    ("summary", CHECKOUT_SUMMARY_SQL), ("payment_recon", PAYMENT_RECON_SQL),
    ("unmatched_captures", UNMATCHED_CAPTURES_SQL), ("unmatched_refunds", UNMATCHED_REFUNDS_SQL),
    ("by_action_type", CHECKOUT_BY_ACTION_TYPE_SQL), ("by_payment_method", CHECKOUT_BY_PAYMENT_METHOD_SQL),
    ("daily_summary", CHECKOUT_DAILY_SQL), ("clean_data", CLEAN_CHECKOUT_SQL),
])
TRANSACTION_REPORT_SQL = _written_tables([
    ("summary", TXN_SUMMARY_SQL), ("by_posting_status", TXN_BY_POSTING_STATUS_SQL),
    ("by_payment_type", TXN_BY_PAYMENT_TYPE_SQL), ("daily_summary", TXN_DAILY_SQL),
    ("posted", _posting("Posted")), ("not_posted", _posting("Not Posted")),
    ("duplicate_rrnauth", DUPLICATE_RRN_AUTH_SQL), ("duplicate_rrncapt", DUPLICATE_RRN_CAPT_SQL),
    ("duplicate_way4ref", DUPLICATE_WAY4_REF_SQL), ("clean_data", CLEAN_TRANSACTIONS_SQL),
])
CMS_REPORT_SQL = _written_tables([
    ("summary", CMS_SUMMARY_SQL), ("by_transaction_type", CMS_BY_TRANSACTION_TYPE_SQL),
    ("daily_summary", CMS_DAILY_SQL), ("duplicate_targets", DUPLICATE_TARGETS_SQL), ("clean_data", CLEAN_CMS_SQL),
])
WRITE_REPORT_BUNDLE_SQL = _written_tables([
    ("summary", SOURCE_GRAND_TOTAL_SQL), ("pairwise_summary", PAIRWISE_MATCH_SUMMARY_SQL),
    ("match_status_all", RECONCILE_PRESENCE_SQL), ("matched_all", _bucket("Matched_All")),
    ("partial_matches", _bucket("Partial_Matches")), ("completely_not_matched", _bucket("Completely_Not_Matched")),
    ("all_clean_data", UNION_FEEDS_SQL), ("match_summary", MATCH_SUMMARY_SQL), ("source_coverage", SOURCE_COVERAGE_SQL),
])

# Query name -> reference SQL, for every query whose result the SQL states.
REFERENCE_SQL = {
    name[: -len("_SQL")].lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and name not in ("RAW_FEEDS_SQL", "CLEAN_FEEDS_SQL") and isinstance(value, str)
}

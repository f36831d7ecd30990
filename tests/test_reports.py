"""Per-feed reports on hand-built rows."""

from __future__ import annotations

from decimal import Decimal

from builders import raw_feed
from settlewise.operators import feeds, reports


def _gw(**kw):
    base = {"reference": "401-T-1", "payment_id": "pay_1", "action_id": "act", "response_description": "Approved",
            "currency_symbol": "USD", "action_date_utc": "2024-08-01 10:00:00"}
    base.update(kw)
    return base


def test_settlement_signs(spark):
    rows = [
        _gw(action_type="Capture", amount="100"),
        _gw(action_type="Refund", amount="30"),
        _gw(action_type="Capture", amount="50", response_description="Declined"),
        _gw(action_type="Authorisation", amount="100"),
        _gw(action_type="capture", amount="100"),
    ]
    typed = feeds.type_checkout(raw_feed(spark, "gateway_actions", rows))
    got = [r.settlement_amount for r in typed.orderBy("row_id").collect()]
    assert got == [Decimal("100"), Decimal("-30"), 0, 0, 0]


def test_negative_refund_splits_by_sign_and_by_type(spark):
    typed = feeds.type_checkout(raw_feed(spark, "gateway_actions", [_gw(action_type="Refund", amount="-5")]))
    pay = reports.payment_recon(typed).first()
    assert (pay.capture_amount, pay.refund_amount, pay.net_amount) == (Decimal("5"), 0, Decimal("5"))
    summary = reports.checkout_summary(typed, reports.payment_recon(typed)).first()
    assert summary.approved_capture_amount == 0
    assert summary.approved_refund_amount == Decimal("-5")
    assert summary.net_settlement_amount == Decimal("5")


def test_payment_currency_is_from_lowest_row_id(spark):
    rows = [_gw(row_id=5, action_type="Capture", amount="1", currency_symbol="EUR"),
            _gw(row_id=2, action_type="Capture", amount="1", currency_symbol=" AED "),
            _gw(row_id=9, action_type="Capture", amount="1", currency_symbol="USD")]
    typed = feeds.type_checkout(raw_feed(spark, "gateway_actions", rows).repartition(3))
    assert reports.payment_recon(typed).first().currency_symbol == "AED"


def test_daily_null_dates_kept_for_gateway_dropped_elsewhere(spark):
    gw = feeds.type_checkout(raw_feed(spark, "gateway_actions", [_gw(action_type="Capture", amount="1", action_date_utc="pending")]))
    assert [r.action_date for r in reports.checkout_daily(gw).collect()] == [None]
    tx = feeds.clean_transactions(raw_feed(spark, "txn_log", [{"amount": "1", "created": "pending"}]))
    assert reports.txn_daily(tx).count() == 0
    cms = feeds.clean_cms(raw_feed(spark, "cms_postings", [{"settl_amount": "1", "trans_date": "31/02/24 1:00"}]))
    assert reports.cms_daily(cms).count() == 0


def test_posting_split(spark):
    rows = [{"is_way4_posted": v} for v in ("1", "0", "yes", None, "2", "1.0")]
    clean = feeds.clean_transactions(raw_feed(spark, "txn_log", rows))
    got = sorted((r.row_id, r.posting_status) for r in reports.posting_split(clean).collect())
    assert got == [(1, "Posted"), (2, "Not Posted"), (3, "Not Posted"), (4, "Not Posted"), (6, "Posted")]


def test_headline_tables_have_one_row_when_empty(spark):
    empty_tx = feeds.clean_transactions(raw_feed(spark, "txn_log", []))
    assert reports.txn_summary(empty_tx).collect()[0].total_amount == 0
    empty_cms = feeds.clean_cms(raw_feed(spark, "cms_postings", []))
    row = reports.cms_summary(empty_cms).collect()
    assert len(row) == 1 and row[0].total_rows == 0 and row[0].earliest_trans_date is None
    empty_gw = feeds.type_checkout(raw_feed(spark, "gateway_actions", []))
    assert reports.checkout_summary(empty_gw, reports.payment_recon(empty_gw)).count() == 1

"""Cases, one-to-one pairing and reports straight from export files, on rows made up for the tests."""

from __future__ import annotations

import io
import random
import zipfile
from collections import Counter, defaultdict
from decimal import Decimal

from builders import raw_feed
from settlewise.functions.times import workbook_date_text
from settlewise.operators import cases, feeds
from settlewise.operators.pairing import number_in_order, pair_postings
from settlewise.plans import jobs
from settlewise.sources import bundles

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheet: str, header_row: int, rows: list[list], since_1904: bool = False) -> bytes:
    """A small workbook: texts as inline strings, numbers as numbers."""
    def cell(v):
        return f"<c><v>{v}</v></c>" if isinstance(v, (int, float)) else f'<c t="inlineStr"><is><t>{v}</t></is></c>'

    data = "".join(f'<row r="{header_row + i}">{"".join(map(cell, r))}</row>' for i, r in enumerate(rows))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><workbookPr date1904="{int(since_1904)}"/>'
                   f'<sheets><sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData></worksheet>')
    return out.getvalue()


def test_cases_against_merging_rows_one_by_one(spark, tmp_path):
    rng = random.Random(5)
    ids = [""] * 8 + [f"R{i}" for i in range(60)]
    rows = {
        "gl_lines": [{"description": f"{rng.choice(ids)}::x{i}", "credit": str(i)} for i in range(20)],
        "gateway_actions": [{"reference": rng.choice(ids), "payment_id": rng.choice(ids), "amount": "2", "action_type": "Capture",
                             "response_description": "Approved"} for _ in range(25)],
        "txn_log": [{"contract_number": rng.choice(ids), "way4_ref": rng.choice(ids), "amount": "3"} for _ in range(25)],
        "cms_postings": [{"target_number": rng.choice(ids), "settl_amount": "4"} for _ in range(20)],
    }
    cleaners = (feeds.clean_ledger, feeds.type_checkout, feeds.clean_transactions, feeds.clean_cms)
    clean = [f(raw_feed(spark, n, r)) for f, (n, r) in zip(cleaners, rows.items())]
    named = []
    columns = (["reference"], ["reference", "payment_id"], ["contract_number", "way4_ref"], ["target_number"])
    for feed, df, names in zip(("gl", "checkout", "transactions", "cms"), clean, columns):
        named += [(feed, r.row_id, {r[c] for c in names} - {""}) for r in df.collect()]
    groups: list[set] = []
    for _, _, own in named:
        if own:
            touching = [g for g in groups if g & own]
            groups = [g for g in groups if not g & own] + [own.union(*touching)]
    want = defaultdict(Counter)
    for feed, _, own in named:
        if own:
            want[min(next(g for g in groups if g & own))][feed] += 1
    found = jobs.run_case_job(*clean, str(tmp_path)).collect()
    assert {r.case_key: r.rows for r in found} == {k: c.total() for k, c in want.items()}
    assert all((r.gl, r.checkout, r.transactions, r.cms) == tuple(int(want[r.case_key][f] > 0) for f in ("gl", "checkout", "transactions", "cms"))
               for r in found)
    assert all(r.checkout_amount == 2 * want[r.case_key]["checkout"] and r.cms_amount == 4 * want[r.case_key]["cms"] for r in found)
    members = bundles.read_table(spark, str(tmp_path), "members")
    assert members.count() == sum(c.total() for c in want.values())


def test_rows_without_identifiers_make_no_case(spark):
    empty = [raw_feed(spark, n, [{}]) for n in ("gl_lines", "gateway_actions", "txn_log", "cms_postings")]
    cleaners = (feeds.clean_ledger, feeds.type_checkout, feeds.clean_transactions, feeds.clean_cms)
    assert cases.case_members(cases.identified_rows(*[f(r) for f, r in zip(cleaners, empty)])).isEmpty()


def test_numbers_run_on_over_blocks(spark):
    rows = spark.createDataFrame([("a", i) for i in range(0, 70, 3)] + [("b", 5), ("b", 68)], "key string, row_id long")
    found = sorted((r.key, r.row_id, r.nth) for r in number_in_order(rows, ["key"], "row_id", block=10).collect())
    assert found == [("a", i, i // 3 + 1) for i in range(0, 70, 3)] + [("b", 5, 1), ("b", 68, 2)]


def test_each_posting_is_used_once(spark):
    transactions = feeds.clean_transactions(raw_feed(spark, "txn_log", [
        {"contract_number": c, "amount": a, "is_way4_posted": p} for c, a, p in
        [("A", "5", "1"), ("A", "5", "1"), ("A", "6", "1"), ("", "5", "1"), ("B", "1", "0"), ("Z", "0", "1")]
    ]))
    cms = feeds.clean_cms(raw_feed(spark, "cms_postings", [
        {"target_number": t, "settl_amount": a} for t, a in [("A", "5"), ("", "5"), ("B", "1"), ("Z", "0"), ("a", "6")]
    ]))
    found = {(r.txn_row_id, r.cms_row_id, r.status) for r in pair_postings(transactions, cms).collect()}
    missing = {(i, None, "Missing in CMS") for i in (2, 3, 4)} | {(None, i, "Missing in Transactions") for i in (2, 3, 5)}
    assert found == missing | {(1, 1, "Paired"), (6, 4, "Paired")}


def test_workbook_dates(spark):
    rows = [("45505", "1899-12-30"), ("45505.5000058", "1899-12-30"), ("44043", "1904-01-01"), ("2024-08-01", "1899-12-30"), ("9e99", "1899-12-30"), (None, None)]
    found = [r[0] for r in spark.createDataFrame(rows, "t string, d string").select(workbook_date_text("t", "d")).collect()]
    assert found == ["2024-08-01 00:00:00", "2024-08-01 12:00:01", "2024-08-01 00:00:00", "2024-08-01", "9e99", None]

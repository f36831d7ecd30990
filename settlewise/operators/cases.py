"""Cases: feed rows that share a reference or payment id, directly or through other rows.

A payment can change its reference between systems, with a row that names both
linking the two. The identifiers are the nodes of a graph and each row that
holds two of them is an edge; its connected components are the cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.operators.components import connected_components
from settlewise.operators.joins import own_shuffle
from settlewise.operators.presence import AMOUNT_COLUMNS, PRESENCE_COLUMNS, label_matches, match_matrix


def identified_rows(ledger: DataFrame, checkout: DataFrame, transactions: DataFrame, cms: DataFrame) -> DataFrame:
    """Rows of the clean feeds that hold an identifier: feed, row id, amount and one or two identifiers."""
    parts = [
        (ledger, "GL", "amount", ("reference",)),
        (checkout, "Checkout", "settlement_amount", ("reference", "payment_id")),
        (transactions, "Transactions", "amount", ("contract_number", "way4_ref")),
        (cms, "CMS", "settl_amount", ("target_number",)),
    ]
    out = None
    for rows, feed, amount, names in parts:
        ids = F.filter(F.array(*names), lambda x: x != "")
        part = rows.select(F.lit(feed).alias("feed"), "row_id", F.col(amount).alias("amount"), ids.alias("ids"))
        out = part if out is None else out.unionByName(part)
    return out.filter(F.size("ids") > 0).select(
        "feed", "row_id", "amount", F.get("ids", F.lit(0)).alias("id"), F.get("ids", F.lit(1)).alias("other_id")
    )


def case_members(rows: DataFrame) -> DataFrame:
    """``feed``, ``row_id``, ``amount`` and ``case_key``, the least identifier of the row's case."""
    linked = connected_components(rows.filter(F.col("other_id").isNotNull()), "id", "other_id")
    linked = linked.select(F.col("id").alias("_id"), "component")
    # An identifier that no row links to another is a case of its own.
    return rows.join(linked, F.col("id") == own_shuffle(F.col("_id")), "left").select(
        "feed", "row_id", "amount", F.coalesce("component", "id").alias("case_key")
    )


def summarise_cases(members: DataFrame) -> DataFrame:
    """One row per case: its rows, the feeds it reaches, their amounts and the match label."""
    keyed = members.select(F.col("feed").alias("report_group"), F.col("case_key").alias("match_key"), "amount")
    labelled = label_matches(match_matrix(keyed, F.count(F.lit(1)).alias("rows")))
    return labelled.select(F.col("match_key").alias("case_key"), "rows", *PRESENCE_COLUMNS, *AMOUNT_COLUMNS, "match_status")

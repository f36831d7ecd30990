"""Reference extraction, source grouping, recon keys and gateway settlement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlewise import MONEY
from settlewise.functions.numbers import zero
from settlewise.functions.text import _col, strip_text

# Length of a contract reference such as 401-T-12345678.
PREFIX_LENGTH = 14

# A contract reference inside free text: three digits, a letter, then digits.
# \p{Nd} accepts any Unicode decimal digit; the letter may be either case.
REFERENCE_PATTERN = r"\p{Nd}{3}-[A-Za-z]-\p{Nd}+"

# Text after this separator in a ledger description is a free-form note.
NOTE_SEPARATOR = "::"

# Ledger posting sources and the group each belongs to; others pass through.
SOURCE_GROUPS = {
    "TASHEEL": "Auto",
    "TAQSEET2": "Auto",
    "AutoCopy": "Auto",
    "Manual": "Manual",
    "Spreadsheet": "Manual",
}

RECON_KEY_SEPARATOR = "|"


def description_prefix(cleaned: Column | str, length: int = PREFIX_LENGTH) -> Column:
    """First ``length`` characters (code points) of a cleaned description."""
    return F.substring(F.coalesce(_col(cleaned), F.lit("")), 1, length)


def extract_reference(cleaned: Column | str) -> Column:
    """Contract reference from a cleaned ledger description, upper-cased.

    The head is the stripped text before the first ``::``. The leftmost
    reference-shaped run inside it wins; without one, the head itself is the
    reference.
    """
    head = strip_text(F.substring_index(F.coalesce(_col(cleaned), F.lit("")), NOTE_SEPARATOR, 1))
    found = F.regexp_substr(head, F.lit(REFERENCE_PATTERN))
    return F.upper(F.coalesce(found, head))


def source_group(stripped: Column | str, groups: Mapping[str, str] = SOURCE_GROUPS) -> Column:
    """Map posting sources to their group, case-sensitively; others pass through."""
    c = _col(stripped)
    expr = c
    for group in dict.fromkeys(groups.values()):
        members = [s for s, g in groups.items() if g == group]
        expr = F.when(c.isin(*members), F.lit(group)).otherwise(expr)
    return expr


def recon_key(parts: Sequence[Column | str]) -> Column:
    """Join key parts with ``|``; a null part counts as empty, so every part keeps its slot."""
    return F.concat_ws(RECON_KEY_SEPARATOR, *[F.coalesce(_col(p), F.lit("")) for p in parts])


def approval_flag(response: Column | str) -> Column:
    """True exactly when the stripped response is ``Approved`` (case-sensitive); never null."""
    return strip_text(response) == F.lit("Approved")


def settlement_amount(action_type: Column | str, approved: Column | str, amount: Column | str) -> Column:
    """Approved captures count positive, approved refunds negative, all else zero."""
    t, ok, amt = _col(action_type), _col(approved), _col(amount)
    return (
        F.when(ok & (t == "Capture"), amt)
        .when(ok & (t == "Refund"), -amt)
        .otherwise(zero())
        .cast(MONEY)
    )

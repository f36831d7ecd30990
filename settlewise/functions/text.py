"""Text cleaning: missing-value tokens, Unicode trimming and description cleanup."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw cell values that exports use for "no value"; a cell equal to one of them
# (untrimmed, case-sensitive) is read as null. These are the spreadsheet and
# CSV tool defaults the feeds are produced with.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Every character Python's str.strip() removes, derived from str.isspace()
# so trimming here matches Python's notion of Unicode white space exactly.
WHITESPACE = "".join(chr(i) for i in range(sys.maxunicode + 1) if chr(i).isspace())

NO_BREAK_SPACE = "\u00a0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str) -> Column:
    """The value, or null when it is one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_text(c: Column | str) -> Column:
    """Null becomes ``""``; Unicode white space goes from both ends.

    Uses ``btrim`` with the white-space set as its trim characters, which stays
    inside whole-stage codegen and avoids a regular expression per value.
    """
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Non-breaking spaces become plain spaces, then the value is stripped."""
    return strip_text(F.translate(_col(c), NO_BREAK_SPACE, " "))


def nonblank(c: Column | str) -> Column:
    """The value, or null when it is null or empty; for join keys."""
    c = _col(c)
    return F.when(c != "", c)

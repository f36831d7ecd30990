"""Exact money parsing: text to ``decimal(20,4)``, junk to zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlewise import MONEY
from settlewise.functions.text import _col, strip_text

# A plain decimal number: optional sign, digits with an optional point and
# fraction, optional exponent. Thousands separators, brackets, "inf" and words
# do not match and read as zero. Neither does an exponent of four digits or more:
# such a value is 0 or beyond the decimal's range, and slow to write out.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?0*[0-9]{1,3})?$"


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def coerce_number(c: Column | str) -> Column:
    """Stripped text that is a plain number, as decimal(20,4) rounded half up; else 0.

    The pattern check keeps the cast from accepting anything looser than a
    plain number, and ``try_cast`` turns overflow into 0 rather than an error.
    """
    t = strip_text(c)
    return F.coalesce(F.when(t.rlike(NUMBER_PATTERN), t.try_cast(MONEY)), zero())


def parse_amount(c: Column | str) -> Column:
    """Settlement amounts: drop every ``,`` and ``"``, then read as a number."""
    return coerce_number(F.translate(strip_text(_col(c)), ',"', ""))


def sum0(c: Column | str) -> Column:
    """Sum that is 0, not null, over no values; kept at money precision."""
    return F.coalesce(F.sum(_col(c)), zero()).cast(MONEY)

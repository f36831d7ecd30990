"""Timestamps without time zone: ISO forms and day-first settlement dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlewise.functions.numbers import NUMBER_PATTERN
from settlewise.functions.text import _col, strip_text

# yyyy-MM-dd, optionally followed by " HH:mm:ss" or "THH:mm:ss" and a fraction.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"

# Day-first d/M/yy H:m, each part one or two digits, the year exactly two.
DAYFIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\s+([0-9]{1,2}):([0-9]{1,2})$"

# Two-digit years from this value up are in the 1900s, the rest in the 2000s.
CENTURY_PIVOT = 69

# More days than a four-digit year can hold.
MAX_DAYS = 2_950_000


def coerce_timestamp(c: Column | str) -> Column:
    """ISO date or date-time text as timestamp_ntz; impossible or other text is null."""
    t = strip_text(c)
    return F.when(t.rlike(ISO_PATTERN), t.try_cast("timestamp_ntz"))


def parse_dayfirst_timestamp(c: Column | str) -> Column:
    """``17/08/24 3:05`` as 2024-08-17 03:05; other shapes and impossible dates are null."""
    t = strip_text(c)

    def part(i: int) -> Column:
        return F.regexp_extract(t, DAYFIRST_PATTERN, i).cast("int")

    yy = part(3)
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    ts = F.try_make_timestamp_ntz(year, part(2), part(1), part(4), part(5), F.lit(0))
    return F.when(t.rlike(DAYFIRST_PATTERN), ts)


def calendar_date(c: Column | str) -> Column:
    """The calendar day of a timestamp_ntz."""
    return F.to_date(_col(c))


def timestamp_text(c: Column | str) -> Column:
    """A timestamp_ntz as ``yyyy-MM-dd HH:mm:ss``, any fraction dropped.

    Casting timestamp_ntz to text involves no time zone, unlike date_format,
    so the result does not depend on the session's zone.
    """
    return F.substring(_col(c).cast("string"), 1, 19)


def date_text(c: Column | str) -> Column:
    """A date as ``yyyy-MM-dd``, null as empty; for recon keys."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def workbook_date_text(c: Column | str, first_day: Column | str) -> Column:
    """A workbook's date number (days since ``first_day``) as date-time text, to the nearest second; other text as it is."""
    t = strip_text(c)
    days = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    # Numbers beyond the calendar's years stay as they are and are read as no date.
    seconds = F.when(F.abs(days) < MAX_DAYS, F.floor(days * 86400 + 0.5))
    whole_days = F.floor(seconds / 86400).cast("int")
    since = F.make_dt_interval(whole_days, F.lit(0), F.lit(0), F.pmod(seconds, F.lit(86400)).cast("decimal(18,6)"))
    return F.coalesce((_col(first_day).cast("timestamp_ntz") + since).cast("string"), _col(c))

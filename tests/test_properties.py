"""Column functions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from settlewise.functions import coerce_number, parse_dayfirst_timestamp, strip_text

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DAYFIRST = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\s+([0-9]{1,2}):([0-9]{1,2})")

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

white = st.sampled_from([" ", "\t", "\n", " ", " ", "　", "\x1c", " "])
texty = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
padded = st.builds(lambda a, b, c: a + b + c, st.text(white, max_size=3), texty, st.text(white, max_size=3))

numbers = st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, places=6, min_value=-10**9, max_value=10**9).map(str),
    st.sampled_from(["1e3", "-2.5E-2", ".5", "5.", "+7", "2,350.00", "(5)", "inf", "", "1e", "0x10", " 12 "]),
)

dayfirst = st.builds(
    lambda d, m, y, h, mi, pad: f"{d:0{pad}d}/{m:0{pad}d}/{y:02d} {h}:{mi:02d}",
    st.integers(0, 32), st.integers(0, 13), st.integers(0, 99), st.integers(0, 24), st.integers(0, 60), st.sampled_from([1, 2]),
)


def _spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn("v")).collect()]


def _python_number(text):
    t = (text or "").strip()
    if not NUMBER.fullmatch(t):
        return Decimal(0)
    try:
        value = Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal(0)
    return value if abs(value) < Decimal(10) ** 16 else Decimal(0)


def _python_dayfirst(text):
    m = DAYFIRST.fullmatch((text or "").strip())
    if not m:
        return None
    d, mo, y, h, mi = (int(g) for g in m.groups())
    year = 1900 + y if y >= 69 else 2000 + y
    try:
        return datetime.datetime(year, mo, d, h, mi)
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.one_of(padded, st.none()), min_size=1, max_size=20))
def test_strip_text_equals_python_strip(spark, values):
    assert _spark_values(spark, values, strip_text) == [(v or "").strip() for v in values]


@SETTINGS
@given(st.lists(numbers, min_size=1, max_size=20))
def test_coerce_number_equals_decimal_rule(spark, values):
    assert _spark_values(spark, values, coerce_number) == [_python_number(v) for v in values]


@SETTINGS
@given(st.lists(dayfirst, min_size=1, max_size=20))
def test_dayfirst_equals_datetime_rule(spark, values):
    assert _spark_values(spark, values, parse_dayfirst_timestamp) == [_python_dayfirst(v) for v in values]

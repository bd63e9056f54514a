"""Generated inputs: the column functions against plain-Python statements
of the same rules."""

from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from haulkit.functions import is_numeric, lenient_cast, time_of_day

NUMBERISH = st.one_of(
    st.text(alphabet="0123456789+-. e\\N", max_size=8),
    st.integers(min_value=-(10 ** 12), max_value=10 ** 12).map(str),
    st.decimals(allow_nan=False, allow_infinity=False, places=3).map(str),
    st.text(max_size=4),
)


def python_int(text, bits=32):
    """Decimal text to an integer, fraction dropped; NULL when not a plain
    decimal number or out of range."""
    import re
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", t):
        return None
    try:
        v = int(Decimal(t))
    except InvalidOperation:
        return None
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    return v if lo <= v <= hi else None


@settings(max_examples=15, deadline=None)
@given(st.lists(NUMBERISH, min_size=1, max_size=40))
def test_lenient_int_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_cast("v", "int")).collect()]
    assert got == [python_int(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=6), st.none()), min_size=1, max_size=40))
def test_is_numeric_matches_decimal_digits(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_numeric("v")).collect()]
    assert got == [bool(v) and v.isdecimal() for v in values]


def python_time(text):
    import re
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", text)
    if not m:
        return None
    h, mi, s = (int(x) for x in m.groups())
    return f"{h:02d}:{mi:02d}:{s:02d}" if h <= 23 and mi <= 59 and s <= 59 else None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.from_regex(r"[0-9]{1,3}:[0-9]{1,2}:[0-9]{1,3}", fullmatch=True),
                          st.text(alphabet="0123456789:-", max_size=9)),
                min_size=1, max_size=40))
def test_time_of_day_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(time_of_day("v")).collect()]
    assert got == [python_time(v) for v in values]

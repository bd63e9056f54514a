"""Scalar column functions.

Feeds spell "missing" in many ways (SQL NULL, the text ``null``, ``\\N``,
``''``) and carry numbers and times as text. These helpers turn such values
into typed columns without ever failing a task: unreadable input becomes
NULL, whatever the session's ANSI setting. Times are handled in UTC,
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    TimestampType,
)

_TYPES = {
    "int": IntegerType(),
    "long": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}

__all__ = [
    "col_or_name",
    "site_label",
    "app_label",
    "time_of_day",
    "epoch_to_text",
    "epoch_to_date",
    "epoch_to_timestamp",
    "parse_time_text",
    "text_to_timestamp",
    "ntz_epoch_seconds",
    "seconds_between",
    "seconds_between_in",
    "whole_seconds",
    "to_day",
    "first_real",
    "or_default",
    "prefer_master",
    "flag_equals",
    "strip_pattern",
    "full_name",
    "normalize_key",
    "is_numeric",
    "unit_of",
    "lenient_cast",
    "shift_date_of",
]

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def site_label(site: Column | str) -> Column:
    """Reporting label of a site code: upper case, ``_`` shown as a space."""
    return F.translate(F.upper(col_or_name(site)), "_", " ")


def app_label(app: str) -> Column:
    return F.lit(app)


def time_of_day(c: Column | str) -> Column:
    """Reads ``H:m:s`` text (one or two digits each; hour 0-23, minute and
    second 0-59) and prints it as ``HH:mm:ss``. Anything else gives NULL."""
    c = col_or_name(c)
    pattern = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
    h = F.regexp_extract(c, pattern, 1)
    m = F.regexp_extract(c, pattern, 2)
    s = F.regexp_extract(c, pattern, 3)
    ok = (
        c.rlike(pattern)
        & (h.cast("int") <= 23)
        & (m.cast("int") <= 59)
        & (s.cast("int") <= 59)
    )
    text = F.concat_ws(":", F.lpad(h, 2, "0"), F.lpad(m, 2, "0"), F.lpad(s, 2, "0"))
    return F.when(ok, text)


def epoch_to_text(c: Column | str) -> Column:
    """Epoch seconds (number or numeric text) printed ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    secs = col_or_name(c).try_cast("long")
    ntz = F.timestamp_add("SECOND", secs, F.expr(_EPOCH_NTZ))
    # date_format would pass through the session zone, where some times don't exist.
    return ntz.cast("string")


def epoch_to_date(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    secs = col_or_name(c).try_cast("long")
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds as a timestamp (an instant, independent of session zone)."""
    return F.timestamp_seconds(col_or_name(c).try_cast("long"))


def parse_time_text(c: Column | str) -> Column:
    """Time text ``yyyy-MM-dd HH:mm:ss`` with an optional fraction, as a
    zone-less timestamp; unreadable text gives NULL."""
    return col_or_name(c).try_cast("timestamp_ntz")


def ntz_epoch_seconds(ntz: Column) -> Column:
    """Whole epoch seconds of a zone-less timestamp read as UTC (fraction dropped)."""
    return F.floor(
        F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ntz) / F.lit(1_000_000)
    ).cast("long")


def text_to_timestamp(c: Column | str) -> Column:
    """Time text read as UTC, as a timestamp instant (fraction kept)."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), parse_time_text(c))
    return F.timestamp_micros(micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Difference of whole epoch seconds, ``end - start``. Accepts timestamps or
    time text; may be negative, NULL when either side is unreadable."""

    def whole(c: Column) -> Column:
        return ntz_epoch_seconds(c.try_cast("timestamp_ntz"))

    return whole(col_or_name(end)) - whole(col_or_name(start))


def whole_seconds(df, name: str) -> Column:
    """Whole epoch seconds of a column of ``df``: timestamps directly, time
    text read as UTC."""
    if isinstance(df.schema[name].dataType, TimestampType):
        return F.unix_seconds(F.col(name))
    return ntz_epoch_seconds(parse_time_text(name))


def seconds_between_in(df, start: str, end: str) -> Column:
    """``seconds_between`` for two columns of ``df``, exact for timestamp
    columns in any session time zone."""
    return whole_seconds(df, end) - whole_seconds(df, start)


def to_day(c: Column | str, numeric: bool) -> Column:
    """A shift start as a date: epoch seconds when numeric, else a lenient date cast."""
    c = col_or_name(c)
    return epoch_to_date(c) if numeric else c.try_cast("date")


def first_real(a: Column | str, b: Column | str) -> Column:
    """``a`` unless it is NULL or the text ``null``; then ``b``. ``''`` stays."""
    return F.coalesce(F.nullif(col_or_name(a), F.lit("null")), col_or_name(b))


def unit_of(eqmt: Column | str, aux: Column | str) -> Column:
    """The unit a status row is about: ``Eqmt``, or ``AuxEqmt`` when ``Eqmt``
    is NULL, empty or the text ``null``."""
    e = col_or_name(eqmt)
    return F.when(e.isNull() | e.isin("", "null"), col_or_name(aux)).otherwise(e)


def or_default(c: Column | str, value, dtype: DataType | None = None) -> Column:
    """NULL becomes a default such as ``-1``, ``'Unknown'`` or ``'N/A'``; the
    default is cast to the column's type when one is given."""
    default = F.lit(value)
    if dtype is not None:
        default = default.cast(dtype)
    return F.coalesce(col_or_name(c), default)


def prefer_master(master: Column | str, local: Column | str) -> Column:
    """The master-catalogue value wins over the feed's own."""
    return F.coalesce(col_or_name(master), col_or_name(local))


def flag_equals(c: Column | str, value: str) -> Column:
    """1 when the column equals ``value``, else 0 (never NULL)."""
    return F.when(col_or_name(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def strip_pattern(c: Column | str, pattern: str) -> Column:
    """Removes every match of a regular expression."""
    return F.regexp_replace(col_or_name(c), pattern, "")


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last`` with NULL parts as ``''``; the space always stays."""
    return F.concat(
        F.coalesce(col_or_name(first), F.lit("")),
        F.lit(" "),
        F.coalesce(col_or_name(last), F.lit("")),
    )


def normalize_key(c: Column | str, trim: bool = True, upper: bool = False) -> Column:
    c = col_or_name(c)
    if trim:
        c = F.trim(c)
    if upper:
        c = F.upper(c)
    return c


def is_numeric(c: Column | str) -> Column:
    """True for non-empty text made only of Unicode decimal digits; false for
    NULL, signs, points, spaces and superscripts."""
    return F.coalesce(col_or_name(c).rlike(r"\A\p{Nd}+\z"), F.lit(False))


_NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def lenient_cast(c: Column | str, dtype: str | DataType) -> Column:
    """Casts without ever failing a task.

    Integers accept decimal text and drop the fraction (``'12.7'`` -> 12,
    ``'-12.7'`` -> -12); out-of-range values, exponents and junk give NULL.
    Other types use a plain ``try_cast``.
    """
    c = col_or_name(c)
    t = _TYPES[dtype] if isinstance(dtype, str) else dtype
    if isinstance(t, IntegralType):
        text = F.trim(c.cast(StringType()))
        as_decimal = F.when(text.rlike(_NUMBER_TEXT), text.try_cast("decimal(38,18)"))
        return as_decimal.try_cast(t)
    return c.try_cast(t)


def shift_date_of(shift_id: Column | str) -> Column:
    """Shift ids are ``yyMMdd * 1000 + n``: the date of a shift (20yy)."""
    day = F.floor(col_or_name(shift_id) / F.lit(1000)).cast("long")
    return F.try_to_date(F.format_string("20%06d", day), "yyyyMMdd")

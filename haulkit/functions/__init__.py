"""Column expressions shared by all operators. Every helper returns a native
Spark ``Column``, so expressions stay inside whole-stage code generation."""

from haulkit.functions.scalar import (
    app_label,
    col_or_name,
    epoch_to_date,
    epoch_to_text,
    epoch_to_timestamp,
    first_real,
    flag_equals,
    full_name,
    is_numeric,
    lenient_cast,
    normalize_key,
    ntz_epoch_seconds,
    or_default,
    parse_time_text,
    prefer_master,
    seconds_between,
    seconds_between_in,
    shift_date_of,
    site_label,
    strip_pattern,
    text_to_timestamp,
    time_of_day,
    to_day,
    unit_of,
)

__all__ = [
    "app_label",
    "col_or_name",
    "epoch_to_date",
    "epoch_to_text",
    "epoch_to_timestamp",
    "first_real",
    "flag_equals",
    "full_name",
    "is_numeric",
    "lenient_cast",
    "normalize_key",
    "ntz_epoch_seconds",
    "or_default",
    "parse_time_text",
    "prefer_master",
    "seconds_between",
    "seconds_between_in",
    "shift_date_of",
    "site_label",
    "strip_pattern",
    "text_to_timestamp",
    "time_of_day",
    "to_day",
    "unit_of",
]

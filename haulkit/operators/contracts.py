"""Output contracts: one ``select`` that names, types and orders every column.

A contract is a list of ``(name, source, type)``. ``source`` is an input
column name, a ``Column`` expression, or ``None`` for a typed NULL (a column
the feed does not carry). ``type`` casts the result when given, leniently. Applying a
contract is a single projection, which Catalyst collapses with whatever
projection came before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Spec = Sequence[tuple[str, "str | Column | None", "str | None"]]


def spec_column(name: str, source, dtype: str | None) -> Column:
    if source is None:
        c = F.lit(None).cast(dtype or "string")
    elif isinstance(source, str):
        c = F.col(source)
    else:
        c = source
    if dtype is not None and source is not None:
        # A value that does not fit the target type becomes NULL instead of
        # failing the task (ANSI casts raise on overflow).
        c = c.try_cast(dtype)
    return c.alias(name)


def conform(df: DataFrame, spec: Spec) -> DataFrame:
    """Selects, renames, casts, pads and orders columns in one projection."""
    return df.select(*[spec_column(n, s, t) for n, s, t in spec])


def pad_missing(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Adds a typed NULL for each listed column the frame lacks."""
    have = {c.lower() for c in df.columns}
    missing = {n: F.lit(None).cast(t) for n, t in columns.items() if n.lower() not in have}
    return df.withColumns(missing) if missing else df


def column_names(spec: Spec) -> list[str]:
    return [n for n, _, _ in spec]

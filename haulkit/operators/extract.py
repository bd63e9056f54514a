"""Extract feed family: tables exported whole from an extraction system.

Columns pass through. Empty text is marked with the text ``NULL`` (the
reporting database treats it as a value), lineage comes from each row's
``SRC_System``, and live tables drop soft-deleted rows. Nothing is
deduplicated: repeated rows are kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from haulkit.operators.cleaning import blank_to_token, drop_soft_deleted, stamp_lineage_by_row
from haulkit.settings import EXTRACT_APP, EXTRACT_SITES

# Tables whose rows carry a soft-delete marker, and those kept whole.
LIVE_TABLES = ("equipment", "enum_tables", "grades", "locations", "shift_buckets",
               "shift_dumps", "shift_hauls", "shift_loads", "workers")
WHOLE_TABLES = ("enum_categories", "material_tonnages")


def extract_all_rows(df: DataFrame, app: str = EXTRACT_APP,
                     sites: Iterable[str] = EXTRACT_SITES) -> DataFrame:
    """Blank text marked and lineage stamped; every row stays."""
    return stamp_lineage_by_row(blank_to_token(df), "SRC_System", sites, app)


def extract_live_rows(df: DataFrame, app: str = EXTRACT_APP,
                      sites: Iterable[str] = EXTRACT_SITES) -> DataFrame:
    """As ``extract_all_rows``, then only rows not soft-deleted. The blank
    marking comes first, so a blank deletion marker counts as deleted."""
    return stamp_lineage_by_row(drop_soft_deleted(blank_to_token(df)), "SRC_System", sites, app)


def extract_table(name: str, df: DataFrame, app: str = EXTRACT_APP,
                  sites: Iterable[str] = EXTRACT_SITES) -> DataFrame:
    """Cleans one extract table by its name."""
    if name in LIVE_TABLES:
        return extract_live_rows(df, app, sites)
    if name in WHOLE_TABLES:
        return extract_all_rows(df, app, sites)
    raise ValueError(f"unknown extract table: {name}")

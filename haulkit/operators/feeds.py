"""Feed-level helpers shared by the analytics operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.functions import unit_of

# Raw feed name (as in file names and the landing listing) of each curated feed table.
FEED_TABLES = {
    "StdShiftstate": "status_events",
    "StdShiftLoads": "truck_loads",
    "StdShiftDumps": "truck_dumps",
    "CustShiftloadbktdetailpivot": "bucket_loads",
}

DELIVERY_COLUMNS = ("source_file",)


def unique_events(df: DataFrame) -> DataFrame:
    """Feed rows that are equal in every column except the delivering file
    count once.

    A plain whole-row distinct: the partial aggregate on each task collapses
    copies before the shuffle, so even a row repeated across a large share
    of the input never piles up in one task, and the exchange hashes all
    columns, spreading distinct rows evenly whatever key they share.
    """
    cols = [c for c in df.columns if c not in DELIVERY_COLUMNS]
    return df.select(*cols).distinct()


def with_unit(df: DataFrame, name: str = "equipment") -> DataFrame:
    """Adds the unit a status row is about (``Eqmt``, else ``AuxEqmt``)."""
    return df.withColumn(name, unit_of("Eqmt", "AuxEqmt"))


def time_bucket(epoch_seconds_col, width_seconds: int) -> "F.Column":
    """Number of the fixed-width time bucket holding an epoch-seconds value."""
    return F.floor(epoch_seconds_col / F.lit(width_seconds)).cast("long")

"""A daily production table that deliveries keep up to date.

Beside the table, the store keeps a digest of every load row for each day, with the date of the delivery
that brought it. A delivery is merged with the digests of the days it has rows for, and only these days are counted
again. Since a digest counts once, deliveries may come late, repeatedly and in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.functions import parse_time_text
from haulkit.operators.feeds import DELIVERY_COLUMNS
from haulkit.sources.parts import PartStore

DIGESTS, DAYS = "load_digests", "daily_production"


def with_delivery(loads: DataFrame, landing: DataFrame) -> DataFrame:
    """Adds ``delivery``, the date of the slice that each row's file belongs to; NULL for unlisted files."""
    files = landing.select(F.col("file_path").alias("source_file"), F.try_to_date(F.substring("slice", 1, 10), "yyyy/MM/dd").alias("delivery"))
    return loads.join(files, "source_file", "left")


def digests(loads: DataFrame) -> DataFrame:
    """What a day needs to know of each row: a digest of all columns but the delivering file, and its tonnes."""
    # JSON names its fields and leaves out NULLs, so different rows have different texts.
    row = F.to_json(F.struct(*(c for c in loads.columns if c not in (*DELIVERY_COLUMNS, "delivery"))))
    return loads.select("site", F.to_date(parse_time_text("FullTimestamp")).alias("day"), F.unhex(F.sha2(row, 256)).alias("digest"),
                        F.col("Tons").alias("tons"), "delivery").filter("day is not null").distinct()


def count_days(rows: DataFrame) -> DataFrame:
    """Loads, tonnes and deliveries of each day; every digest counts once."""
    loads = rows.groupBy("site", "day", "digest").agg(F.first("tons").alias("tons")).groupBy("site", "day").agg(
        F.count("*").alias("loads"), F.coalesce(F.sum("tons"), F.lit(0.0)).alias("tons"))
    brought = rows.select("site", "day", "delivery").distinct().groupBy("site", "day").agg(
        F.count("delivery").alias("deliveries"), F.max("delivery").alias("last_delivery"))
    return loads.join(brought, ["site", "day"])


def refresh_daily_production(store: PartStore, loads: DataFrame) -> DataFrame:
    """Applies the rows of one or more deliveries (with ``delivery``) and returns the whole table:
    ``site, day, loads, tons, deliveries, last_delivery``. Rows without a readable ``FullTimestamp`` are left out."""
    day = F.col("day").cast("string")
    new = digests(loads).checkpoint()
    touched = [r[0] for r in new.select(day).distinct().collect()]  # days of the calendar
    known = store.read(DIGESTS, touched)
    if touched or known is None:
        merged = (new if known is None else known.unionByName(new).distinct()).checkpoint()
        store.replace({DIGESTS: merged, DAYS: count_days(merged)}, day)
    return store.read(DAYS)

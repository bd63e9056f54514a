"""Approximate summaries and reproducible samples of the production feeds.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) and
distinct counts its HyperLogLog++ sketch (``approx_count_distinct``), so each
task ships a small sketch instead of its values. Samples are decided per
row from a hash of the row and a seed: reproducible however the data is
partitioned or ordered, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.functions import parse_time_text
from haulkit.operators.feeds import DELIVERY_COLUMNS
from haulkit.operators.production import cycle_time_values


def approx_cycle_time_quantiles(loads: DataFrame, dumps: DataFrame,
                                accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of haul cycle seconds per site
    (rank error at most ``1/accuracy`` of the values), and the exact count."""
    v = cycle_time_values(loads, dumps)
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    g = v.groupBy("site").agg(F.count(F.lit(1)).alias("cycles"), q.alias("_q"))
    return g.select("site", "cycles", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"),
                    F.col("_q")[2].cast("long").alias("p99"))


def approx_distinct_operators(loads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct truck operators per site and month of the load."""
    month = F.date_format(parse_time_text("FullTimestamp"), "yyyy-MM")
    l = loads.select("site", month.alias("month"), "TruckOperId").filter(
        F.col("month").isNotNull() & F.col("TruckOperId").isNotNull())
    return l.groupBy("site", "month").agg(
        F.approx_count_distinct("TruckOperId", rsd).alias("operators"))


def top_comments(status: DataFrame, share: float = 0.01) -> DataFrame:
    """Operator comments that make up at least ``share`` of a site's
    commented status rows, with their counts.

    Counts are combined map-side per (site, comment) before the shuffle, so a
    comment repeated millions of times costs one row per task; the per-site
    totals come from the same aggregate.
    """
    c = (status.filter(F.col("FieldComment").isNotNull())
         .groupBy("site", F.col("FieldComment").alias("comment"))
         .agg(F.count(F.lit(1)).alias("occurrences")))
    totals = c.groupBy(F.col("site").alias("_s")).agg(F.sum("occurrences").alias("_n"))
    j = c.join(totals, c["site"] == totals["_s"])
    return (j.filter(F.col("occurrences") >= F.lit(share) * F.col("_n"))
            .select("site", "comment", "occurrences"))


def sample_rows(df: DataFrame, fraction: float, seed: int,
                ignore: tuple[str, ...] = DELIVERY_COLUMNS) -> DataFrame:
    """Keeps each row independently with probability ``fraction``, decided by
    a 64-bit hash of the row's values and ``seed``."""
    cols = [c for c in df.columns if c not in ignore]
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    u = (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / F.lit(float(1 << 53))
    return df.filter(u < F.lit(fraction))


def sample_loads_for_audit(loads: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible random sample of loads (each distinct load row counted
    once, with the first file that delivered it)."""
    cols = [c for c in loads.columns if c not in DELIVERY_COLUMNS]
    rows = loads.groupBy(*cols).agg(F.min("source_file").alias("source_file"))
    return sample_rows(rows, fraction, seed).select(
        "site", F.col("Id").alias("load_id"), F.col("Truck").alias("truck"),
        F.col("Tons").alias("tons"), "source_file")

"""The daily raw-to-staging run: gate and ingest the landed raw files into
the curated zone, then build every dispatch reporting table from the
curated feeds and reload the staging tables.

Reference tables that are not delivered as raw feed files (shift calendar,
code lists, delay codes, units, operators, locations, equipment catalogue)
are read from ``reference_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulkit.operators.feeds import FEED_TABLES
from haulkit.plans.ingest import ingest_raw_slices
from haulkit.plans.publish import dispatch_builders, publish_per_site
from haulkit.settings import DEFAULT_DISPATCH, DispatchSettings
from haulkit.sources.tables import Tables


def curated_tables(spark: SparkSession, reference_dir: str, curated_root: str) -> Tables:
    """Reference tables from ``reference_dir``, feeds from the curated zone."""
    feeds = {table: f"{curated_root}/{table}" for table in FEED_TABLES.values()}
    return Tables(spark, reference_dir, feeds)


def run_raw_to_staging(spark: SparkSession, landing: DataFrame, raw_feeds: dict[str, DataFrame],
                       reference_dir: str, curated_root: str, staging, run_dir: str,
                       settings: DispatchSettings = DEFAULT_DISPATCH) -> tuple[DataFrame, DataFrame]:
    """Ingests, then publishes. Returns the ingest report and the publish report."""
    ingested = ingest_raw_slices(spark, landing, raw_feeds, curated_root, settings.app)
    t = curated_tables(spark, reference_dir, curated_root)
    published = publish_per_site(spark, dispatch_builders(t, settings), staging, run_dir)
    return ingested, published

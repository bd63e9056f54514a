"""Named tables of a tables folder: ``<folder>/<name>.parquet``.

Parquet keeps the schema and lets Catalyst push filters and column pruning
into the scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scans one named table."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).truck_loads``.

    ``datasets`` maps table names to other locations (any Parquet dataset,
    e.g. a curated feed), which are read instead of ``<folder>/<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, tables_dir: str,
                 datasets: dict[str, str] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.datasets = datasets or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name in self.datasets:
            return self.spark.read.parquet(self.datasets[name])
        return read_table(self.spark, self.tables_dir, name)

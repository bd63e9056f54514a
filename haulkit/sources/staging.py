"""Staging tables of the reporting database.

Two targets share one interface:

* ``JdbcStaging`` writes to a relational database over JDBC. A reload
  truncates the table and inserts the new rows, so the table definition
  (types, keys, grants) the database owns is kept.
* ``CatalogStaging`` keeps staging tables as Parquet-backed tables of the
  Spark catalog in a database folder; a reload overwrites the table's rows
  in place and keeps its definition. It needs no database server.

Writes from many executors go straight to the target; nothing passes
through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Scans a whole database table."""
    return spark.read.jdbc(url, table, properties=properties or {})


def overwrite_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Truncates and reloads a database table, keeping its definition."""
    df.write.option("truncate", "true").mode("overwrite").jdbc(url, table, properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, mode: str,
               properties: dict | None = None) -> None:
    """Writes with the caller's save mode (``append``, ``overwrite``, ...)."""
    df.write.mode(mode).jdbc(url, table, properties=properties or {})


class JdbcStaging:
    """Staging tables in a database reached over JDBC."""

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None):
        self.spark, self.url, self.properties = spark, url, properties or {}

    def reload(self, df: DataFrame, table: str) -> None:
        overwrite_jdbc(df, self.url, table, self.properties)

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        write_jdbc(df, self.url, table, mode, self.properties)

    def read(self, table: str) -> DataFrame:
        return read_jdbc(self.spark, self.url, table, self.properties)


class CatalogStaging:
    """Staging tables as Parquet tables of one Spark catalog database."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark, self.database = spark, database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table, self.database)

    def create(self, schema: str, table: str) -> None:
        """Creates an empty table with the given column definitions."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schema}) USING parquet")

    def _insert(self, df: DataFrame, table: str, overwrite: bool) -> None:
        cols = self.spark.table(self.name(table)).columns
        df.select(*cols).write.insertInto(self.name(table), overwrite=overwrite)

    def reload(self, df: DataFrame, table: str) -> None:
        """Replaces the table's rows, keeping the table (created on first use)."""
        if self.exists(table):
            self._insert(df, table, overwrite=True)
        else:
            df.write.format("parquet").saveAsTable(self.name(table))

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        """Writes with the caller's save mode into an existing or new table."""
        if self.exists(table) and mode in ("append", "overwrite"):
            self._insert(df, table, overwrite=(mode == "overwrite"))
        else:
            df.write.format("parquet").mode(mode).saveAsTable(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

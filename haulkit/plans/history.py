"""One-off history exports: Ctrl-A delimited text with a header, one file
per table, landed in the curated zone as all-string tables with lineage.

The files are validated in their own format (a file with no data line is
empty), read with every column as text and the ``\\N`` sentinel kept, and
written under the ``history`` slice, replacing an earlier history load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.functions import site_label
from haulkit.sources.files import CTRL_A, read_delimited

HISTORY_SLICE = "history"


class HistoryError(RuntimeError):
    """Raised when every history file of a load is empty."""


def profile_text_files(spark: SparkSession, files: dict[str, str], sep: str = CTRL_A) -> DataFrame:
    """Data lines of each table's text file: ``(table_name, rows, columns)``."""
    out = None
    for table, path in sorted(files.items()):
        df = read_delimited(spark, path, sep)
        p = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
        out = p if out is None else out.unionByName(p)
    return out


def ingest_history(spark: SparkSession, files: dict[str, str], curated_root: str, site: str,
                   app: str, sep: str = CTRL_A) -> DataFrame:
    """Validates, reads, stamps and lands each table's history file.

    Returns ``table_name, rows, columns`` (columns include the two lineage
    columns), read back from what was written. Raises ``HistoryError`` when
    every file is empty, before anything is written.
    """
    profile = profile_text_files(spark, files, sep).collect()
    if all(r["rows"] == 0 for r in profile):
        raise HistoryError("every history file is empty")
    out = None
    for table, path in sorted(files.items()):
        df = read_delimited(spark, path, sep).withColumns(
            {"Site_Name": site_label(F.lit(site)), "Src_Application": F.lit(app)})
        target = f"{curated_root}/{HISTORY_SLICE}/{table}"
        df.write.mode("overwrite").parquet(target)
        back = spark.read.parquet(target)
        r = back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "rows", F.lit(len(back.columns)).alias("columns"))
        out = r if out is None else out.unionByName(r)
    return out

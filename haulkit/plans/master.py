"""Ingest of the tables that describe units, reasons, codes, shifts, operators and locations.

A site's files are checked together before any of them is written, since its feeds are joined with all
of these tables. A site with an unreadable file fails; the others go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.functions import site_label
from haulkit.settings import DEFAULT_DISPATCH
from haulkit.sources.avro_probe import probe_avro
from haulkit.sources.files import escape_glob, read_avro
from haulkit.sources.landing import landed
from haulkit.sources.parts import PartStore

MASTER_FEEDS = ["StdShifteqmt", "StdShiftaux", "ExtReasons", "Enum", "ShiftInfo", "StdShiftoper", "StdShiftLocations"]


def ingest_master_tables(spark: SparkSession, landing_root: str, curated: PartStore, app: str = DEFAULT_DISPATCH.app) -> DataFrame:
    """Ingests the raw Avro files of ``MASTER_FEEDS`` under ``landing_root``, whatever the case of their names.

    A site fails when one of its files, of whatever table, can't be read or when none has a row. For all others, the rows of each table,
    repeats included, replace the site's earlier ones, all in one step. Returns for each site and table
    ``site``, ``source_table``, ``rows`` written and ``status``, ``ingested`` or ``failed``.
    """
    # A site has a file or two for each of a handful of tables.
    files = landed(probe_avro(spark, landing_root), landing_root).filter("zone = 'raw'").select(
        "site", F.lower("source_table").alias("feed"), "path", "rows", "status").collect()
    sites = sorted({f["site"] for f in files})
    failed = {s for s in sites if any(f["status"] == "Unreadable" for f in files if f["site"] == s) or not any(f["rows"] for f in files if f["site"] == s)}
    tables = {}
    for name in MASTER_FEEDS:
        paths = [escape_glob(f["path"]) for f in files if f["feed"] == name.lower() and f["site"] not in failed]
        if paths:
            rows = landed(read_avro(spark, paths).withColumnRenamed("source_file", "path"), landing_root, kept=["site"])
            tables[name] = rows.withColumns({"Site_Name": site_label("site"), "Src_Application": F.lit(app)})
    good = [s for s in sites if s not in failed]
    if tables:
        curated.replace(tables, F.col("site"), emptied=good)
    written = {(name, r["site"]): r["count"] for name in tables for r in curated.read(name, good).groupBy("site").count().collect()}
    return spark.createDataFrame([(s, name, written.get((name, s), 0), "failed" if s in failed else "ingested") for s in sites for name in MASTER_FEEDS],
                                 "site string, source_table string, rows long, status string")

"""The landing zone on a file system: listing delivered files and scanning
raw feed files.

Files land as ``<zone>/<business_unit>/<site>/<domain>/<system>/<slice>/<name>``
where the slice is ``yyyy/MM/dd`` or ``yyyy/MM/dd/HH`` and a raw name looks
like ``[fms].[StdShiftLoads]_00000042.avro``. The listing is taken with the
``binaryFile`` source without reading file bytes, and parsed with column
expressions, so it is built by executors however many files there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.sources.files import AVRO_FORMAT

_LAYOUT = (r"^(raw|curated)/([^/]+)/([^/]+)/[^/]+/([^/]+)/"
           r"([0-9]{4}/[0-9]{2}/[0-9]{2}(?:/[0-9]{2})?)/([^/]+)$")
_TABLE = r"^\[?[A-Za-z0-9_]+\]?\.\[?([A-Za-z0-9]+)\]?"


def _relative(path_col, root: str):
    """Path below ``root``, decoded, whatever URI scheme the listing used."""
    root = root.rstrip("/").removeprefix("file:")
    decoded = F.url_decode(F.regexp_replace(path_col, r"^file:", ""))
    return F.regexp_replace(decoded, "^" + root.replace(".", r"\.") + "/", "")


def list_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """The landing listing of every file under ``root``: ``file_path``
    (relative to ``root``), ``zone``, ``site``, ``business_unit``,
    ``system``, ``slice``, ``source_table``, ``file_format``, ``size_bytes``
    and ``landed_at`` (the file's modification time).

    Spark's file sources never see files of zero bytes; where those matter
    (zero-byte deliveries are reported as skipped), take the listing from
    the storage system's inventory instead.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select(_relative(F.col("path"), root).alias("file_path"),
                     F.col("length").alias("size_bytes"),
                     F.col("modificationTime").alias("landed_at")))
    p = F.col("file_path")
    return files.filter(p.rlike(_LAYOUT)).select(
        "file_path",
        F.regexp_extract(p, _LAYOUT, 1).alias("zone"),
        F.regexp_extract(p, _LAYOUT, 3).alias("site"),
        F.regexp_extract(p, _LAYOUT, 2).alias("business_unit"),
        F.regexp_extract(p, _LAYOUT, 4).alias("system"),
        F.regexp_extract(p, _LAYOUT, 5).alias("slice"),
        F.regexp_extract(F.regexp_extract(p, _LAYOUT, 6), _TABLE, 1).alias("source_table"),
        F.regexp_extract(p, r"\.([A-Za-z0-9]+)$", 1).alias("file_format"),
        "size_bytes",
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))


def landed(rows: DataFrame, root: str, kept: list[str] | None = None) -> DataFrame:
    """Adds what the ``path`` of each row's file says: ``source_file`` (relative to ``root``), ``zone``, ``site`` and
    ``source_table``; or only ``source_file`` and those ``kept``."""
    p = _relative(F.col("path"), root)
    found = {"zone": F.regexp_extract(p, _LAYOUT, 1), "site": F.regexp_extract(p, _LAYOUT, 3),
             "source_table": F.regexp_extract(F.regexp_extract(p, _LAYOUT, 6), _TABLE, 1)}
    rows = rows.withColumns({"source_file": p} | {k: c for k, c in found.items() if kept is None or k in kept})
    return rows if kept is None else rows.drop("path")


def read_raw_feed(spark: SparkSession, root: str, source_table: str) -> DataFrame | None:
    """All raw Avro files of one feed under ``root/raw``, each row carrying
    the file it came from in ``source_file`` (relative to ``root``), or None
    when the feed has no file."""
    pattern = f"*\\[{source_table}\\]_*.avro"
    try:
        df = (spark.read.format(AVRO_FORMAT).option("recursiveFileLookup", True)
              .option("pathGlobFilter", pattern).load(f"{root.rstrip('/')}/raw"))
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
    return df.withColumn("source_file", _relative(F.col("_metadata.file_path"), root))

"""Ingest of raw extract files, which mix the rows of several sites."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.functions import site_label
from haulkit.operators.cleaning import stamp_lineage_by_row
from haulkit.plans.ingest import IngestError
from haulkit.settings import EXTRACT_APP, EXTRACT_SITES
from haulkit.sources.avro_probe import probe_avro
from haulkit.sources.files import AVRO_FORMAT
from haulkit.sources.parts import PartStore


def ingest_extract_slice(spark: SparkSession, path: str, curated: PartStore, table: str,
                         sites: Iterable[str] = EXTRACT_SITES, app: str = EXTRACT_APP) -> DataFrame:
    """Writes the rows of the Avro files under ``path`` to ``table`` of the curated zone, in place of what ``path`` left earlier, and
    returns them. Each row gets the site that its ``SRC_System`` names, or NULL if that is none of ``sites``.
    Raises ``IngestError`` and writes nothing when a file is unreadable or none has a row."""
    found = {r["status"] for r in probe_avro(spark, path).select("status").distinct().collect()}
    if "Unreadable" in found or "Success" not in found:
        raise IngestError(f"{path} has {'unreadable files' if 'Unreadable' in found else 'no rows'}")
    rows = stamp_lineage_by_row(spark.read.format(AVRO_FORMAT).load(path), "SRC_System", sites, app)
    curated.replace({table: rows.withColumn("Src_Application", site_label(F.lit(app)))}, F.lit(path))
    return curated.read(table, [path])

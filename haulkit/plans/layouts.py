"""Ingest of raw files whose columns differ from site to site into one curated table.

Columns are matched by name, whatever their case and order. A row with a value that its column's
type can't hold goes to quarantine as it came, so that nothing turns into NULL unseen.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulkit.sources.files import AVRO_FORMAT, escape_glob
from haulkit.sources.parts import PartStore

QUARANTINE, LAYOUTS = "quarantine", "layouts"
NULL_TEXT = r"\N"


def _read_as(value: Column, have: T.DataType, want: T.DataType) -> Column:
    """``value`` in the wanted type, NULL where that can't hold it."""
    if have == want:
        return value
    if isinstance(have, T.StringType) and isinstance(want, T.FractionalType):
        # Number parsing would take the unit in "12d" or "12 f" for a type suffix.
        value = F.when(~value.rlike(r"[0-9.]\s*[a-zA-Z]\s*$"), value)
    if isinstance(have, T.FractionalType) and isinstance(want, T.IntegralType):
        value = F.when(value == F.floor(value), value)
    return value.try_cast(want)


def conform_layout(rows: DataFrame, layout: T.StructType) -> DataFrame:
    """The columns of ``layout`` as struct ``row``, and ``unreadable``, the names of columns whose value doesn't fit.

    Columns that ``rows`` lacks are NULL; unknown ones are left out. Where all columns are text, ``\\N`` is NULL."""
    have = {f.name.lower(): f for f in rows.schema if not f.name.startswith("_")}
    text = all(isinstance(f.dataType, T.StringType) for f in have.values())
    values, bad = [], []
    for want in layout:
        found = have.get(want.name.lower())
        if found is None:
            values.append(F.lit(None).cast(want.dataType).alias(want.name))
            continue
        raw = F.col(f"`{found.name}`")
        raw = F.when(raw != NULL_TEXT, raw) if text else raw
        value = _read_as(raw, found.dataType, want.dataType)
        values.append(value.alias(want.name))
        bad.append(F.when(raw.isNotNull() & value.isNull(), F.lit(want.name)))
    return rows.select("*", F.struct(*values).alias("row"), F.array_compact(F.array(*bad)).alias("unreadable"))


def layout_differences(have: T.StructType, want: T.StructType) -> dict[str, list[str]]:
    """Columns that a file lacks, has beyond the layout, or has in another type."""
    old, new = ({f.name.lower(): f for f in s} for s in (have, want))
    return {"missing": [f.name for n, f in new.items() if n not in old], "unknown": [f.name for n, f in old.items() if n not in new],
            "retyped": [f.name for n, f in new.items() if n in old and old[n].dataType != f.dataType]}


def ingest_layouts(spark: SparkSession, files: list[str], layout: T.StructType, curated: PartStore, table: str) -> DataFrame:
    """Reads Avro ``files`` of any layout and returns the rows of ``table`` that they brought, repeats included.

    In one step, three tables of ``curated`` get each file's rows in place of its earlier ones: ``table``; ``quarantine``, with the
    ``_file``, the ``unreadable`` columns and the ``original`` row as JSON; and ``layouts``, with what sets each file's columns apart. Files
    of the same columns are read in one scan."""
    alike = defaultdict(list)
    for file in files:
        alike[spark.read.format(AVRO_FORMAT).load(escape_glob(file)).schema.json()].append(file)
    rows, report = None, []
    for schema, same in alike.items():
        found = T.StructType.fromJson(json.loads(schema))
        report += [(file, *layout_differences(found, layout).values()) for file in same]
        scan = spark.read.format(AVRO_FORMAT).schema(found).load([escape_glob(f) for f in same])
        # Names as they were asked for, since the scan encodes them and adds a scheme.
        names = F.array(*(F.lit(f) for f in same))
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        scan = scan.withColumn("_file", F.filter(names, lambda f: F.endswith(path, F.regexp_replace(f, "^file:/+", "/")))[0])
        part = conform_layout(scan, layout).select("_file", "row", "unreadable", F.to_json(F.struct(*(f"`{f.name}`" for f in found))).alias("original"))
        rows = part if rows is None else rows.union(part)
    if rows is None:
        return spark.createDataFrame([], layout)
    good = rows.filter(F.size("unreadable") == 0).select("row.*", F.col("_file"))
    bad = rows.filter(F.size("unreadable") > 0).select(F.col("_file"), "unreadable", "original")
    differences = spark.createDataFrame(report, "_file string, missing array<string>, unknown array<string>, retyped array<string>")
    curated.replace({table: good, QUARANTINE: bad, LAYOUTS: differences}, F.col("_file"), emptied=files)
    return curated.read(table, files).select(*layout.names)

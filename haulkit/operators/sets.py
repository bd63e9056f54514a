"""Set operations: whole-row dedupe and the union of unit lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe(df: DataFrame) -> DataFrame:
    """Whole-row distinct (partial aggregate on each task, then a final one)."""
    return df.distinct()


def union_units(aux: DataFrame, primary: DataFrame) -> DataFrame:
    """Union-distinct of auxiliary and primary units. Auxiliary rows have no
    unit type of their own and take it from their class name (``Unit``)."""
    cols = ["FieldId", "UnitId", "Unit", "UnitType", "EqmttypeId", "Eqmttype"]
    extra = [c for c in ("site",) if c in aux.columns and c in primary.columns]
    a = aux.withColumn("UnitType", F.col("Unit")).select(*cols, *extra)
    p = primary.select(*cols, *extra)
    return a.unionByName(p).distinct()

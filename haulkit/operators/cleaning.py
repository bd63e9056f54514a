"""Row filters and value clean-ups applied to feeds before they are conformed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from haulkit.functions import lenient_cast, site_label


def stamp_lineage(df: DataFrame, site: str | Column, app: str) -> DataFrame:
    """Adds ``Site_Name`` (the site's label) and ``Src_Application``.

    ``site`` is a literal site code or a column holding it, so one pass can
    stamp rows of many sites.
    """
    site_col = F.lit(site) if isinstance(site, str) else site
    return df.withColumns({"Site_Name": site_label(site_col), "Src_Application": F.lit(app)})


def stamp_lineage_by_row(df: DataFrame, source: str, sites: Iterable[str], app: str) -> DataFrame:
    """Site comes from the row itself: ``source`` when it is exactly one of
    ``sites``, else NULL. The row always stays."""
    c = F.col(source)
    return df.withColumns(
        {"Site_Name": F.when(c.isin(list(sites)), c), "Src_Application": F.lit(app)}
    )


def cast_lenient(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Casts the named columns without failing on bad text (see ``lenient_cast``)."""
    return df.withColumns({n: lenient_cast(n, t) for n, t in types.items()})


def catalogue_for_sites(catalogue: DataFrame, sites: DataFrame) -> DataFrame:
    """Catalogue rows of each site in ``sites`` (a frame with a ``site``
    column): ``upper(SRC_System)`` equals the site's label and ``Plant_No`` is
    set. Rows of other labels are dropped. Adds the ``site`` column."""
    labels = sites.select("site").distinct().withColumn("_label", site_label("site"))
    cat = catalogue.filter(F.col("Plant_No").isNotNull())
    return cat.join(labels, F.upper(cat["SRC_System"]) == labels["_label"], "inner").drop("_label")


def enum_domain(enum: DataFrame, type_id: int) -> DataFrame:
    """One code list of the shared code-list table (19 = status types)."""
    return enum.filter(F.col("EnumTypeId") == F.lit(type_id))


def after_shift(df: DataFrame, cutoffs: Mapping[str, int], site: str = "site",
                shift: str = "ShiftId") -> DataFrame:
    """Per-site shift cutoff: rows of a listed site keep only shifts after its
    cutoff (NULL shifts go too); other sites are untouched."""
    if not cutoffs:
        return df
    keep = None
    for s, cutoff in sorted(cutoffs.items()):
        cond = F.col(site) == F.lit(s)
        keep = (F.when(cond, F.col(shift) > F.lit(cutoff)) if keep is None
                else keep.when(cond, F.col(shift) > F.lit(cutoff)))
    return df.filter(F.coalesce(keep.otherwise(F.lit(True)), F.lit(False)))


def drop_test_units(df: DataFrame, flag: str = "TEST") -> DataFrame:
    """Keeps units whose test flag is exactly ``N``; NULL goes too."""
    return df.filter(F.col(flag) == F.lit("N"))


def drop_placeholders(df: DataFrame, column: str,
                      values: Iterable[str] = ("Not Available", "Not Applicable")) -> DataFrame:
    """Drops rows whose value is NULL or a placeholder."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.isin(list(values)))


def drop_soft_deleted(df: DataFrame, column: str = "deleted_at") -> DataFrame:
    return df.filter(F.col(column).isNull())


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    return df.dropna(subset=list(keys))


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def sentinel_to_null(df: DataFrame, token: str = "\\N") -> DataFrame:
    """A whole-cell ``token`` becomes NULL in every string column."""
    cols = _string_columns(df)
    return df.withColumns({c: F.nullif(F.col(c), F.lit(token)) for c in cols}) if cols else df


def blank_to_token(df: DataFrame, token: str = "NULL") -> DataFrame:
    """``''`` becomes the text ``token`` (not a NULL) in every string column."""
    cols = _string_columns(df)
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(""), F.lit(token)).otherwise(F.col(c)) for c in cols}
    ) if cols else df


def distinct_rows(df: DataFrame, ignore: Iterable[str] = ("source_file",)) -> DataFrame:
    """Rows equal in every column except the delivery columns count once."""
    keep = [c for c in df.columns if c not in set(ignore)]
    return df.select(*keep).distinct()

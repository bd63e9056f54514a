"""The daily run of one site: check a slice, replace its curated rows, reload the site's reporting tables."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.functions import site_label
from haulkit.operators.feeds import FEED_TABLES
from haulkit.plans.publish import dispatch_builders, publish_per_site, site_code_of_label
from haulkit.plans.quality import raw_files
from haulkit.settings import DEFAULT_DISPATCH, DispatchSettings, new_run_dir
from haulkit.sources.files import curated_path_of
from haulkit.sources.parts import PartStore
from haulkit.sources.tables import Tables

REPORT = "staging_table string, rows long, status string"
#: Tables that are reloaded whole with each slice, for the site's rows.
MASTER_TABLES = ("fleet_units", "shift_calendar", "delay_codes", "code_lists", "operators", "dig_locations")


def slice_rows(tables: Tables, site: str, slice_: str) -> dict[str, DataFrame]:
    """The feed rows that the raw files of one slice brought. Few files make a slice, so their
    names go into the scan's filter, and other slices aren't read."""
    files = raw_files(tables.landing_files).filter((F.col("site") == site) & (F.col("slice") == slice_))
    names: dict[str, list[str]] = {}
    for row in files.select("source_table", "file_path").collect():
        names.setdefault(row["source_table"], []).append(row["file_path"])
    return {table: tables.get(table).filter(F.col("source_file").isin(*names.get(feed, []))) for feed, table in FEED_TABLES.items()}


def run_site_slice(spark: SparkSession, tables: Tables, site: str, slice_: str, curated: PartStore, staging,
                   settings: DispatchSettings = DEFAULT_DISPATCH) -> DataFrame:
    """Runs one slice of one site and returns ``staging_table``, ``rows`` and ``status``.

    When the slice has no file or only empty ones, nothing is written and no rows return. Otherwise the
    rows of all four feeds replace what the slice left in ``curated`` earlier, in one step, so that files that
    are empty or gone by now leave nothing behind. The staging tables then get this slice's feed rows and the site's
    other tables. Good tables are written even when one fails; then ``PublishError`` is raised.
    """
    feeds = slice_rows(tables, site, slice_)
    if all(rows.isEmpty() for rows in feeds.values()):
        return spark.createDataFrame([], REPORT)
    part = f"{site}/{slice_}"
    curated.replace({name: rows.withColumns({"curated_path": curated_path_of("source_file"), "Site_Name": site_label("site"),
                                             "Src_Application": F.lit(settings.app)}) for name, rows in feeds.items()},
                    F.lit(part), emptied=[part])
    own = {name: tables.get(name).filter(F.col("site") == site) for name in MASTER_TABLES}
    own |= {name: curated.read(name, [part]).select(*rows.columns) for name, rows in feeds.items()}
    built = dispatch_builders(SimpleNamespace(**own, equipment_catalogue=tables.equipment_catalogue), settings)
    # The catalogue lists units of every site.
    only = {name: lambda build=build: build().filter(site_code_of_label(F.col("Site_Name")) == site) for name, build in built.items()}
    return publish_per_site(spark, only, staging, new_run_dir(spark, "site-slice")).select("staging_table", "rows", "status")

"""Publishing reporting tables to per-site staging tables.

Each reporting table is built once for every site and written once to a
run folder partitioned by site, which cuts the lineage so that no table is
recomputed per site. Every site's slice is then read back (partition
pruning reads only that site's files) and reloaded into its staging table;
independent reloads run concurrently.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.operators import dispatch as d
from haulkit.settings import DEFAULT_DISPATCH, new_run_dir
from haulkit.sources.tables import Tables

log = logging.getLogger(__name__)

_SITE = "_site"

REPORT_SCHEMA = "staging_table string, site string, rows long, status string"


class PublishError(RuntimeError):
    """A publish run that wrote what it could and then failed. ``report``
    lists every staging table with its status."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def site_code_of_label(label):
    return F.lower(F.translate(label, " ", "_"))


def publish_per_site(spark: SparkSession, builders: dict[str, Callable[[], DataFrame]],
                     staging, run_dir: str, prefix: str = "stg_",
                     label_column: str = "Site_Name", threads: int = 8) -> DataFrame:
    """Builds each table, splits it by site and reloads
    ``prefix + site + '_' + name`` for every site.

    A table that fails to build or write is reported ``failed`` and the
    others are still written; then ``PublishError`` is raised. A table that
    fails to build is reported for every site of the others, and errors are
    logged. Returns the report ``staging_table, site, rows, status``.
    """
    results: list[tuple[str, str | None, int, str]] = []
    staged: dict[str, DataFrame] = {}
    broken: list[str] = []
    for name, build in builders.items():
        try:
            df = build().withColumn(_SITE, site_code_of_label(F.col(label_column)))
            path = f"{run_dir}/{name}"
            df.write.mode("overwrite").partitionBy(_SITE).parquet(path)
            staged[name] = spark.read.schema(df.schema).parquet(path)  # also where no site has rows
        except Exception:
            log.exception("table %s failed to build", name)
            broken.append(name)

    # Every site seen in any table gets every table, empty where it has no rows.
    counts = {name: {r[_SITE]: r["count"] for r in df.groupBy(_SITE).count().collect()}
              for name, df in staged.items()}
    sites = sorted({s for c in counts.values() for s in c if s is not None})
    for name in broken:
        results += [(f"{prefix}{site}_{name}", site, 0, "failed") for site in sites]
    if broken and not sites:
        results += [(f"{prefix}{name}", None, 0, "failed") for name in broken]
    jobs = []
    for name, df in staged.items():
        for site in sites:
            jobs.append((name, site, counts[name].get(site, 0),
                         df.filter(F.col(_SITE) == site).drop(_SITE)))

    def reload(job):
        name, site, rows, df = job
        table = f"{prefix}{site}_{name}"
        try:
            staging.reload(df, table)
            return table, site, rows, "written"
        except Exception:
            log.exception("staging table %s failed to load", table)
            return table, site, rows, "failed"

    with ThreadPoolExecutor(max_workers=threads) as pool:
        results.extend(pool.map(reload, jobs))
    report = spark.createDataFrame(results, REPORT_SCHEMA)
    if any(r[3] == "failed" for r in results):
        raise PublishError("some staging tables failed", report)
    return report


def publish_all_or_nothing(spark: SparkSession, builders: dict[str, Callable[[], DataFrame]],
                           staging, prefix: str) -> DataFrame:
    """Computes every table into a run folder first, so that one that fails,
    also while it runs, leaves all staging tables as they were; then reloads
    ``prefix + name`` for each. Returns ``staging_table, rows, status``."""
    built, run_dir = {}, new_run_dir(spark, "publish")
    for name, build in builders.items():
        try:
            df = build()
            df.write.parquet(f"{run_dir}/{name}")
            built[name] = spark.read.schema(df.schema).parquet(f"{run_dir}/{name}")
        except Exception as e:
            raise PublishError(f"table {name} failed to build; nothing written",
                               spark.createDataFrame([], "staging_table string, rows long, "
                                                         "status string")) from e
    results = []
    for name, df in built.items():
        table = f"{prefix}{name}"
        staging.reload(df, table)
        rows = staging.read(table).count()
        results.append((table, rows, "written"))
    return spark.createDataFrame(results, "staging_table string, rows long, status string")


def dispatch_builders(t: Tables, settings=DEFAULT_DISPATCH) -> dict:
    """Builders of the eleven dispatch tables; truck dumps use this run's
    equipment register."""
    def equipment():
        return d.dispatch_equipment(t.fleet_units, t.equipment_catalogue, settings)
    return {
        "Equipment": equipment,
        "Equipment_Status": lambda: d.dispatch_equipment_status(t.status_events,
                                                                t.shift_calendar, settings),
        "Delay_Reason": lambda: d.dispatch_delay_reasons(t.delay_codes, t.code_lists, settings),
        "Shovel_Buckets": lambda: d.dispatch_shovel_buckets(t.bucket_loads, settings),
        "Material": lambda: d.dispatch_material(t.code_lists, settings),
        "Truck_Loads": lambda: d.dispatch_truck_loads(t.truck_loads, t.shift_calendar, settings),
        "Truck_Dumps": lambda: d.dispatch_truck_dumps(
            t.truck_dumps, t.shift_calendar, t.dig_locations, t.operators, equipment(),
            t.code_lists, settings),
        "Enum": lambda: d.dispatch_enum(t.code_lists, settings),
        "Shift_Info": lambda: d.dispatch_shift_info(t.shift_calendar, settings),
        "person": lambda: d.dispatch_person(t.operators, settings),
        "enum_crew": lambda: d.dispatch_crew(t.code_lists, settings),
    }

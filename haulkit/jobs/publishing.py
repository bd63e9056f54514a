"""Publishing jobs: the dispatch reporting tables of every site reloaded
into per-site staging tables, and dumps enriched from a staged register.

Staging tables live in a catalog database in a fresh run folder under the
shared checkpoint folder; a deployment passes a ``JdbcStaging`` instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from haulkit.jobs import dispatch as dispatch_sql
from haulkit.operators import dispatch as d
from haulkit.operators.feeds import FEED_TABLES
from haulkit.plans import site_slice
from haulkit.plans.publish import dispatch_builders, publish_per_site
from haulkit.settings import curated_root, new_run_dir
from haulkit.sources.parts import PartStore
from haulkit.sources.staging import CatalogStaging
from haulkit.sources.tables import Tables

# Staging table name of each dispatch reporting table (after the site prefix).
DISPATCH_STAGING_NAMES = ["Equipment", "Equipment_Status", "Delay_Reason", "Shovel_Buckets",
                          "Material", "Truck_Loads", "Truck_Dumps", "Enum", "Shift_Info",
                          "person", "enum_crew"]


def run_staging(spark: SparkSession, name: str) -> CatalogStaging:
    """A fresh staging database for one run."""
    return CatalogStaging(spark, f"{name}_{uuid.uuid4().hex[:10]}", new_run_dir(spark, name))


def publish_dispatch_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    staging = run_staging(spark, "dispatch_staging")
    return publish_per_site(spark, dispatch_builders(t), staging,
                            new_run_dir(spark, "dispatch-publish"))


def run_site_slice(spark: SparkSession, tables_dir: str, site: str = "north_pit", slice_: str = "2018/01/15") -> DataFrame:
    """The daily run of one site, from its raw files to its staging tables."""
    return site_slice.run_site_slice(spark, Tables(spark, tables_dir), site, slice_, PartStore(spark, curated_root(spark, "slices")),
                                     run_staging(spark, "site_slice_staging"))


def staged_equipment_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truck dumps whose master plant numbers come from the equipment
    register already staged in the reporting database."""
    t = Tables(spark, tables_dir)
    staging = run_staging(spark, "equipment_staging")
    staging.reload(d.dispatch_equipment(t.fleet_units, t.equipment_catalogue), "stg_Equipment")
    return d.dispatch_truck_dumps(t.truck_dumps, t.shift_calendar, t.dig_locations, t.operators,
                                  staging.read("stg_Equipment"), t.code_lists)


_DISPATCH_SQL = {
    "Equipment": dispatch_sql.EQUIPMENT_REGISTER_SQL,
    "Equipment_Status": dispatch_sql.EQUIPMENT_STATUS_SQL,
    "Delay_Reason": dispatch_sql.DELAY_REASONS_SQL,
    "Shovel_Buckets": dispatch_sql.SHOVEL_BUCKETS_SQL,
    "Material": dispatch_sql.MATERIAL_SQL,
    "Truck_Loads": dispatch_sql.TRUCK_LOADS_SQL,
    "Truck_Dumps": dispatch_sql.TRUCK_DUMPS_SQL,
    "Enum": dispatch_sql.ENUM_SQL,
    "Shift_Info": dispatch_sql.SHIFT_INFO_SQL,
    "person": dispatch_sql.PERSON_SQL,
    "enum_crew": dispatch_sql.CREW_SQL,
}

# One report row per site and staging table, with the rows of that site's table.
PUBLISH_DISPATCH_SITES_SQL = "WITH sites AS (" + "\nUNION\n".join(
    f"SELECT DISTINCT lower(replace(Site_Name, ' ', '_')) AS site FROM ({sql})"
    for sql in _DISPATCH_SQL.values()) + ")\n" + "\nUNION ALL\n".join(
    f"SELECT 'stg_' || s.site || '_{name}' AS staging_table, s.site, coalesce(c.n, 0) AS rows, "
    f"'written' AS status FROM sites s LEFT JOIN (SELECT lower(replace(Site_Name, ' ', '_')) "
    f"AS site, count(*) AS n FROM ({sql}) GROUP BY ALL) c ON c.site = s.site"
    for name, sql in _DISPATCH_SQL.items())

_FEEDS_OF_SLICE = ",\n".join(
    f"{table} AS (SELECT r.* FROM main.{table} r JOIN landing_files f ON f.file_path = r.source_file "
    f"WHERE f.zone = 'raw' AND f.site = 'north_pit' AND f.slice = '2018/01/15' AND f.source_table = '{feed}')"
    for feed, table in FEED_TABLES.items())
RUN_SITE_SLICE_SQL = f"""
WITH {_FEEDS_OF_SLICE}
SELECT staging_table, rows, status FROM ({PUBLISH_DISPATCH_SITES_SQL}) WHERE site = 'north_pit'
"""

"""Laws the reporting tables obey, checked on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from haulkit.operators import dispatch as d
from haulkit.operators.history import dispatch_history
from haulkit.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_deliveries_change_nothing(tables):
    loads, shifts = tables.truck_loads, tables.shift_calendar
    once = d.dispatch_truck_loads(loads, shifts)
    twice = d.dispatch_truck_loads(loads.unionByName(loads), shifts)
    assert same_rows(once, twice)


def test_equipment_register_loses_no_key(tables):
    reg = d.dispatch_equipment(tables.fleet_units, tables.equipment_catalogue)
    units = tables.fleet_units.select("site", "FieldId").distinct()
    seen = reg.select(F.lower(F.translate("Site_Name", " ", "_")).alias("site"),
                      F.col("Field_Id").alias("FieldId")).filter("FieldId IS NOT NULL")
    assert units.exceptAll(seen.distinct()).count() == 0


def test_history_matches_live_tables_on_one_site(spark, tables):
    site = "red_hill"

    def as_text(df):
        return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("\\N")).alias(c)
                           for c in df.columns])

    names = ["fleet_units", "equipment_catalogue", "status_events", "shift_calendar",
             "delay_codes", "code_lists", "bucket_loads", "truck_loads", "truck_dumps",
             "operators", "dig_locations"]
    live = {n: (tables.get(n) if n == "equipment_catalogue"
                else tables.get(n).filter(F.col("site") == site)) for n in names}
    history = dispatch_history({n: as_text(df) for n, df in live.items()})
    loads = d.dispatch_truck_loads(live["truck_loads"], live["shift_calendar"]).drop("Crew_Name")
    assert same_rows(history["Truck_Loads"], loads)
    assert same_rows(history["Enum"], d.dispatch_enum(live["code_lists"]))
    equipment = d.dispatch_equipment(live["fleet_units"], live["equipment_catalogue"])
    dumps = d.dispatch_truck_dumps(live["truck_dumps"], live["shift_calendar"],
                                   live["dig_locations"], live["operators"], equipment,
                                   live["code_lists"])
    assert same_rows(history["Truck_Dumps"], dumps)

from datetime import date

import pytest
from pyspark.sql import functions as F

from haulkit.jobs import fleet
from haulkit.operators import utilisation
from tests.oracle import assert_same

NAMES = [
    "haul_cycles", "shift_production", "shovel_productivity", "operator_ranking",
    "crew_comparison", "truck_haul_distance", "daily_material_movement", "queue_by_shovel_hour",
    "overloaded_loads", "bucket_passes", "unit_time_model", "status_interval_gaps",
    "downtime_episodes", "delay_pareto", "status_with_reason_names", "load_status_asof",
    "inactive_units_reporting", "orphan_loads_dumps", "duplicate_rows_report",
    "late_rows_report", "catalogue_match_summary", "shift_calendar_coverage",
    "crew_attribution_check", "numeric_code_check", "payload_compliance",
    "material_reconciliation", "unit_reliability", "group_monthly_production", "shift_handover_gaps",
    "shovel_queue_peaks", "cycle_downtime_hours", "site_availability", "truck_day_activities", "model_benchmark", "ore_grade_by_destination",
]


@pytest.mark.parametrize("name", NAMES)
def test_fleet_matches_sql(spark, sf001, name):
    df = getattr(fleet, name)(spark, sf001)
    assert assert_same(df, sf001, getattr(fleet, name.upper() + "_SQL")) > 0


def test_every_recorded_truck_day_adds_up(spark, sf001):
    days = fleet.truck_day_activities(spark, sf001).groupBy("site", "truck", "day").agg(F.sum("seconds").alias("s"))
    assert days.filter(F.abs(F.col("s") - 86400) > 1e-6).isEmpty() and not days.isEmpty()


def test_availability_covers_the_time_model(spark, sf001):
    parts = [f"{c}_seconds" for c in ("operating", "delay", "standby", "down", "unmapped")]
    total = fleet.site_availability(spark, sf001).select(F.expr(" + ".join(parts)).alias("s")).agg(F.sum("s")).first()[0]
    assert total == fleet.unit_time_model(spark, sf001).agg(F.sum("seconds")).first()[0]


def test_idle_cost_takes_the_price_of_the_day(spark):
    day = lambda unit, d, delay, standby=0: ("s", unit, date(2018, 1, d), delay, standby)
    days = spark.createDataFrame([day("t1", 1, 3600), day("t1", 2, 1800, 1800), day("t1", 3, 0), day("x", 2, 7200), day(None, 2, 3600), day("early", 1, 3600)],
                                 "site string, equipment string, day date, delay_seconds long, standby_seconds long")
    # t1 is listed twice and under two types; the auxiliary unit's type stands in another column.
    units = spark.createDataFrame([("s", "t1", "u", "Truck", "truck")] * 2 + [("s", "t1", "u", "Cheap", "truck"), ("s", "early", "Dozer", "Truck", "auxiliary")],
                                  "site string, FieldId string, Unit string, UnitType string, unit_class string")
    prices = spark.createDataFrame([("Truck", date(2017, 1, 1), 100.0), ("Truck", date(2018, 1, 2), 200.0), ("Cheap", date(2017, 1, 1), 1.0), ("Dozer", date(2018, 1, 2), 50.0)],
                                   "unit_type string, valid_from date, price double")
    got = {r["equipment"]: tuple(r)[3:] for r in utilisation.fleet_idle_cost(days, units, prices).collect()}
    assert got == {"t1": (2.0, 300.0, 0.0), "x": (2.0, 0.0, 2.0), None: (1.0, 0.0, 1.0), "early": (1.0, 0.0, 1.0)}

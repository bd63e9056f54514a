import math
import os

import pytest
from pyspark.sql import functions as F

from haulkit.jobs import fleet, insights
from haulkit.operators import breakdown_risk
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", ["truck_chain_order", "approx_top_delay_comments"])
def test_insight_matches_sql(spark, sf001, name):
    df = getattr(insights, name)(spark, sf001)
    assert assert_same(df, sf001, getattr(insights, name.upper() + "_SQL")) > 0


def test_cycle_quantiles_within_rank_error(spark, sf001):
    got = {r["site"]: r for r in insights.approx_cycle_time_quantiles(spark, sf001).collect()}
    sql = fleet.HAUL_CYCLES_SQL
    _, rows = duck(sf001, f"SELECT site, cycle_seconds FROM ({sql}) WHERE cycle_seconds IS NOT NULL")
    by_site = {}
    for site, v in rows:
        by_site.setdefault(site, []).append(v)
    assert set(by_site) == set(got)
    for site, values in by_site.items():
        values.sort()
        n = len(values)
        assert got[site]["cycles"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            share = sum(1 for v in values if v <= got[site][col]) / n
            assert abs(share - q) <= 0.01 + 1.0 / n, (site, col, share)


def test_distinct_operators_within_five_percent(spark, sf001):
    got = {(r["site"], r["month"]): r["operators"]
           for r in insights.approx_distinct_operators(spark, sf001).collect()}
    _, rows = duck(sf001, """SELECT site, strftime(TRY_CAST(FullTimestamp AS TIMESTAMP), '%Y-%m'),
        count(DISTINCT TruckOperId) FROM truck_loads
        WHERE TRY_CAST(FullTimestamp AS TIMESTAMP) IS NOT NULL AND TruckOperId IS NOT NULL
        GROUP BY ALL""")
    want = {(s, m): n for s, m, n in rows}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_sample_laws(spark, sf001):
    a = insights.sample_loads_for_audit(spark, sf001, 0.1, 7)
    b = insights.sample_loads_for_audit(spark, sf001, 0.1, 7)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb
    assert len(set(ra)) == len(ra)
    loads = spark.read.parquet(f"{sf001}/truck_loads.parquet")
    inputs = loads.select("site", F.col("Id").alias("load_id"), F.col("Truck").alias("truck"),
                          F.col("Tons").alias("tons"), "source_file")
    assert a.exceptAll(inputs).count() == 0
    _, rows = duck(sf001, "SELECT site, count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) "
                          "FROM truck_loads) GROUP BY site")
    kept = {r["site"]: r["count"] for r in a.groupBy("site").count().collect()}
    for site, n in rows:
        p = 0.1
        assert abs(kept.get(site, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_payload_model_beats_mean(spark, sf001):
    rows = insights.payload_model(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["test_rows"] > 0
        assert r["rmse"] <= r["baseline_rmse"]


def test_breakdown_risk_uses_earlier_days_only(spark):
    at = lambda d, s, unit="u": ("s", unit, None, 86400 * (17532 + d), s)  # days after 2018-01-01
    events = [at(0, "Ready"), at(1, "Down"), at(1, "Ready"), at(3, "Down"), at(3, "Down"), at(2, "Ready", "new"), at(0, "Down", None)]
    make = lambda rows: breakdown_risk.unit_days(spark.createDataFrame(rows, "site string, Eqmt string, AuxEqmt string, Timestamp long, Status string"), "2018-01-02", "2018-01-05")
    days = {(r["equipment"], r["day"].day): r for r in make(events).collect()}
    assert {k: r["outcome"] for k, r in days.items()} == {("u", 2): 1, ("u", 3): 0, ("u", 4): 1, ("u", 5): 0, ("new", 4): 0, ("new", 5): 0}
    assert days["u", 4]["week"] == pytest.approx(1 / 3) and days["u", 3]["yesterday"] == 1
    # Events of the day itself leave its signs as they were.
    again = {(r["equipment"], r["day"].day): r for r in make(events[:3] + events[5:]).collect()}
    assert [again["u", 4][c] for c in breakdown_risk.SIGNS] == [days["u", 4][c] for c in breakdown_risk.SIGNS]


def test_breakdown_risk_beats_the_usual_rate(spark):
    found = insights.breakdown_risk_model(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).collect()
    judged = [r for r in found if min(r["breakdowns"], r["test_cases"] - r["breakdowns"]) >= 300]
    assert judged and all(r["error"] < r["base_error"] for r in judged)

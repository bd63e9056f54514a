from datetime import date

import pytest
from pyspark.sql import functions as F
from haulkit.sources.tables import Tables
from tests.oracle import assert_same


def test_publish_dispatch_matches_sql(spark, sf001):
    from haulkit.jobs import publishing
    df = publishing.publish_dispatch_sites(spark, sf001)
    assert assert_same(df, sf001, publishing.PUBLISH_DISPATCH_SITES_SQL) == 55


def test_staged_lookup_equals_direct(spark, sf0001):
    from haulkit.jobs import dispatch, publishing
    staged = publishing.staged_equipment_lookup(spark, sf0001)
    direct = dispatch.dispatch_truck_dumps(spark, sf0001)
    assert staged.exceptAll(direct).count() == 0 and direct.exceptAll(staged).count() == 0


def test_upsert_in_batches_equals_one_batch_and_rerun_is_stable(spark, sf0001, scratch):
    from haulkit.plans import upsert
    t = Tables(spark, sf0001)
    loads, landing = t.truck_loads, t.landing_files
    # Keys whose winning delivery holds two different rows are left open.
    open_keys = (loads.distinct().groupBy("site", "Id", "source_file").count()
                 .filter("count > 1").select("site", "Id"))

    def settled(df):
        return sorted(map(tuple, df.join(open_keys, ["site", "Id"], "left_anti").collect()),
                      key=repr)

    one = upsert.upsert(spark, f"{scratch}/one", loads, landing, ["site", "Id"])
    assert one.select("site", "Id").distinct().count() == one.count()
    expected = settled(one)
    first = loads.filter(F.col("ShiftId") % 2 == 0)
    second = loads.filter((F.col("ShiftId") % 2 != 0) | F.col("ShiftId").isNull())
    upsert.upsert(spark, f"{scratch}/two", first, landing, ["site", "Id"])
    assert settled(upsert.upsert(spark, f"{scratch}/two", second, landing, ["site", "Id"])) \
        == expected
    assert settled(upsert.upsert(spark, f"{scratch}/two", loads, landing, ["site", "Id"])) \
        == expected


def test_publish_writes_good_tables_then_fails(spark, scratch):
    from haulkit.plans.publish import PublishError, publish_all_or_nothing, publish_per_site
    from haulkit.sources.staging import CatalogStaging
    staging = CatalogStaging(spark, "publish_fail_db", f"{scratch}/db")
    good = spark.createDataFrame([("NORTH PIT", 1), ("RED HILL", 2)], "Site_Name string, v long")

    def broken():
        return good.select("no_such_column")

    with pytest.raises(PublishError) as err:
        publish_per_site(spark, {"Good": lambda: good, "Bad": broken}, staging, f"{scratch}/run")
    report = {(r["staging_table"], r["status"]) for r in err.value.report.collect()}
    assert ("stg_red_hill_Bad", "failed") in report
    assert ("stg_north_pit_Good", "written") in report and ("stg_north_pit_Bad", "failed") in report
    assert staging.read("stg_red_hill_Good").count() == 1

    with pytest.raises(PublishError):
        publish_all_or_nothing(spark, {"a": lambda: good, "b": broken}, staging, "stg_x_")
    assert not staging.exists("stg_x_a")

    # This one builds, and fails only when it runs.
    late = good.withColumn("v", F.raise_error(F.lit("late")).cast("long"))
    with pytest.raises(PublishError):
        publish_all_or_nothing(spark, {"a": lambda: good, "b": lambda: late}, staging, "stg_x_")
    assert not staging.exists("stg_x_a")


def _one_feed(spark, rows):
    """Two landed files, their listing and the rows they hold; invented for the test."""
    files = spark.createDataFrame(
        [(f"raw/s/{f}.avro", "StdShiftLoads", 10, "north_pit", "2018/01/01") for f in "ab"],
        "file_path string, source_table string, size_bytes long, site string, slice string")
    loads = spark.createDataFrame([("north_pit", i, f"raw/s/{f}.avro") for i, f in rows],
                                  "site string, Id long, source_file string")
    return files, loads

"""Tables kept in parts, and the jobs that build on them."""

import pytest

from haulkit.jobs import publishing
from haulkit.plans.site_slice import run_site_slice
from haulkit.sources.tables import Tables
from haulkit.streaming import continuous
from tests.oracle import assert_same


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def table(spark, *values):
    return spark.createDataFrame(list(values), "k string, v int")


def test_site_slice_matches_sql(spark, sf001):
    assert_same(publishing.run_site_slice(spark, sf001), sf001, publishing.RUN_SITE_SLICE_SQL)


def test_totals_of_a_stream_keep_their_state_on_disk(spark, scratch):
    schema = "Id long, Timestamp long, Duration long, Eqmt string, AuxEqmt string, Status string, site string, source_file string"
    before = spark.conf.get(continuous.STATE_STORE, None)
    for i, ids in enumerate([(1, 2), (2, 3)]):
        spark.createDataFrame([(k, 100, 10, "T1", None, "Down", "s", f"file {i}") for k in ids], schema).coalesce(1).write.parquet(f"{scratch}/events/{i}")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/events/*")
        query = continuous.publish_complete(continuous.unit_downtime_totals(stream), f"{scratch}/totals", f"{scratch}/checkpoint")
        query.awaitTermination()
        kept = [p for p in query.recentProgress if p["stateOperators"]]
        assert kept and all(any(m.startswith("rocksdb") for m in o["customMetrics"]) for p in kept for o in p["stateOperators"])
    assert rows(spark.read.parquet(f"{scratch}/totals")) == [("s", "T1", "Down", 30, 3)]
    assert spark.conf.get(continuous.STATE_STORE, None) == before

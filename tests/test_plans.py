"""Physical plans: no Python evaluation, no cartesian products, and filters
that reach the scans."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from haulkit.jobs import dispatch, fleet
from haulkit.operators.cleaning import after_shift
from haulkit.sources.tables import Tables

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
JOBS = ([(dispatch, n) for n in dir(dispatch) if n.startswith("dispatch_")]
        + [(fleet, n) for n in fleet.__dict__ if not n.startswith("_") and callable(getattr(fleet, n))
           and getattr(getattr(fleet, n), "__module__", "") == fleet.__name__])


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_stays_in_the_jvm(spark, sf0001, module, name):
    plan = plan_of(getattr(module, name)(spark, sf0001))
    assert not [b for b in BANNED if b in plan]


def test_site_cutoff_filter_reaches_scan(spark, sf0001):
    loads = Tables(spark, sf0001).truck_loads
    df = after_shift(loads, {"granite_ridge": 171231003}).filter(F.col("site") == "granite_ridge")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(site), EqualTo(site,granite_ridge)" in plan.replace("\n", " ")


def test_projection_prunes_columns(spark, sf0001):
    df = fleet.orphan_loads_dumps(spark, sf0001)
    plan = plan_of(df)
    assert "ReadSchema: struct<Id:bigint,site:string>" in plan

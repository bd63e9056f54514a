"""Compares a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["status_events", "truck_loads", "truck_dumps", "bucket_loads", "landing_files",
          "shift_calendar", "code_lists", "delay_codes", "fleet_units", "operators",
          "dig_locations", "equipment_catalogue", "shift_log", "site_lists", "cycle_hauls", "cycle_status"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _loose(row):
    return tuple((0, "") if v is None else (1, f"{v:.4g}") if isinstance(v, float) else (1, str(v))
                 for v in row)


def _close(x, y):
    return len(x) == len(y) and all(
        (a == b) or (isinstance(a, float) and isinstance(b, float)
                     and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9))
        for a, b in zip(x, y))


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str, check_names: bool = True):
    cols, expected = duck(tables_dir, sql)
    if check_names:
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = Counter(rows_of(df))
    want = Counter(tuple(_norm(x) for x in r) for r in expected)
    missing = want - got
    extra = got - want
    if missing and sum(missing.values()) == sum(extra.values()):
        # Floating sums may differ in the last digits with summation order.
        a, b = sorted(missing.elements(), key=_loose), sorted(extra.elements(), key=_loose)
        if all(_close(x, y) for x, y in zip(a, b)):
            missing, extra = Counter(), Counter()
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
    return len(expected)

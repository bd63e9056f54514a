"""Join helpers for feeds and their lookups.

Every feed id is per site, so each join carries ``site`` in its key. No
join forces a strategy: lookups are small dimension tables that the planner
broadcasts when their estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution re-plans
with the real size at run time); anything larger falls back to a
sort-merge join on the composite key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key(fact: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for left, right in pairs:
        c = fact[left] == dim[right]
        cond = c if cond is None else cond & c
    return cond


def lookup(fact: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]],
           cols: dict[str, str], how: str = "left") -> DataFrame:
    """Optional (``left``) or mandatory (``inner``) enrichment by key.

    ``on`` pairs fact columns with dimension columns; ``cols`` maps dimension
    columns to the names they take in the result. Only the key and the
    requested columns of the dimension are read. Several matches give
    several rows; NULL keys never match.
    """
    right_keys = [r for _, r in on]
    d = dim.select(*[F.col(r).alias(f"_k{i}") for i, r in enumerate(right_keys)],
                   *[F.col(src).alias(dst) for src, dst in cols.items()])
    pairs = [(left, f"_k{i}") for i, (left, _) in enumerate(on)]
    out = fact.join(d, _key(fact, d, pairs), how)
    return out.drop(*[f"_k{i}" for i in range(len(on))])


def lookup_by_label(fact: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]],
                    cols: dict[str, str]) -> DataFrame:
    """Finds a code from its exact description text (case and spaces
    matter; NULL matches nothing)."""
    return lookup(fact, dim, on, cols, how="left")


def star_join(fact: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[tuple[str, str]],
                                                          dict[str, str], str]]) -> DataFrame:
    """Chains lookups ``(dim, on, cols, how)``. Inner (mandatory) lookups are
    applied first, since they can only shrink the fact side and outer joins
    are not reordered by the optimizer."""
    ordered = sorted(lookups, key=lambda x: 0 if x[3] == "inner" else 1)
    out = fact
    for dim, on, cols, how in ordered:
        out = lookup(out, dim, on, cols, how)
    return out


def lookup_staged(fact: DataFrame, staging, table: str, on: Sequence[tuple[str, str]],
                  cols: dict[str, str]) -> DataFrame:
    """Optional enrichment from a table of the reporting database (any
    staging target with ``read``)."""
    return lookup(fact, staging.read(table), on, cols, how="left")


def require_lookup(fact: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]],
                   cols: dict[str, str]) -> DataFrame:
    """Mandatory enrichment: facts without a match are dropped."""
    return lookup(fact, dim, on, cols, how="inner")


def lookup_roles(fact: DataFrame, dim: DataFrame, roles: dict[str, tuple[str, str]],
                 site: str | None = "site") -> DataFrame:
    """Joins one dimension once per role, e.g. as hauler and as loader.

    ``roles`` maps a fact key column to ``(dimension key, output column)``;
    the output column holds the matched dimension key, or NULL.
    """
    out = fact
    for fact_key, (dim_key, out_col) in roles.items():
        keys = [site] if site else []
        d = dim.select(*keys, F.col(dim_key).alias(out_col))
        on = [(k, k) for k in keys] + [(fact_key, out_col)]
        out = lookup(out, d, on, {out_col: out_col})
    return out


def reconcile_master(observed: DataFrame, master: DataFrame, observed_key: str,
                     master_key: str, site: str = "site") -> DataFrame:
    """Full outer join of observed units against master rows: matched,
    observed-only and master-only rows all stay. Only the master key is
    trimmed for matching; both keys are kept as they were.

    ``master`` must carry the site code in ``_msite`` and ``observed`` in
    ``site``; the result has ``site`` filled from whichever side matched.
    """
    cond = (observed[site] == master["_msite"]) & (
        observed[observed_key] == F.trim(master[master_key]))
    joined = observed.join(master, cond, "full")
    return joined.withColumn(site, F.coalesce(observed[site], master["_msite"])).drop("_msite")

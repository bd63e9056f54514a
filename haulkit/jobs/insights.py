"""Approximate summaries, samples, chain ordering and the payload model,
run over a folder of curated feeds."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.operators import breakdown_risk, chains, estimates, haul_time, payload
from haulkit.settings import checkpoint_root, curated_root
from haulkit.sources.tables import Tables


def truck_chain_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return chains.truck_chain_order(spark, t.truck_loads, t.truck_dumps)


def approx_cycle_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return estimates.approx_cycle_time_quantiles(t.truck_loads, t.truck_dumps)


def approx_distinct_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_operators(Tables(spark, tables_dir).truck_loads)


def approx_top_delay_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.top_comments(Tables(spark, tables_dir).status_events)


def sample_loads_for_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                           seed: int = 17) -> DataFrame:
    return estimates.sample_loads_for_audit(Tables(spark, tables_dir).truck_loads, fraction, seed)


def payload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload.payload_model(Tables(spark, tables_dir).truck_loads)


def haul_time_model(spark: SparkSession, tables_dir: str, test_from: str = "2018-02-01") -> DataFrame:
    """Fits the travel time model on hauls dumped before ``test_from``, saves it, and scores the later ones with the saved model."""
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    rows = haul_time.hauls(t.truck_dumps, t.truck_loads).filter("estimate is not null and seconds is not null and dumping is not null").checkpoint()
    later = F.col("dumping") >= F.lit(test_from).cast("timestamp")
    path = f"{curated_root(spark, 'haul-time-model')}/{uuid.uuid4().hex}"
    haul_time.train(rows.filter(~later)).save(path)
    return haul_time.errors(haul_time.predict(PipelineModel.load(path), rows.filter(later)))


def breakdown_risk_model(spark: SparkSession, tables_dir: str, start: str = "2017-11-01", test_from: str = "2018-02-01", end: str = "2018-02-28") -> DataFrame:
    """Fits the risk of breakdowns on days before ``test_from``, saves the model, and scores the later days with the saved one."""
    checkpoint_root(spark)
    days = breakdown_risk.unit_days(Tables(spark, tables_dir).status_events, start, end).checkpoint()
    early, late = days.filter(F.col("day") < test_from), days.filter(F.col("day") >= test_from)
    path = f"{curated_root(spark, 'breakdown-risk-model')}/{uuid.uuid4().hex}"
    breakdown_risk.train(early).save(path)
    return breakdown_risk.errors(breakdown_risk.risk(PipelineModel.load(path), late), early)


TRUCK_CHAIN_ORDER_SQL = """
WITH RECURSIVE
l AS (SELECT site, Id AS id, max(PrevDumpId) AS prev_dump FROM truck_loads GROUP BY site, Id),
d AS (SELECT site, Id AS dump, max(LoadId) AS load FROM truck_dumps WHERE LoadId IS NOT NULL
      GROUP BY site, Id),
links AS (
  SELECT l.site, l.id, k.id AS pred FROM l
  LEFT JOIN d ON d.site = l.site AND d.dump = l.prev_dump
  LEFT JOIN l k ON k.site = l.site AND k.id = d.load),
walk(site, id, head, pos) AS (
  SELECT site, id, id, 1 FROM links WHERE pred IS NULL
  UNION ALL
  SELECT n.site, n.id, w.head, w.pos + 1 FROM links n JOIN walk w ON n.site = w.site AND n.pred = w.id)
SELECT n.site, n.id AS load_id, w.head AS chain_head_id, CAST(w.pos AS BIGINT) AS position
FROM links n LEFT JOIN walk w ON w.site = n.site AND w.id = n.id
"""

APPROX_TOP_DELAY_COMMENTS_SQL = """
WITH c AS (SELECT site, FieldComment AS comment, count(*) AS occurrences FROM status_events
           WHERE FieldComment IS NOT NULL GROUP BY ALL),
n AS (SELECT site, sum(occurrences) AS n FROM c GROUP BY site)
SELECT c.site, c.comment, c.occurrences FROM c JOIN n USING (site)
WHERE c.occurrences >= 0.01 * n.n
"""

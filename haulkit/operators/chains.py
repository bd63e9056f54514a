"""Ordering each truck's loads into chains by following previous-dump links.

A load's predecessor is the load dumped by the dump its ``PrevDumpId``
names. Chains are ranked by pointer jumping: every load keeps a jump target
and a distance; each round replaces the target by the target's own target
and adds the distances, so a chain of length L is ranked in about log2(L)
rounds of one distributed join each, however long any truck's chain is.
Each round's state is checkpointed, which keeps the plan short and lets a
lost executor recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.settings import checkpoint_root


def predecessor_links(loads: DataFrame, dumps: DataFrame) -> DataFrame:
    """``(site, id, pred)``: each distinct load and the load before it
    (NULL when there is no previous dump, or it or its load is unknown)."""
    l = (loads.select("site", F.col("Id").alias("id"), "PrevDumpId")
         .groupBy("site", "id").agg(F.max("PrevDumpId").alias("_prev_dump")))
    d = (dumps.select(F.col("site").alias("_ds"), F.col("Id").alias("_dump"), "LoadId")
         .filter(F.col("LoadId").isNotNull())
         .groupBy("_ds", "_dump").agg(F.max("LoadId").alias("_load")))
    # Chain heads without a previous dump skip the joins (their NULL keys
    # would otherwise all hash to one shuffle partition).
    heads = l.filter(F.col("_prev_dump").isNull()).select(
        "site", "id", F.lit(None).cast("long").alias("pred"))
    linked = l.filter(F.col("_prev_dump").isNotNull())
    j = linked.join(d, (linked["site"] == d["_ds"]) & (linked["_prev_dump"] == d["_dump"]), "left")
    unknown_dump = j.filter(F.col("_load").isNull()).select(
        "site", "id", F.lit(None).cast("long").alias("pred"))
    j = j.filter(F.col("_load").isNotNull())
    known = l.select(F.col("site").alias("_ks"), F.col("id").alias("_kid"))
    j = j.join(known, (j["site"] == known["_ks"]) & (j["_load"] == known["_kid"]), "left")
    return heads.unionByName(unknown_dump).unionByName(
        j.select("site", "id", F.col("_kid").alias("pred")))


def rank_chains(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Chain head and position of every node of ``(site, id, pred)``.
    Nodes that reach no head (on or behind a cycle) get NULLs.

    A node that points to its head is finished: it stays in the lookup for
    those that still point to it, but takes part in no further round. The
    lookup is keyed on the node id, which is never NULL.
    """
    checkpoint_root(spark)
    heads = links.filter(F.col("pred").isNull()).select(
        "site", "id", F.lit(None).cast("long").alias("jump"), F.lit(0).cast("long").alias("dist")).checkpoint()
    active = links.filter(F.col("pred").isNotNull()).select(
        "site", "id", F.col("pred").alias("jump"), F.lit(1).cast("long").alias("dist")).checkpoint()
    finished, settled = heads.select("site", "id", "jump", "dist", F.lit(True).alias("_reached")), heads

    before = None
    while True:
        look = active.unionByName(settled).select(
            F.col("site").alias("_s"), F.col("id").alias("_id"), F.col("jump").alias("_jump"),
            F.col("dist").alias("_dist"))
        j = active.join(look, (active["site"] == look["_s"]) & (active["jump"] == look["_id"]), "left")
        moving = F.col("_jump").isNotNull()
        state = j.select(
            "site", "id", F.coalesce("_jump", "jump").alias("jump"),
            F.when(moving, F.col("dist") + F.col("_dist")).otherwise(F.col("dist")).alias("dist"),
            moving.alias("_moving"), F.col("_id").isNotNull().alias("_reached")).checkpoint()
        done = state.filter("not _moving").drop("_moving")
        finished, settled = finished.unionByName(done), settled.unionByName(done.drop("_reached"))
        active = state.filter("_moving").drop("_moving", "_reached")
        left = active.count()
        # Each round finishes some node of every open chain; what no longer shrinks is cyclic.
        if left in (0, before):
            break
        before = left
    ranked = finished.unionByName(active.withColumn("_reached", F.lit(False)))
    return ranked.select(
        "site", F.col("id").alias("load_id"),
        F.when(F.col("_reached"), F.coalesce("jump", "id")).alias("chain_head_id"),
        F.when(F.col("_reached"), F.col("dist") + 1).cast("long").alias("position"))


def truck_chain_order(spark: SparkSession, loads: DataFrame, dumps: DataFrame) -> DataFrame:
    """Each load's chain head and position along its truck's chain."""
    return rank_chains(spark, predecessor_links(loads, dumps))

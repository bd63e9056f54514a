"""Shards of equal size that keep linked documents together.

Balanced label propagation: each document starts in a shard drawn by its
content, and in each round moves to the shard where most of its neighbours are.
Neighbours are the documents that share a link key, so a group needs one count for
each shard instead of an edge for each pair. A shard takes no more
arrivals than its quota has room for. Groups larger than a shard spread over
several. In the end the few documents over quota, unlinked ones first, fill
the shards that lack some, so sizes differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulkit.llm.storage import stored

BUCKET_ROWS = 50_000


def ranked(rows: DataFrame, by: list[str], order: list[str], name: str, count: int) -> DataFrame:
    """Adds each row's position (from 0) among the rows with the same ``by``, in an
    order that keeps equal values of ``order`` side by side.

    Rows are numbered within buckets of the first order column's hash; a small table of counts
    then moves each bucket behind those before it, so no group is sorted in one task.
    """
    buckets = max(1, count // BUCKET_ROWS)
    rows = rows.withColumn("__bucket", F.pmod(F.xxhash64(order[0]), F.lit(buckets)))
    sizes = rows.groupBy(*by, "__bucket").agg(F.count("*").alias("__n"))
    before = sizes.withColumn("__before", F.sum("__n").over(Window.partitionBy(*by).orderBy("__bucket")) - F.col("__n")).drop("__n")
    own = Window.partitionBy(*by, "__bucket").orderBy(*order)
    return (rows.withColumn("__own", F.row_number().over(own) - 1).join(before, [*by, "__bucket"])
            .withColumn(name, F.col("__before") + F.col("__own")).drop("__bucket", "__own", "__before"))


def balance(nodes: DataFrame, shards: int = 8, rounds: int = 4) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each
    shard) to ``nodes`` with a unique ``node`` and a ``link``; a null link has no neighbours.

    Shard sizes differ by one row at most. An empty table stays empty.
    """
    total = nodes.count()
    quota = -(-total // shards)
    groups = nodes.filter("link is not null").groupBy("link").agg(F.count("*").alias("members")).filter("members > 1")
    linked = stored(nodes.join(groups, "link").select("node", "link", "members").withColumn(
        "shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")), "linked")
    for _ in range(rounds):
        votes = linked.groupBy("link", "shard").agg(F.count("*").alias("votes"))
        # The shard with most neighbours; ties by a draw, or small groups would all pick the first shard.
        pull = votes.groupBy("link").agg(F.max_by("shard", F.struct("votes", F.xxhash64("link", "shard"))).alias("target"),
                                         F.max("votes").alias("votes"))
        moving = linked.join(pull, "link").withColumn("stays", F.col("shard") == F.col("target"))
        settled = moving.filter("stays").groupBy("target").agg(F.count("*").alias("there"))
        arriving = ranked(moving.filter("not stays"), ["target"], ["link", "node"], "turn", total)
        room = F.lit(quota) - F.coalesce("there", F.lit(0))
        arrived = arriving.join(F.broadcast(settled), "target", "left").withColumn(
            "shard", F.when(F.col("turn") < room, F.col("target")).otherwise(F.col("shard")))
        columns = ["node", "link", "members", "shard"]
        linked = stored(moving.filter("stays").select(*columns).unionByName(arrived.select(*columns)), "linked")

    # Linked documents first, those of a group side by side: what is over quota then cuts few groups.
    placed = nodes.select("node").join(linked.select("node", "link", "shard"), "node", "left").withColumns({
        "alone": F.col("link").isNull(), "link": F.coalesce("link", "node"),
        "shard": F.coalesce("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))})
    counts = {(r["shard"], r["alone"]): r["count"] for r in placed.groupBy("shard", "alone").count().collect()}
    size = [total // shards + (s < total % shards) for s in range(shards)]
    have = [counts.get((s, False), 0) for s in range(shards)]
    first = F.create_map(*[F.lit(x) for s in range(shards) for x in (s, have[s])])
    limit = F.create_map(*[F.lit(x) for s in range(shards) for x in (s, size[s])])
    slots = ranked(placed, ["shard", "alone"], ["link", "node"], "slot", total).withColumn(
        "slot", F.col("slot") + F.when(F.col("alone"), first[F.col("shard")]).otherwise(0))
    slots = stored(slots.select("node", "link", "shard", "slot", (F.col("slot") >= limit[F.col("shard")]).alias("over")), "slots")

    # Those over quota take the free slots in order.
    full = [have[s] + counts.get((s, True), 0) for s in range(shards)]
    spans, turn = [], 0
    for s in range(shards):
        if full[s] < size[s]:
            spans.append((turn, s, full[s]))
            turn += size[s] - full[s]
    over = ranked(slots.filter("over").withColumn("all", F.lit(0)), ["all"], ["link", "node"], "turn", total)
    shard, slot = F.lit(0), F.lit(0).cast("long")
    for start, s, at in spans:
        shard = F.when(F.col("turn") >= start, F.lit(s)).otherwise(shard)
        slot = F.when(F.col("turn") >= start, F.col("turn") - start + at).otherwise(slot)
    put = slots.filter("not over").select("node", "shard", "slot").unionByName(
        over.select("node", shard.cast("int").alias("shard"), slot.cast("long").alias("slot")))
    return nodes.join(put, "node")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``shard`` and ``slot`` for
    each row of ``docs``; shards have as many rows each, but for one, and
    documents of equal text are neighbours. A null text is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    nodes = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("link"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    return balance(nodes, shards).select("doc_id", "size", "text_crc32", "shard", "slot")

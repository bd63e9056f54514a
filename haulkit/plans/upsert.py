"""Keyed upserts of curated deliveries into one current table.

The table is kept in parts of a bounded number of rows, in the order of delivery. Beside it lies an index: for
each part, the keys it holds as bitmaps over blocks of 32,768 numbers. Joined with the keys of a delivery,
it names exactly the parts that hold an older row of one of them. Only these parts are read and written again, along with
parts that are still small; new keys go to new parts. Table and index change in one step, so a reader sees every
key either before or after the merge.

The index suits keys that end in a running number: its size follows the blocks in use, not the rows.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.settings import checkpoint_root
from haulkit.sources.parts import PartStore

ORDER = "_order"
PIECE = "_piece"
ROWS, KEYS = "rows", "keys"


def delivery_order(rows: DataFrame, landing: DataFrame) -> DataFrame:
    """Adds the order in which each row's delivering file applies: listed
    files by landing time, then path; files missing from the listing last,
    by name."""
    files = landing.select(F.col("file_path").alias("_fp"), F.col("landed_at").alias("_landed"))
    j = rows.join(files, rows["source_file"] == files["_fp"], "left")
    order = F.struct(F.col("_landed").isNull().alias("unlisted"), F.col("_landed").alias("landed"),
                     F.col("source_file").alias("file"))
    return j.withColumn(ORDER, order).drop("_fp", "_landed")


def latest_by_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the row of the latest delivery (``_order``). Copies
    within one delivery count once; different rows of one key in the same
    delivery leave which one wins unspecified."""
    payload = [c for c in rows.columns if c not in keys and c != ORDER]
    best = rows.groupBy(*keys).agg(F.max(F.struct(ORDER, *payload)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [ORDER, *payload]])


def _number(keys: list[str]) -> F.Column:
    return F.coalesce(F.col(keys[-1]).cast("long"), F.lit(0))


def key_bitmaps(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Which keys each piece holds: one bitmap for each block of numbers."""
    return rows.groupBy(PIECE, *keys[:-1], F.bitmap_bucket_number(_number(keys)).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(_number(keys))).alias("bits"))


def touched_pieces(index: DataFrame, incoming: DataFrame, keys: list[str], small: int) -> list[str]:
    """Pieces that hold a key of ``incoming``, and those of fewer than ``small`` rows."""
    wanted = incoming.select(*(F.col(k).alias(f"_{k}") for k in keys[:-1]), F.bitmap_bucket_number(_number(keys)).alias("_block"),
                             F.bitmap_bit_position(_number(keys)).alias("_bit"))
    same = F.col("block") == F.col("_block")
    for k in keys[:-1]:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    held = index.join(wanted, same).filter(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1).select(PIECE)
    light = index.groupBy(PIECE).agg(F.sum(F.bitmap_count("bits")).alias("n")).filter(F.col("n") < small).select(PIECE)
    return [r[0] for r in held.union(light).distinct().collect()]


def upsert(spark: SparkSession, root: str, deliveries: DataFrame, landing: DataFrame,
           keys: list[str], piece_rows: int = 1_000_000) -> DataFrame:
    """Merges deliveries into the current table at ``root``. Applying the
    same deliveries again leaves the table unchanged. The last of ``keys`` is a
    whole number; a part holds about ``piece_rows`` rows. Returns the
    current rows (the delivery columns only)."""
    checkpoint_root(spark)
    store = PartStore(spark, root)
    merged = latest_by_key(delivery_order(deliveries, landing), keys).checkpoint()
    count, touched, index = merged.count(), [], store.read(KEYS)
    if index is not None and count:
        touched = touched_pieces(index, merged, keys, piece_rows // 2)
    if touched:
        old = store.read(ROWS, touched).drop(PIECE)
        count += old.count()
        merged = latest_by_key(old.unionByName(merged, allowMissingColumns=True), keys)
    if count or index is None:
        # Pieces follow the order of delivery, since later deliveries mostly correct recent ones.
        pieces = merged.repartitionByRange(max(1, math.ceil(count / piece_rows)), ORDER, *keys)
        name = F.concat(F.lit(f"{uuid.uuid4().hex}-"), F.spark_partition_id())
        merged = pieces.withColumn(PIECE, name).checkpoint()
        store.replace({ROWS: merged, KEYS: key_bitmaps(merged, keys)}, F.col(PIECE), emptied=touched)
    return store.read(ROWS).select(*deliveries.columns)

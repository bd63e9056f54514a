"""Structured Streaming jobs: running downtime totals, hourly dumped
tonnes, and continuous ingest of newly landed raw files.

Rows may arrive in any order and batching, and a delivery may be repeated,
so each job first drops rows it has already seen (streaming deduplication,
kept in the state store and checkpointed with the query). Aggregates are
emitted in complete mode and each micro-batch replaces the published
result, which makes a replayed batch harmless; with the checkpoint, a
restart neither loses nor doubles a row.

Late rows are never dropped: no watermark bounds the state, which holds
one digest per distinct row seen plus one per aggregate group. It is kept in
RocksDB, on the executors' disks, unless the session names another state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haulkit.functions import text_to_timestamp
from haulkit.operators.feeds import DELIVERY_COLUMNS, with_unit
from haulkit.plans.ingest import ingest_files
from haulkit.settings import DEFAULT_DISPATCH
from haulkit.sources.parts import PartStore

PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _unique(rows: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns of each distinct row. The state keeps a digest of the row in place of its columns."""
    # JSON names its fields and leaves out NULLs, so different rows have different texts.
    row = F.to_json(F.struct(*(c for c in rows.columns if c not in DELIVERY_COLUMNS)))
    return rows.select(*needed, F.unhex(F.sha2(row, 256)).alias("_digest")).dropDuplicates(["_digest"]).drop("_digest")


def unit_downtime_totals(status_stream: DataFrame) -> DataFrame:
    """Running seconds and events per site, unit and status type."""
    s = status_stream.filter(F.col("Timestamp").isNotNull() & F.col("Duration").isNotNull()
                             & (F.col("Duration") >= 0))
    s = with_unit(_unique(s, "site", "Eqmt", "AuxEqmt", "Status", "Duration"))
    return s.groupBy("site", "equipment", F.col("Status").alias("status")).agg(
        F.sum("Duration").alias("seconds"), F.count(F.lit(1)).alias("events"))


def hourly_dump_tons(dump_stream: DataFrame) -> DataFrame:
    """Dumps and tonnes per site and clock hour of the dumping time (UTC)."""
    d = _unique(dump_stream, "site", "DumpingTimestamp", "Tons").withColumn("_t", text_to_timestamp("DumpingTimestamp"))
    g = d.filter(F.col("_t").isNotNull()).groupBy("site", F.window("_t", "1 hour")).agg(
        F.count(F.lit(1)).alias("dumps"), F.coalesce(F.sum("Tons"), F.lit(0.0)).alias("tons"))
    return g.select("site", F.col("window.start").alias("window_start"), "dumps", "tons")


def fleet_board(status_stream: DataFrame) -> DataFrame:
    """The latest status of every unit: of its events with the greatest time, the one with the greatest id.

    The state holds one event for each unit, however many arrive. The greatest of them is the same in any order, so
    late and repeated events need no memory of what was seen."""
    s = with_unit(status_stream.select("site", "Eqmt", "AuxEqmt", "Timestamp", "Id", "Status"))
    latest = F.max(F.struct("Timestamp", "Id", "Status"))
    return (s.filter(F.col("Timestamp").isNotNull() & F.col("equipment").isNotNull())
            .groupBy("site", "equipment").agg(latest.alias("latest"))
            .select("site", "equipment", F.col("latest.Id").alias("event_id"), F.col("latest.Status").alias("status"),
                    F.timestamp_seconds("latest.Timestamp").alias("status_since")))


def publish_board(board: DataFrame, store: PartStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Runs a board stream. Each micro-batch replaces table ``fleet_board`` of ``store`` in one step,
    so that readers always find a whole board. A restart goes on from ``checkpoint``."""
    def replace(batch: DataFrame, _batch_id: int) -> None:
        store.replace({"fleet_board": batch}, F.lit("all"), emptied=["all"])

    writer = board.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def publish_complete(result: DataFrame, output: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Runs an aggregate stream, replacing the Parquet result at ``output``
    after every micro-batch. Its state may outgrow the executors' memory."""
    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (result.writeStream.outputMode("complete").foreachBatch(replace)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    conf = result.sparkSession.conf
    if conf.get(STATE_STORE, None):
        return writer.start()
    conf.set(STATE_STORE, ROCKSDB)  # a stream keeps the settings that it starts with
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE)


def _start_small(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Starts a stream of few rows with one state partition for each core at most. Each partition writes files of its
    own in every micro-batch, which takes longer than its rows do."""
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, before)


def _folder(path: str) -> F.Column:
    """The folder of a raw file: one slice of one site's feed system."""
    return F.regexp_extract(path, "^(.*)/", 1)


def arrange_by_folder(store: PartStore, feeds: dict[str, DataFrame]) -> None:
    """Copies feed rows into ``store`` once, sorted by the folder of the file that brought them, so that the rows of a
    few files can be read without a scan of everything. Folders copied again replace their earlier rows."""
    store.replace(feeds, _folder("source_file"))


def rows_of_files(store: PartStore, files: DataFrame) -> dict[str, DataFrame]:
    """The arranged feed rows in the folders of ``files``; the filter on folders reaches the scan."""
    folders = [r[0] for r in files.select(_folder("file_path")).distinct().collect()]
    return {table: store.read(table, folders) for table in store.tables()}


def ingest_new_files(spark: SparkSession, listing_stream: DataFrame,
                     raw: PartStore, curated_root: str, checkpoint: str,
                     app: str = DEFAULT_DISPATCH.app, available_now: bool = True) -> StreamingQuery:
    """Ingests raw files as their landing rows stream in: each non-empty file
    once (a file listed again is ignored), written as one curated output
    stamped with lineage. ``raw`` holds the feed rows by folder (see
    ``arrange_by_folder``), and a batch reads only the folders of its files. A batch replayed after a failure rewrites the same
    outputs, so every file lands exactly once."""
    files = (listing_stream.filter((F.col("zone") == "raw") & (F.col("size_bytes") > 0))
             .dropDuplicates(["file_path"]))

    def ingest(batch: DataFrame, _batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                ingest_files(spark, batch, rows_of_files(raw, batch), curated_root, app)
        finally:
            batch.unpersist()

    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start_small(writer, listing_stream.sparkSession)

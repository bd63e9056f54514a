"""Looks into Avro files without decoding their rows.

An Avro file says in front of each block how many rows and bytes the block has, and ends it with a marker that
its header names. Following these counts tells how many rows a file holds, and whether all of it arrived.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC, MARKER_BYTES = b"Obj\x01", 16


def _number(data: bytes, at: int) -> tuple[int, int]:
    """The number that starts at ``at`` (seven bits a byte, lowest first, signs alternating), and where it ends."""
    value = shift = 0
    while True:
        byte = data[at]
        value |= (byte & 127) << shift
        at, shift = at + 1, shift + 7
        if byte < 128:
            return (value >> 1) ^ -(value & 1), at


def count_rows(data: bytes) -> int | None:
    """Rows of an Avro file; None if the bytes aren't a whole one."""
    if data[:4] != MAGIC:
        return None
    try:
        at, rows = 4, 0
        while True:  # the header: names and values in groups, the last of which is empty
            entries, at = _number(data, at)
            if entries == 0:
                break
            if entries < 0:  # followed by the group's size
                entries, at = -entries, _number(data, at)[1]
            for _ in range(2 * entries):
                size, at = _number(data, at)
                at += size
        marker = data[at:at + MARKER_BYTES]
        at += MARKER_BYTES
        while at < len(data):
            count, at = _number(data, at)
            size, at = _number(data, at)
            at += size + MARKER_BYTES
            if count < 0 or size < 0 or data[at - MARKER_BYTES:at] != marker:
                return None
            rows += count
        return rows if len(marker) == MARKER_BYTES else None
    except IndexError:
        return None


def _probe(batches):
    for batch in batches:
        rows = [count_rows(data.as_buffer().to_pybytes()) for data in batch.column("content")]
        yield batch.select(["path", "length"]).append_column("rows", pa.array(rows, pa.int64()))


def probe_avro(spark: SparkSession, root: str) -> DataFrame:
    """One row for each ``.avro`` file under ``root`` with bytes in it: ``path``, ``length``, ``rows`` and ``status``, which is
    ``Success``, ``Failed`` without rows or ``Unreadable``. Files are probed in parallel, and a broken one stops
    nothing. A file can have 2 GB at most."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.[aA][vV][rR][oO]").load(root)
             .select("path", "length", "content").mapInArrow(_probe, "path string, length long, rows long"))
    return files.withColumn("status", F.when(F.col("rows").isNull(), "Unreadable").when(F.col("rows") == 0, "Failed").otherwise("Success"))

"""Short codes for vectors: each part is replaced by its nearest codebook entry.

The nearest entry is found by way of fixed pivots. The distance of every part to a few pivots
is computed once and stored. In each round only the distances between pivots and entries are
new. By the triangle inequality, part and entry are at least as far apart as their
distances to any pivot differ. Entries are tried in the order of that lower bound, in
exact integers, until the bound exceeds the best distance found.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulkit.llm.storage import stored
from haulkit.llm.vectors import blocks, finite_vectors, group_sums, means, total, whole

PIVOTS = 4


def choose_pivots(entries: np.ndarray, most: int = PIVOTS) -> np.ndarray:
    """Entries that lie far from each other: each next one is farthest from all before it."""
    chosen, away = [0], ((entries - entries[0]) ** 2).sum(1)
    while len(chosen) < most and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((entries - entries[chosen[-1]]) ** 2).sum(1))
    return entries[np.resize(chosen, most)]


def to_pivots(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each row to each pivot."""
    return np.sqrt(((x[:, None] - pivots) ** 2).sum(2).astype(np.float64)).astype(np.float32)


def nearest_entries(x: np.ndarray, away: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry of each row, ties to the first, its squared distance, and how many distances that took.
    ``away`` is ``to_pivots`` of the rows."""
    other, bound = to_pivots(entries, pivots), np.zeros((len(x), len(entries)), np.float32)
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(away[:, p, None] - other[:, p]), out=bound)
    # Distances are rounded to 24 bits.
    bound -= 1e-6 * (1 + away.max(initial=0) + other.max())
    order = np.argsort(bound, axis=1)
    code, best, count = np.full(len(x), len(entries)), np.full(len(x), np.iinfo(np.int64).max), 0
    rows = np.arange(len(x))
    for step in range(len(entries)):
        entry = order[rows, step]
        near = np.maximum(bound[rows, entry], 0).astype(np.float64) ** 2 <= best[rows]
        rows, entry = rows[near], entry[near]
        if not len(rows):
            break
        d = ((x[rows] - entries[entry]) ** 2).sum(1)
        count += len(rows)
        better = (d < best[rows]) | ((d == best[rows]) & (entry < code[rows]))
        code[rows[better]], best[rows[better]] = entry[better], d[better]
    return code, best, count


def _pack(length: int, scale: int, pivots: np.ndarray):
    parts = len(pivots)

    def run(batches):
        for rows, x in blocks(batches, length, scale):
            cut = x.reshape(len(x), parts, -1)
            away = np.stack([to_pivots(cut[:, p], pivots[p]) for p in range(parts)])
            yield pa.RecordBatch.from_pydict({"rows": rows, "whole": [x.astype(np.int32).tobytes()], "away": [away.tobytes()]})
    return run


def _coded(batches, books: np.ndarray, pivots: np.ndarray):
    """Other columns, parts, codes and distances of each stored block."""
    parts, _, width = books.shape
    for batch in batches:
        for i in range(batch.num_rows):
            x = np.frombuffer(batch.column("whole")[i].as_buffer(), np.int32).astype(np.int64).reshape(-1, parts, width)
            away = np.frombuffer(batch.column("away")[i].as_buffer(), np.float32).reshape(parts, len(x), -1)
            found = [nearest_entries(x[:, p], away[p], books[p], pivots[p]) for p in range(parts)]
            yield batch.column("rows").slice(i, 1), x, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _sums(books, pivots):
    def run(batches):
        for _, x, codes, _ in _coded(batches, books, pivots):
            sums = np.concatenate([group_sums(x[:, p], codes[:, p], books.shape[1]) for p in range(len(books))])
            yield pa.RecordBatch.from_pydict({"sums": [sums]})
    return run


def _codes(books, pivots):
    def run(batches):
        for rows, _, codes, errors in _coded(batches, books, pivots):
            kept = pa.RecordBatch.from_struct_array(rows.flatten())
            yield (kept.append_column("code", pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()))
                   .append_column("error", pa.array(errors.sum(1), pa.int64())))
    return run


class Codes(NamedTuple):
    """``vectors`` with their ``code``, one byte for each part, and squared ``error``;
    and the ``codebooks`` by part, entry and component, in steps of ``1 / scale``."""

    vectors: DataFrame
    codebooks: np.ndarray


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, scale: int = 256, rounds: int = 2) -> Codes:
    """Encodes the ``embedding`` of each row.

    Codebooks start as the parts of the vectors with the smallest ``vec_id`` (all, if there are fewer than
    ``entries``; at most 256). Rows whose vector is null, empty, not as long as most or holds null or non-finite
    components are left out. All columns but ``embedding`` are kept; those named like a new one are replaced. An
    empty table gives an empty one.
    """
    spark = vectors.sparkSession
    kept = [c for c in vectors.columns if c.lower() not in ("embedding", "code", "error")]
    rows = finite_vectors(vectors).select(*kept, "embedding")
    own = rows.drop("embedding").schema
    out = T.StructType([*own.fields]).add("code", "binary").add("error", "long")
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return Codes(spark.createDataFrame([], out), np.empty((parts, 0, 0), np.int64))
    length = common["n"]
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    rows = rows.filter(F.size("embedding") == length)
    seeds = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow()["embedding"]
    books = whole(seeds.combine_chunks(), length, scale).reshape(-1, parts, length // parts).swapaxes(0, 1)
    pivots = np.stack([choose_pivots(book) for book in books])
    packed = stored(rows.mapInArrow(_pack(length, scale, pivots), T.StructType().add("rows", T.ArrayType(own)).add("whole", "binary").add("away", "binary")), "parts")
    for _ in range(rounds):
        books = means(total(packed.mapInArrow(_sums(books, pivots), "sums array<long>"), *books.shape[:2], books.shape[2] + 1), books)
    return Codes(packed.mapInArrow(_codes(books, pivots), out), books)

"""K-means in whole numbers, without comparing every vector with every centroid.

Each vector remembers its nearest and second-nearest centroid, an upper bound of the
distance to the first and a lower bound of the distance to all others. While the
bounds stay apart, nothing is computed. Otherwise the search starts from the
closer one of the two, and goes through that centroid's neighbours in order of their
distance from it. A centroid farther from the start than the vector's distances to
start and second-nearest together can't be closer than the second-nearest, so the search
ends there; each better one found shrinks that ball. What the ball leaves is compared in
integers, so that ties go to the smaller number and every run gives the same clusters.

Bounds and vectors are stored between rounds. A round sends only sums to the driver,
whose number depends on the number of clusters.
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

FAR = np.iinfo(np.int64).max


class Bounds(NamedTuple):
    """What is known of each vector: nearest and second-nearest centroid, distance to
    the first at most, and to all others at least."""

    own: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, n: int, k: int) -> "Bounds":
        return cls(np.zeros(n, np.int64), np.full(n, min(1, k - 1)), np.full(n, np.inf), np.zeros(n))


def _squared(x, centres, own):
    return ((x - centres[own]) ** 2).sum(1)


def _root(x):
    return np.where(x == FAR, np.inf, np.sqrt(x.astype(np.float64)))


def search(x: np.ndarray, known: Bounds, centres: np.ndarray, moved: np.ndarray) -> tuple[Bounds, int]:
    """The nearest of ``centres`` for each row of ``x``, and how many distances that took.
    ``known`` holds for centroids that have ``moved`` since, each by so much."""
    own, second, upper, lower = (a.copy() for a in known)
    if len(centres) == 1:
        return Bounds(own, second, upper, lower), 0
    # The farthest move among all centroids but the vector's own.
    top = np.argsort(-moved)[:2]
    upper, lower = upper + moved[own], lower - moved[np.where(own == top[0], top[1], top[0])]

    def unsure(rows):  # rounding must not hide a tie
        return rows[~(upper[rows] * (1 + 1e-9) + 1e-9 < lower[rows])]

    rows = unsure(np.arange(len(x)))
    near = _squared(x[rows], centres, own[rows])
    upper[rows] = _root(near)
    still = np.isin(rows, unsure(rows), assume_unique=True)
    count, rows, near = len(rows), rows[still], near[still]
    next_ = _squared(x[rows], centres, second[rows])
    count += len(rows)

    a, b = own[rows], second[rows]
    swap = (next_ < near) | ((next_ == near) & (b < a))
    a, b, near, next_ = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, next_, near), np.where(swap, near, next_)
    start, from_start = a.copy(), _root(near)
    apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(2).astype(np.float64))
    for s in np.unique(start).tolist():
        ball = np.flatnonzero(start == s)
        order = np.argsort(apart[s], kind="stable")
        for j in order[order != s].tolist():
            ball = ball[apart[s, j] <= (from_start[ball] + _root(next_[ball])) * (1 + 1e-9) + 1e-9]
            if not len(ball):
                break
            ask = ball[b[ball] != j]
            d = _squared(x[rows[ask]], centres, j)
            count += len(ask)
            first = (d < near[ask]) | ((d == near[ask]) & (j < a[ask]))
            other = ~first & ((d < next_[ask]) | ((d == next_[ask]) & (j < b[ask])))
            to = ask[first]
            b[to], next_[to] = a[to], near[to]
            a[to], near[to] = j, d[first]
            b[ask[other]], next_[ask[other]] = j, d[other]
    own[rows], second[rows], upper[rows], lower[rows] = a, b, _root(near), _root(next_)
    return Bounds(own, second, upper, lower), count


def _unpack(batches, length: int):
    """Stored blocks: other columns, components and bounds."""
    for batch in batches:
        for i in range(batch.num_rows):
            x, *known = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in
                         (("whole", np.int32), ("own", np.int64), ("second", np.int64), ("upper", np.float64), ("lower", np.float64)))
            yield batch.column("rows").slice(i, 1), x.astype(np.int64).reshape(-1, length), Bounds(*known)


def _round(length: int, scale: int, centres: np.ndarray, moved: np.ndarray, first: bool):
    def run(batches):
        found = (((rows, x, Bounds.unknown(len(x), len(centres))) for rows, x in blocks(batches, length, scale)) if first
                 else _unpack(batches, length))
        for rows, x, known in found:
            known, _ = search(x, known, centres, moved)
            sums = group_sums(x, known.own, len(centres))
            yield pa.RecordBatch.from_pydict(
                {"rows": rows, "whole": [x.astype(np.int32).tobytes()]} | {c: [a.tobytes()] for c, a in known._asdict().items()} | {"sums": [sums]})
    return run


def _assign(length: int, centres: np.ndarray, moved: np.ndarray):
    def run(batches):
        for rows, x, known in _unpack(batches, length):
            own = search(x, known, centres, moved)[0].own
            kept = pa.RecordBatch.from_struct_array(rows.flatten())
            yield (kept.append_column("cluster", pa.array(own, pa.int32()))
                   .append_column("distance", pa.array(_squared(x, centres, own), pa.int64())))
    return run


class Clusters(NamedTuple):
    """``vectors`` with their ``cluster`` and squared ``distance``, and a row for
    each cluster: ``cluster``, ``centroid``, ``size`` and ``inertia`` (sum of the distances)."""

    vectors: DataFrame
    centroids: DataFrame


def cluster_vectors(vectors: DataFrame, k: int = 16, length: int = 64, scale: int = 64, rounds: int = 3) -> Clusters:
    """Clusters the ``embedding`` of each row, in steps of ``1 / scale``.

    The ``k`` vectors whose ``vec_id`` hashes lowest are the first centroids (all, if there are fewer).
    Rows whose vector is null, has not ``length`` components or holds null or non-finite ones are left out.
    Repeated rows count as often as they occur. All columns but ``embedding`` are kept; those named like a
    new one are replaced. An empty table gives two empty ones.
    """
    spark = vectors.sparkSession
    kept = [c for c in vectors.columns if c.lower() not in ("embedding", "cluster", "distance")]
    rows = finite_vectors(vectors.filter(F.size("embedding") == length)).select(*kept, "embedding")
    draw = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    seeds = rows.orderBy(draw.asc_nulls_last(), "embedding").select("embedding").limit(k).toArrow()["embedding"].combine_chunks()
    own = rows.drop("embedding").schema
    out = T.StructType([*own.fields]).add("cluster", "integer").add("distance", "long")
    per_cluster = "cluster int, centroid array<long>, size long, inertia long"
    if not len(seeds):
        return Clusters(spark.createDataFrame([], out), spark.createDataFrame([], per_cluster))

    centres = whole(seeds, length, scale)
    moved, table = np.zeros(len(centres)), rows
    block = T.StructType().add("rows", T.ArrayType(own))
    for c in ("whole", *Bounds._fields):
        block = block.add(c, "binary")
    block = block.add("sums", T.ArrayType(T.LongType()))
    for i in range(rounds):
        table = stored(table.mapInArrow(_round(length, scale, centres, moved, i == 0), block), "clusters")
        new = means(total(table, len(centres), length + 1), centres)
        moved, centres = np.sqrt(((new - centres) ** 2).sum(1).astype(np.float64)), new
    found = stored(table.mapInArrow(_assign(length, centres, moved), out), "clustered")
    sizes = {r.cluster: r for r in found.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia")).collect()}
    return Clusters(found, spark.createDataFrame(
        [(i, c.tolist(), *((sizes[i]["size"], sizes[i]["inertia"]) if i in sizes else (0, 0))) for i, c in enumerate(centres)], per_cluster))

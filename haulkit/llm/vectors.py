"""Vectors in whole numbers, packed in blocks, and exact means of their groups.

A block holds the vectors of one Arrow batch as one row: their other columns
(``rows``), and their components as 64-bit integers (``whole``). Steps that run
several times over all vectors read blocks at the speed of numpy, and each block
sums its own vectors, so that no group of vectors is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components up to here have squared distances and block sums that are exact in 64 bits.
MOST = 1 << 26


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` holds components that are all finite, as doubles."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return (vectors.filter(F.size("embedding") > 0).filter(finite)
            .withColumn("embedding", F.col("embedding").cast("array<double>")))


def whole(column: pa.Array, length: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component; a row for each vector."""
    x = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, length)
    if x.size and np.abs(x).max() > MOST:
        raise ValueError(f"components beyond {MOST / scale:g} can't be compared exactly in 64 bits")
    return x.astype(np.int64)


def blocks(batches, length: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Other columns, as one list of structs, and whole components of the vectors of each Arrow batch."""
    for batch in batches:
        if batch.num_rows:
            own = batch.drop_columns(["embedding"]).to_struct_array()
            yield pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own), whole(batch.column("embedding"), length, scale)


def group_sums(x: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """Size and component sums of each group, flat. Sums of a block stay below 2**53, where doubles are exact."""
    return np.stack([np.bincount(group, minlength=groups), *(np.bincount(group, c, groups) for c in x.T)], 1).astype(np.int64).ravel()


def total(sums: DataFrame, *shape: int) -> np.ndarray:
    """Adds the ``sums`` of all blocks; as many numbers reach the driver as a single block has."""
    added = sums.select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).toArrow()
    out = np.zeros(int(np.prod(shape)), np.int64)
    out[added["at"].to_numpy()] = added["x"].to_numpy()
    return out.reshape(shape)


def means(totals: np.ndarray, old: np.ndarray) -> np.ndarray:
    """Exact floor of each group's mean; empty groups stay where they were."""
    size = totals[..., :1]
    return np.where(size > 0, totals[..., 1:] // np.maximum(size, 1), old)

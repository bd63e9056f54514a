"""A table of bits that tells most hashes of a set from all others.

Its size is fixed, so that it can be sent to every task however large the set
is. A hash whose bit is set by another one passes as well, so users check again;
the fuller the table, the more passes, and nothing is ever missed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.llm.words import U64


def mark(hashes: DataFrame, column: str, bits: int):
    """Broadcasts a table of ``bits`` (a power of two) with those of ``column`` set."""
    words = hashes.filter(F.col(column).isNotNull()).select(
        F.shiftright(F.col(column).bitwiseAND(F.lit(bits - 1)), 6).alias("at"),
        F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))").alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(table.view(U64))


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    slot = hashes & U64(64 * len(table) - 1)
    return ((table[(slot >> U64(6)).astype(np.int64)] >> (slot & U64(63))) & U64(1)).astype(bool)

"""Nearest neighbours by inner product, found through a tree of k-means.

The tree is fitted on a bounded sample; every vector is then put into a leaf. A
query walks the tree best bin first: a priority queue holds the branches seen so far,
and the closest one is opened next. How many leaves a query opens is calibrated:
visits widen until the sample's true neighbours are found as often as asked for.

For the tree, vectors get one more component that gives all the same length. The
nearest of them are then those with the largest inner product. Scores are always
computed from the original vectors in double precision.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulkit.llm.storage import stored

SAMPLE_ROWS = 20_000
BLOCK_ROWS = 1024
BLOCK_QUERIES = 256


def _split(x: np.ndarray, k: int, rng, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Plain k-means: centres and each row's centre. Empty centres are left out."""
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        own = np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        counts = np.bincount(own, minlength=len(centres))
        centres = sums[counts > 0] / counts[counts > 0][:, None]
    return centres, np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, 1)


@dataclass
class Tree:
    """Centres of each inner node's children; a child is another node or, below 0, a leaf."""

    centres: list
    children: list
    longest: float
    leaves: int = 0
    sizes: list = field(default_factory=lambda: [0])  # fitted vectors in each leaf, from leaf 1

    @classmethod
    def fit(cls, vectors: np.ndarray, longest: float, branches: int = 16, leaf_rows: int = 100, seed: int = 7) -> "Tree":
        tree, rng = cls([], [], longest), np.random.default_rng(seed)
        tree._grow(tree.lift(vectors), branches, leaf_rows, rng)
        return tree

    def _grow(self, x, branches, leaf_rows, rng) -> int:
        node = len(self.centres)
        centres, own = _split(x, branches, rng)
        self.centres.append(centres)
        self.children.append([])
        for i in range(len(centres)):
            part = x[own == i]
            if len(part) > leaf_rows and len(centres) > 1:
                child = self._grow(part, branches, leaf_rows, rng)
            else:
                self.leaves += 1
                self.sizes.append(len(part))
                child = -self.leaves
            self.children[node].append(child)
        return node

    def lift(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest ** 2 - (x ** 2).sum(1)))
        return np.hstack([x, rest[:, None]])

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf (1 and up) of each vector, by the nearest centre at each level."""
        x, out, todo = self.lift(x), np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            centres = self.centres[node]
            own = np.argmin((centres ** 2).sum(1) - 2 * x[rows] @ centres.T, 1)
            for i, child in enumerate(self.children[node]):
                part = rows[own == i]
                if child < 0:
                    out[part] = -child
                elif len(part):
                    todo.append((child, part))
        return out

    def visits(self, query: np.ndarray, most: int, least_rows: int = 0) -> list[int]:
        """The first ``most`` leaves, closest branch first, and more until they hold ``least_rows`` fitted vectors."""
        q = np.append(query * (self.longest / np.sqrt((query ** 2).sum())), 0.0)
        queue, found, rows = [(0.0, 0)], [], 0
        while queue and (len(found) < most or rows < least_rows):
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-node)
                rows += self.sizes[-node]
                continue
            for away, child in zip(((self.centres[node] - q) ** 2).sum(1).tolist(), self.children[node]):
                heapq.heappush(queue, (away, child))
        return found


def calibrate(tree: Tree, vectors: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
    """Leaves to visit so that ``recall`` of the true ``k`` neighbours among ``vectors`` are met."""
    step = max(1, len(vectors) // queries)
    leaf, ranks = tree.leaf_of(vectors), []
    for i in range(0, len(vectors), step):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        true = np.argsort(-scores)[:min(k, len(vectors) - 1)]
        place = {x: r for r, x in enumerate(tree.visits(vectors[i], tree.leaves), 1)}
        ranks += [place[x] for x in leaf[true].tolist()]
    return int(np.quantile(ranks, recall, method="higher")) if ranks else 1


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _leaves(tree):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.value.leaf_of(_matrix(batch.column("vector")))))
    return run


def _visits(tree, most: int, least_rows: int):
    def run(batches):
        for batch in batches:
            yield batch.append_column("leaves", pa.array(
                [tree.value.visits(q, most, least_rows) for q in _matrix(batch.column("vector"))], pa.list_(pa.int64())))
    return run


def _nearest(k: int):
    """The best ``k`` of a block of vectors for each query of a block."""
    def run(batches):
        for batch in batches:
            queries, ids, scores = [], [], []
            for i in range(batch.num_rows):
                rows, asked = batch.column("rows")[i].values, batch.column("asked")[i].values
                x, q = _matrix(rows.field("vector")), _matrix(asked.field("vector"))
                names, own = rows.field("vec_id").to_numpy(), asked.field("same").to_numpy()
                rough = q @ x.T
                last = np.partition(rough, -min(k, len(x)), 1)[:, -min(k, len(x))]
                slack = 1e-9 * (1 + np.abs(rough).max())
                for j in range(len(q)):
                    near = np.flatnonzero(rough[j] >= last[j] - slack)
                    # Summed row by row in one order, so that equal vectors score equally.
                    exact = (x[near] * q[j]).sum(1)
                    best = np.lexsort((names[near], -exact))[:k]
                    queries.append(np.full(len(best), own[j]))
                    ids.append(names[near][best])
                    scores.append(exact[best])
            if queries:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (queries, ids, scores)], names=["same", "vec_id", "score"])
    return run


def _blocks(rows: DataFrame, most: int, name: str, *columns: str) -> DataFrame:
    """Packs the rows of each leaf into blocks of about ``most`` rows."""
    # As many rows as the tree has leaves.
    sizes = rows.groupBy("leaf").agg(F.ceil(F.count("*") / most).alias("blocks"))
    return (rows.join(F.broadcast(sizes), "leaf").groupBy("leaf", F.pmod(F.xxhash64(columns[0]), "blocks").alias("block"))
            .agg(F.collect_list(F.struct(*columns)).alias(name)).drop("block"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner
    product, but for the row of the same ``vec_id``: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. Vectors that are null, zero, hold null or
    non-finite components or are not as long as most take no part. Ties go to the smaller ``vec_id``.
    ``recall`` is what the visits are calibrated for, on at most ``sample_rows`` vectors.
    """
    spark = vectors.sparkSession

    def usable(df):
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        return (df.filter("vec_id is not null and size(embedding) > 0").filter(finite & F.exists("embedding", lambda x: x != 0))
                .select("vec_id", F.col("embedding").cast("array<float>").alias("vector"), F.xxhash64("embedding").alias("same")))

    rows, asked = usable(vectors), usable(queries)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (x.filter(F.size("vector") == common["n"]) for x in (rows, asked))
    # Of equal vectors, only those with the smallest ids can be among the best.
    copies = F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))
    index = rows.distinct().withColumn("copy", copies).filter(F.col("copy") <= k + 1).select("vec_id", "vector")

    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest = float(np.sqrt(rows.agg(F.max(length)).first()[0]))
    sample = _matrix(rows.dropDuplicates(["same"]).orderBy(F.xxhash64("same"), "same").limit(sample_rows)
                     .select("vector").toArrow()["vector"].combine_chunks())
    tree = Tree.fit(sample, longest)
    most = calibrate(tree, sample, k, recall)
    shared = spark.sparkContext.broadcast(tree)

    placed = stored(index.mapInArrow(_leaves(shared), "vec_id long, vector array<float>, leaf long"), "leaves")
    distinct = asked.groupBy("same").agg(F.first("vector").alias("vector"))
    visits = stored(distinct.mapInArrow(_visits(shared, most, k + 1), "same long, vector array<float>, leaves array<long>")
                    .select("same", "vector", F.explode("leaves").alias("leaf")), "visits")
    pairs = _blocks(placed, BLOCK_ROWS, "rows", "vec_id", "vector").join(_blocks(visits, BLOCK_QUERIES, "asked", "same", "vector"), "leaf")
    found = pairs.select("rows", "asked").mapInArrow(_nearest(k + 1), "same long, vec_id long, score double")
    order = [F.desc("score"), F.asc("vec_id")]
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("same").orderBy(*order))).filter(F.col("rank") <= k + 1)
    lists = best.groupBy("same").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found"))
    own = asked.select(F.col("vec_id").alias("query_id"), "same").distinct().join(lists, "same")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("place", "x")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "x.vec_id", "x.score")

"""Near-duplicate documents by exact Jaccard similarity of word shingles.

A size-aware join: two sets of similar sizes whose similarity reaches the
threshold differ in at most D members, and D follows from the sizes. Members
are dealt over ``cells`` by their hash, so that two similar sets agree on all
but D cells entirely.

* Small sets are light: they have D + 2 cells, and each pair of cells, a subset
  of fixed size, becomes a key. Similar sets share at least one such subset.
* Large sets are heavy: they have more than D cells and each cell's content
  names an inverted list. Similar sets meet in at least one list.

The number of subsets grows with the square of D and that of lists with D
alone; a set takes the way that writes fewer rows, which is the boundary.

No key is ever dropped, and candidate pairs are checked on their whole sets, so
the links are exact. Sets that meet in a key are first compared with one hub of
that key. Those that are still in different components afterwards are compared with
each other by their sizes and outlines, in blocks within tasks, and only pairs that
may be similar become rows. A group of thousands of linked copies thus costs
about as many comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.llm.components import components
from haulkit.llm.storage import stored
from haulkit.llm.words import SPACED_FOLDED, U64, blocks_of_texts, mix, rolling, words_of_texts

#: Each class of set sizes ends where it has grown by this factor.
CLASS_RATIO = 1.5


class Scheme:
    """Size classes and their cells for a similarity of ``num / den``."""

    def __init__(self, width: int, num: int, den: int):
        if not 0.67 <= num / den < 1:
            raise ValueError("the similarity must be at least 0.67 and less than 1")
        self.width, self.num, self.den = width, num, den
        # A cell with fewer members says little; some of these are made up for by more cells.
        self.least = 2 if width < 5 else 1

    def edge(self, j: int) -> int:
        """Smallest set size of class j."""
        while len(_edges) <= j:
            _edges.append(max(_edges[-1] + 1, int(_edges[-1] * CLASS_RATIO)))
        return _edges[j]

    def classes(self, n: int) -> list[int]:
        """The class of ``n`` members, and the next if a similar larger set can lie there."""
        j = 0
        while self.edge(j + 1) <= n:
            j += 1
        return [j, j + 1] if n * self.den >= self.num * self.edge(j + 1) else [j]

    @lru_cache(maxsize=None)
    def cells(self, j: int) -> tuple[int, int, bool, np.ndarray]:
        """Differences D, spare cells, whether light, and the cells' lower bounds."""
        top = self.edge(j + 1) - 1
        most = 2 * top * (self.den - self.num) // (self.den + self.num)
        spare = 2 + most // 8
        light = (most + 2) * (most + 1) // 2 <= most + 1 + spare
        k = most + 2 if light else most + 1 + spare
        bounds = np.array([(i << 64) // k for i in range(k)], dtype=U64)
        return most, spare, light, bounds

    def keys(self, members: np.ndarray) -> np.ndarray:
        """Join keys of a sorted set of hashes; similar sets share at least one."""
        sums = np.zeros(len(members) + 1, U64)
        np.cumsum(mix(members), out=sums[1:])
        out = []
        for j in self.classes(len(members)):
            most, spare, light, bounds = self.cells(j)
            if most == 0:  # only equal sets are similar
                continue
            at = np.append(np.searchsorted(members, bounds), len(members))
            content = mix((sums[at[1:]] - sums[at[:-1]]) ^ mix(np.arange(len(bounds), dtype=U64) + U64(j << 32)))
            if light:
                a, b = np.triu_indices(len(bounds), 1)
                out.append(mix(content[a] * U64(3) + content[b]))
            else:
                full = np.diff(at) >= self.least
                # Two similar sets agree on more than ``spare`` cells. Unless both have
                # more sparse cells than that, one of those they agree on is full.
                out.append(content[full] if len(full) - full.sum() <= spare else content)
        return np.concatenate(out) if out else np.empty(0, U64)


_edges = [1]


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: runs of ``width`` words,
    the whole text if it has fewer, nothing if it has none."""
    for _, _, data, offsets in blocks_of_texts(column):
        words, at = words_of_texts(SPACED_FOLDED, data, offsets)
        runs = rolling(words, width)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= width:
                own = np.sort(runs[a:b - width + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            elif b > a:
                yield rolling(words[a:b], b - a) ^ U64(b - a)
            else:
                yield words[:0]


def _node(members: np.ndarray) -> int:
    """Names a set; 0 is the empty one."""
    if not len(members):
        return 0
    return int(mix(np.array([np.add.reduce(mix(members)) + U64(len(members))], U64)).view(np.int64)[0])


def _parities(members: np.ndarray) -> np.ndarray:
    """256 parity bits as four longs; two sets differ in at least as many members as bits."""
    bits = np.bincount((members & U64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(bits.astype(bool)).view(np.int64)


BITS = ["bits0", "bits1", "bits2", "bits3"]


def _describe(scheme: Scheme):
    def run(batches):
        seen = set()  # copies of a set write its keys once for each task
        for batch in batches:
            nodes, sizes, bits, outlines, keys = [], [], [], [], []
            for own in shingle_sets(batch.column("text"), scheme.width):
                node = _node(own)
                nodes.append(node)
                sizes.append(len(own))
                bits.append(_parities(own))
                outlines.append(None if node in seen or not len(own) else _outline(own).tobytes())
                keys.append(own[:0] if node in seen else scheme.keys(own))
                seen.add(node)
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            keys = np.concatenate([np.empty(0, U64), *keys]).view(np.int64)
            bits = np.array(bits, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 *(pa.array(bits[:, i]) for i in range(4)), pa.array(outlines, pa.binary()), pa.ListArray.from_arrays(ends, keys)],
                names=["doc_id", "row", "node", "n_shingles", *BITS, "outline", "keys"])
    return run


def _outline(members: np.ndarray) -> np.ndarray:
    """Parity bits, at least one for each member, so that they tell sets of any size apart.
    Bits of half the number are the first half XOR the second."""
    n = max(64, 1 << (len(members) - 1).bit_length())
    return np.packbits((np.bincount((members & U64(n - 1)).astype(np.int64), minlength=n) & 1).astype(bool))


def _outlines(*columns: pa.Array) -> list[np.ndarray]:
    """Outlines as rows of longs, all as long as the shortest. Rows of different sets
    differ in at most as many bits as the sets do in members."""
    columns = [[np.frombuffer(x.as_buffer(), U64) for x in column] for column in columns]
    size = min((len(x) for column in columns for x in column), default=1)

    def fold(x):
        while len(x) > size:
            x = x[:len(x) // 2] ^ x[len(x) // 2:]
        return x
    return [np.array([fold(x) for x in column], U64).reshape(-1, size) for column in columns]


def _members(width: int):
    def run(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), width))
            yield pa.RecordBatch.from_pydict({
                "node": pa.array([_node(x) for x in sets], pa.int64()), "n": pa.array([len(x) for x in sets], pa.int64()),
                "outline": pa.array([_outline(x).tobytes() for x in sets], pa.binary()),
                "members": pa.array([x.tobytes() for x in sets], pa.binary())})
    return run


def _screen(num: int, den: int):
    def run(batches):
        for batch in batches:
            near = []
            for i, n in enumerate(batch.column("n").to_pylist()):
                a, b = _outlines(batch.column("outline_a").slice(i, 1), batch.column("outline_b").slice(i, 1))
                near.append(int(np.bitwise_count(a ^ b).sum(dtype=np.int64)) * (den + num) <= n * (den - num))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
    return run


def _compare(num: int, den: int):
    def run(batches):
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("members_a"), batch.column("members_b")):
                a, b = (np.frombuffer(x.as_buffer(), U64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(den * shared >= num * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def near_duplicates(docs: DataFrame, width: int = 5, similarity: tuple[int, int] = (4, 5)) -> DataFrame:
    """``(doc_id, row, n_shingles, component, component_id)`` for each row of ``docs``.

    Words are what white space separates, A-Z lower-cased. Two documents are
    linked when the shared part of their distinct ``width``-word shingles is at
    least ``similarity`` (a fraction: numerator, denominator) of the united
    part. ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included. ``component`` names the same group, also where
    ids repeat or are null, and ``row`` is a hash of id and text. A text with
    fewer words than ``width`` is one shingle; a text without words has none, a null
    component and no links. Null ids are left out of the minimum. An empty
    table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    sets = stored(texts.mapInArrow(
        _describe(Scheme(width, *similarity)),
        f"doc_id long, row long, node long, n_shingles long, {', '.join(f'{b} long' for b in BITS)}, outline binary, keys array<long>"), "sets")
    nodes = sets.filter("n_shingles > 0").groupBy("node").agg(
        F.min("row").alias("row"), F.min("n_shingles").alias("n"), *(F.min(b).alias(b) for b in BITS))

    # A set has many keys, so that even a group that holds most documents puts
    # only a small share of all rows under one key.
    keys = sets.select("node", F.explode("keys").alias("key")).repartition("key")
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("other")).filter("hub < other")
    met = stored(keys.join(hubs.select("key", "hub"), "key").distinct(), "met")
    stars = met.filter("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    stars = stored(_plausible(stars, nodes, similarity), "stars")
    links = stored(_verified(stars, nodes, texts, width, similarity), "links")
    roots = components(links)

    # Sets that met in a key and aren't connected yet are compared with each other.
    open_ = met.join(roots, "node", "left").select("hub", "node", F.coalesce("root", "node").alias("root")).distinct()
    mixed = open_.groupBy("hub").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
    open_ = open_.join(mixed.filter("low < high").select("hub", "size"), "hub").join(
        sets.filter("outline is not null").select("node", F.col("n_shingles").alias("n"), "outline").dropDuplicates(["node"]), "node")
    rest = stored(_within(open_, similarity).distinct().join(stars, ["a", "b"], "left_anti"), "rest")
    if not rest.isEmpty():
        roots = components(links.unionByName(_verified(rest, nodes, texts, width, similarity)))

    rows = sets.select("doc_id", "row", "node", "n_shingles").join(roots, "node", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")))
    smallest = rows.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.drop("component_id").join(smallest, "component", "left").select(
        "doc_id", "row", "n_shingles", "component",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: tuple[int, int] = (4, 5)) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the
    smallest ``doc_id``. Texts without words stay; rows of equal id and text are one document."""
    found = stored(near_duplicates(docs, width, similarity), "groups")
    first = found.filter("n_shingles > 0").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row")
    kept = first.unionByName(found.filter("n_shingles = 0").select("row").distinct()).withColumnRenamed("row", "__row")
    row = F.xxhash64(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.withColumn("__row", row).join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)


def _plausible(pairs: DataFrame, nodes: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Leaves out pairs whose sizes or parity bits already show too many differences."""
    num, den = similarity
    for x in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(x), F.struct("n", *BITS).alias(f"of_{x}")), x)
    differ = sum((F.bit_count(F.col(f"of_a.{b}").bitwiseXOR(F.col(f"of_b.{b}"))) for b in BITS), F.lit(0))
    apart = F.greatest(differ, F.abs(F.col("of_a.n") - F.col("of_b.n")))
    return pairs.filter(apart * (den + num) <= (F.col("of_a.n") + F.col("of_b.n")) * (den - num)).select("a", "b")


#: Sets of one hub are compared in blocks of about so many.
BLOCK_SETS = 512


def _within(sets: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Plausible pairs ``(a, b)`` of sets with the same ``hub`` and different ``root``.

    Sizes and outlines are compared block by block within tasks, so that only pairs
    that pass become rows, however many sets a hub has.
    """
    num, den = similarity

    def run(batches):
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.stack([side.values.field(i).to_numpy() for i in range(3)]) for side in (left, right))
                size = x[2][:, None] + y[2]
                near = (np.abs(x[2][:, None] - y[2]) * (den + num) <= size * (den - num)) & (x[1][:, None] != y[1])
                of_x, of_y = _outlines(left.values.field(3), right.values.field(3))
                for i in np.flatnonzero(near.any(1)).tolist():
                    j = np.flatnonzero(near[i])
                    near[i, j] = np.bitwise_count(of_x[i] ^ of_y[j]).sum(1, dtype=np.int64) * (den + num) <= size[i, j] * (den - num)
                i, j = np.nonzero(near)
                found.append(np.stack([np.minimum(x[0][i], y[0][j]), np.maximum(x[0][i], y[0][j])]))
            pairs = np.unique(np.concatenate(found, 1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK_SETS))
    blocks = sets.groupBy("hub", block.alias("block")).agg(F.collect_list(F.struct("node", "root", "n", "outline")).alias("sets"))
    left, right = (blocks.select("hub", F.col("block").alias(f"{x}_block"), F.col("sets").alias(x)) for x in ("left", "right"))
    return left.join(right, "hub").filter("left_block <= right_block").select("left", "right").mapInArrow(run, "a long, b long")


#: So many slots tell most texts that aren't wanted without a shuffle; the table of slots can't be larger.
SLOTS = 1 << 18


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, similarity: tuple[int, int]) -> DataFrame:
    """The pairs of nodes ``(a, b)`` whose whole sets reach the similarity."""
    wanted = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    wanted = stored(nodes.join(wanted, "node").select("row"), "wanted")
    slots = wanted.select(F.pmod("row", F.lit(SLOTS)).alias("slot")).distinct()
    members = (texts.withColumn("slot", F.pmod("row", F.lit(SLOTS)))
               .join(F.broadcast(slots), "slot", "left_semi").select("row", "text")
               .join(wanted, "row", "left_semi").dropDuplicates(["row"]).select("text")
               .mapInArrow(_members(width), "node long, n long, outline binary, members binary"))
    members = stored(members, "members")
    # Whole sets travel only for pairs that their outlines don't tell apart.
    for x in "ab":
        pairs = pairs.join(members.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("outline").alias(f"outline_{x}")), x)
    pairs = stored(pairs.select("a", "b", "outline_a", "outline_b", (F.col("n_a") + F.col("n_b")).alias("n"))
                   .mapInArrow(_screen(*similarity), "a long, b long"), "screened")
    for x in "ab":
        pairs = pairs.join(members.select(F.col("node").alias(x), F.col("members").alias(f"members_{x}")), x)
    return pairs.mapInArrow(_compare(*similarity), "a long, b long")

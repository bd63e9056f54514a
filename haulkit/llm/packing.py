"""Packing of tokenised documents into as few sequences as possible.

Only documents longer than a sequence are cut. The pieces are dealt over blocks
of bounded size, and each block is packed by a grouping genetic algorithm: a
child takes over whole well-filled sequences of one parent, drops the other
parent's sequences that hold the same documents, and best-fits the displaced
documents into what is left. Several islands evolve each block apart from each other;
then the best packing of each island migrates to the next one, and they go on.

Sequences that stay poorly filled are opened again and their pieces dealt over
fewer blocks, until one block holds them all. The loss at the edge of a
block thus occurs once for the whole corpus.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.llm.storage import stored
from haulkit.llm.tokens import tokenizer
from haulkit.llm.words import blocks_of_texts

BLOCK_PIECES = 4000
ISLANDS = 2
IDS_AT_ONCE = 4_000_000


def squeeze(ids: np.ndarray, codec: zstandard.ZstdCompressor) -> bytes:
    """Token ids in little room: first the lowest byte of each, then the next ones, which are mostly alike."""
    return codec.compress(np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def expand(data: bytes, codec: zstandard.ZstdDecompressor) -> np.ndarray:
    """The ids that ``squeeze`` was given."""
    return np.ascontiguousarray(np.frombuffer(codec.decompress(data), np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _pieces(path: str, capacity: int, end_id: int, with_ids: bool):
    def run(batches):
        encoder, codec = tokenizer(path), zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for row, to, data, offsets in blocks_of_texts(batch.column("text")):
                ids, at = encoder.encode(data, offsets)
                out = []
                for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start:start + capacity]
                        out.append((row + i, piece, start, len(part), zlib.crc32(part), squeeze(part, codec) if with_ids else None))
                rows, piece, start, length, crc, part = zip(*out)
                columns = {"doc_id": batch.column("doc_id").take(pa.array(rows)), "piece": pa.array(piece, pa.int32()),
                           "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
                yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(part, pa.binary())} if with_ids else {}))
        encoder.forget()
    return run


def _expanded(batches):
    """Rows with ``ids`` as numbers again, in batches of a bounded number of ids."""
    codec = zstandard.ZstdDecompressor()
    for batch in batches:
        at = batch.schema.get_field_index("ids")
        block = np.cumsum(batch.column("length").to_numpy()) // IDS_AT_ONCE
        for first, rows in zip(*np.unique(block, return_index=True, return_counts=True)[1:]):
            some = batch.slice(first, rows)
            ids = [expand(x, codec) for x in some.column(at).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield some.set_column(at, "ids", pa.ListArray.from_arrays(ends, np.concatenate(ids)))


def best_fit(lengths: np.ndarray, items: np.ndarray, bins: np.ndarray, room: np.ndarray, capacity: int) -> np.ndarray:
    """Puts ``items``, longest first, each where it leaves least room; returns the room of all bins."""
    room = room.tolist()
    shortest = int(lengths[items].min()) if len(items) else 0
    free = sorted((r, b) for b, r in enumerate(room) if r >= shortest)
    for item in items[np.argsort(-lengths[items], kind="stable")].tolist():
        need = int(lengths[item])
        k = bisect_left(free, (need, -1))
        if k < len(free):
            left, b = free.pop(k)
        else:
            left, b = capacity, len(room)
            room.append(capacity)
        bins[item], room[b] = b, left - need
        if room[b] >= shortest:
            insort(free, (room[b], b))
    return np.array(room, np.int64)


def _room(lengths, bins, capacity):
    return capacity - np.bincount(bins, lengths).astype(np.int64)


def _cross(lengths, one, two, capacity, rng):
    """``two`` with whole well-filled sequences of ``one`` in place of those that hold the same pieces."""
    room = _room(lengths, one, capacity)
    good = np.flatnonzero(room <= np.quantile(room, 0.5))
    taken = np.isin(one, good[rng.random(len(good)) < rng.uniform(0.2, 0.8)])
    broken = np.isin(two, two[taken])
    child = np.where(taken, one + int(two.max()) + 1, two)
    loose = np.flatnonzero(broken & ~taken)
    kept = np.ones(len(child), bool)
    kept[loose] = False
    names, child[kept] = np.unique(child[kept], return_inverse=True)
    room = capacity - np.bincount(child[kept], lengths[kept], len(names)).astype(np.int64)
    best_fit(lengths, loose, child, room, capacity)
    return child


def evolve(lengths: np.ndarray, capacity: int, guests: list[np.ndarray], seed: int, size: int = 4, children: int = 12) -> np.ndarray:
    """The sequence of each piece in the best packing found. ``guests`` are packings to start from."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)

    def rank(bins):  # fewest sequences; among equals, room gathered in few of them
        room = _room(lengths, bins, capacity)
        return len(room), -int((room.astype(float) ** 2).sum())

    people = [g.copy() for g in guests]
    while len(people) < size:
        bins = np.zeros(len(lengths), np.int64)
        # The first is plain best fit; others get a random part of the pieces first.
        early = rng.random(len(lengths)) < (0.3 if people else 0)
        room = best_fit(lengths, np.flatnonzero(early), bins, np.empty(0, np.int64), capacity)
        best_fit(lengths, np.flatnonzero(~early), bins, room, capacity)
        people.append(bins)
    people.sort(key=rank)
    for _ in range(children):
        if rank(people[0])[0] == least:
            break
        one, two = rng.choice(len(people), 2, replace=False)
        people = sorted([*people, _cross(lengths, people[one], people[two], capacity, rng)], key=rank)[:size]
    return people[0]


def _island(capacity: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["guest", "length", "piece_id"])
        packings = [g for _, g in group.groupby("guest")]
        own = packings[0]
        guests = [g["bin"].to_numpy(np.int64) for g in packings if g["bin"].iloc[0] >= 0]
        seed = int(own["block"].iloc[0]) * ISLANDS + int(own["island"].iloc[0]) + 1_000_003 * len(guests)
        bins = evolve(own["length"].to_numpy(np.int64), capacity, guests, seed)
        return own.assign(bin=bins, bins=int(bins.max()) + 1)[["block", "island", "piece_id", "length", "bin", "bins"]]
    return run


PACKED = "block long, island int, piece_id long, length long, bin long, bins long"


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``(piece_id, sequence_id, offset)`` for pieces (``piece_id`` unique, ``length`` from 1 to ``capacity``)."""
    full = pieces.filter(F.col("length") == capacity).select(
        "piece_id", (-F.col("piece_id") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, left, level = [full], pieces.filter(F.col("length") < capacity).select("piece_id", "length"), 0
    while True:
        blocks = max(1, round(left.count() / BLOCK_PIECES))
        dealt = left.withColumns({"block": F.pmod(F.xxhash64("piece_id", F.lit(level)), F.lit(blocks)),
                                  "island": F.explode(F.array(*(F.lit(i) for i in range(ISLANDS)))),
                                  "guest": F.lit(0), "bin": F.lit(-1).cast("long")})
        first = stored(dealt.groupBy("block", "island").applyInPandas(_island(capacity), PACKED), "islands")
        settlers = first.select("block", "island", "piece_id", "length", F.lit(0).alias("guest"), "bin")
        migrants = settlers.withColumns({"island": (F.col("island") + 1) % ISLANDS, "guest": F.lit(1)})
        second = stored(settlers.unionByName(migrants).groupBy("block", "island")
                        .applyInPandas(_island(capacity), PACKED), "islands")
        best = second.groupBy("block").agg(F.min(F.struct("bins", "island")).alias("best"))
        packed = second.join(best, "block").filter("island = best.island").select(
            "piece_id", "length", (F.lit(level << 56) + F.col("block") * (1 << 20) + F.col("bin")).alias("sequence_id"))
        filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("filled"))
        packed = packed.join(filled, "sequence_id")
        # At least half of the sequences are done with, so that the levels end.
        enough = filled.agg(F.percentile_approx("filled", 0.5)).first()[0] or 0
        closed = packed if blocks == 1 else packed.filter(F.col("filled") >= enough)
        # A sequence holds at most ``capacity`` pieces, so the window is small.
        done.append(closed.withColumn("offset", F.expr(
            "sum(length) over (partition by sequence_id order by piece_id) - length")).select("piece_id", "sequence_id", "offset"))
        if blocks == 1:
            break
        left = stored(packed.filter(F.col("filled") < enough).select("piece_id", "length"), "open")
        level += 1
    out = done[0]
    for x in done[1:]:
        out = out.unionByName(x)
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Pieces of all ``docs`` with their place in sequences of at most ``capacity`` tokens.

    A document is the ids of its text, without special tokens, then ``end_id``; a
    null or empty text has just that. Returns for each piece ``doc_id``,
    ``piece`` (from 0), ``start`` in the document, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` in the sequence and, if asked for, ``ids``.
    Repeated rows are packed as often as they occur.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    pieces = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(
        _pieces(tokenizer_path, capacity, end_id, with_ids), schema)
    pieces = stored(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    # Places are small beside ids: hashed, they spare the sort of the ids.
    places = pack(pieces.select("piece_id", "length"), capacity).hint("shuffle_hash")
    packed = pieces.join(places, "piece_id").drop("piece_id")
    if not with_ids:
        return packed
    return packed.mapInArrow(_expanded, ", ".join(f"{c} {'array<int>' if c == 'ids' else t}" for c, t in packed.dtypes))


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of each sequence, from pieces packed with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))

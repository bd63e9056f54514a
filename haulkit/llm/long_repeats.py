"""Removal of long passages that an earlier document already has.

Equal passages are found by recompression. In rounds, neighbouring tokens are
replaced by new symbols: first runs of one token, then pairs whose left half
falls into one random class and whose right half into the other. A symbol's name
is a hash of what it stands for, so the same name means the same words in every
document and on every executor. The inside of a repeated passage is
therefore parsed alike wherever it stands, and only its ends can differ.

Each symbol knows the stretch of words that settled its parse. A window of words
can only recur in another document if every symbol settled inside it does, so
symbols are counted over all documents first, and only windows without a symbol
of one document alone are compared. These are compared by a hash of all their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.llm.marks import mark, marked
from haulkit.llm.storage import stored
from haulkit.llm.words import SPACED, U64, blocks_of_texts, mix, rolling, words_of_texts

#: Rounds of pairing; each leaves about three quarters of the symbols.
ROUNDS = 7


def parse(words: np.ndarray, at: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of joined texts that begin at word ``at[i]`` and end at ``at[i + 1]``:
    name, and the first and end word of the stretch that settles it.

    A stretch that depends on where its text begins or ends reaches beyond it.
    """
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    n = len(words)
    if not n:
        return words, text, text
    # Runs of one token, told apart by the words before and after them.
    new = np.append(True, (words[1:] != words[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new)
    end = np.append(first[1:], n)
    length = end - first
    name = np.where(length > 1, mix(words[first] + length.astype(U64)), words[first])
    text, low, high = text[first], first - 1, end + 1
    for r in range(rounds):
        right = (mix(name + U64(r + 1)) & U64(1)).astype(bool)
        same = text[1:] == text[:-1]
        joins = np.flatnonzero(~right[:-1] & right[1:] & same)
        # A left half that stays alone has seen the symbol after it, a right half the one before it.
        seen_high, seen_low = high.copy(), low.copy()
        seen_high[:-1] = np.where(~right[:-1], np.where(same, np.maximum(high[:-1], high[1:]), n + 1), high[:-1])
        seen_low[1:] = np.where(right[1:], np.where(same, np.minimum(low[1:], low[:-1]), -1), low[1:])
        if not right[-1]:
            seen_high[-1] = n + 1
        if right[0]:
            seen_low[0] = -1
        pair = mix(name[joins] * U64(0xD6E8FEB86659FD93) + name[joins + 1])
        pair_low, pair_high = np.minimum(low[joins], low[joins + 1]), np.maximum(high[joins], high[joins + 1])
        name, low, high = name.copy(), seen_low, seen_high
        name[joins], low[joins], high[joins] = pair, pair_low, pair_high
        stay = np.ones(len(name), bool)
        stay[joins + 1] = False
        name, text, low, high = name[stay], text[stay], low[stay], high[stay]
    low = np.where(low < at[text], -1, low)
    high = np.where(high > at[text + 1], n + 1, high)
    return name, low, high


#: Shared symbols are marked in a table of this many bits, whatever the size of
#: the corpus. Two symbols on one bit cause needless comparisons, nothing else.
FILTER_BITS = 1 << 26


def _symbols(window: int):
    """One row for each settled symbol of each document."""
    def run(batches):
        for batch in batches:
            ids = batch.column("__doc").to_numpy()
            for row, _, data, offsets in blocks_of_texts(batch.column("__text")):
                words, at = words_of_texts(SPACED, data, offsets)
                name, low, high = parse(words, at)
                settled = (low >= 0) & (high <= len(words)) & (high - low <= window)
                doc = ids[row + np.searchsorted(at, low[settled], "right") - 1]
                yield pa.RecordBatch.from_arrays([pa.array(name[settled].view(np.int64)), pa.array(doc)], names=["symbol", "doc"])
    return run


def _windows(window: int, marks, repeated=None):
    """Start and hash of each window that has no settled symbol of one document alone,
    and, if these are known by now, whose hash is marked as ``repeated``."""
    def run(batches):
        shared = marks.value
        for batch in batches:
            ids, keys = batch.column("__doc").to_numpy(), batch.column("__row").to_numpy()
            for row, _, data, offsets in blocks_of_texts(batch.column("__text")):
                words, at = words_of_texts(SPACED, data, offsets)
                if len(words) < window:
                    continue
                name, low, high = parse(words, at)
                alone = ~marked(shared, name) & (low >= 0) & (high <= len(words)) & (high - low <= window)
                # Windows from ``high - window`` to ``low`` hold the symbol.
                ruled_out = np.bincount(np.maximum(high[alone] - window, 0), minlength=len(words) + 1)
                ruled_out -= np.bincount(low[alone] + 1, minlength=len(words) + 1)
                start = np.flatnonzero(np.cumsum(ruled_out)[:len(words) - window + 1] == 0)
                text = np.searchsorted(at, start, "right") - 1
                inside = start + window <= at[text + 1]
                start, text = start[inside], text[inside]
                name = rolling(words, window)[start]
                if repeated:
                    kept = marked(repeated.value, name)
                    start, text, name = start[kept], text[kept], name[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), pa.array(ids[row + text]),
                     pa.array(keys[row + text]), pa.array((start - at[text]).astype(np.int32))],
                    names=["window", "__doc", "__row", "at"])
    return run


def _cut(window: int):
    """Joins the words outside the windows that start at ``__starts``."""
    def run(batches):
        for batch in batches:
            texts, total, removed = [], [], []
            for text, starts in zip(batch.column("__text"), batch.column("__starts")):
                words = text.as_buffer().to_pybytes().split()
                total.append(len(words))
                if starts.is_valid:
                    edge = np.zeros(len(words) + 1, np.int64)
                    starts = starts.values.to_numpy()
                    edge[starts] += 1
                    edge[starts + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
                removed.append(total[-1] - len(words))
                texts.append(b" ".join(words))
            out = batch.drop_columns(["__text", "__starts"])
            for name, values in (("text", pa.array(texts, pa.binary()).cast(pa.string())),
                                 ("n_words", pa.array(total, pa.int64())), ("n_removed", pa.array(removed, pa.int64()))):
                out = out.append_column(name, values)
            yield out
    return run


def drop_long_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with each word removed that lies in a run of ``window`` words
    which also occurs in a document with a smaller ``doc_id``.

    Words are what white space separates; those kept are joined by one space.
    ``n_words`` (before) and ``n_removed`` are added and replace columns of
    these names; the other columns stay. Runs are judged on the texts as given.
    Repeats within one document stay, as do texts shorter than ``window``.
    """
    doc, text = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(doc.alias("__doc"), text.alias("__text")).withColumn("__row", F.xxhash64("__doc", "__text"))

    symbols = keyed.select("__doc", "__text").mapInArrow(_symbols(window), "symbol long, doc long")
    shared = symbols.groupBy("symbol").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).filter("low < high")
    marks = mark(shared, "symbol", FILTER_BITS)
    columns = "window long, __doc long, __row long, at int"
    first = stored(keyed.mapInArrow(_windows(window, marks), columns).groupBy("window")
                   .agg(F.min("__doc").alias("first"), F.max("__doc").alias("last")).filter("first < last"), "windows")
    # Hashing the texts again is cheaper than keeping and shuffling windows that don't recur.
    windows = keyed.mapInArrow(_windows(window, marks, mark(first, "window", FILTER_BITS)), columns)
    starts = (windows.join(first.select("window", "first"), "window").filter("__doc > first")
              .groupBy("__doc", "__row").agg(F.collect_set("at").alias("__starts")))
    kept = [c for c in docs.columns if c.lower() not in ("text", "n_words", "n_removed")]
    joined = (docs.withColumns({"__doc": doc, "__text": text}).withColumn("__row", F.xxhash64("__doc", "__text"))
              .join(starts, ["__doc", "__row"], "left").select(*kept, "__text", "__starts"))
    schema = joined.drop("__text", "__starts").schema.add("text", "string").add("n_words", "long").add("n_removed", "long")
    return joined.mapInArrow(_cut(window), schema).select(
        *[c for c in docs.columns if c.lower() not in ("n_words", "n_removed")], "n_words", "n_removed")

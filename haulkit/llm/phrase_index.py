"""Test passages that leaked into a training corpus.

The corpus gets a positional inverted index: for each term, the documents and
positions where it stands. A test item is cut into phrases of neighbouring
words. Each phrase starts from the list of its rarest term and intersects it with that
of the next rarest, both moved back by the terms' offsets in the phrase, so
common words are never looked up. What remains is compared with the text word by
word and is an exact match, or a proximity match if only the rare terms stand
at their distance.

Terms are counted over the whole corpus first. Only lists that a phrase
starts from are stored, which keeps the index small beside the corpus.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.llm.marks import mark, marked
from haulkit.llm.storage import stored
from haulkit.llm.words import ALPHANUMERIC_FOLDED, U64, blocks_of_texts, rolling, words_of_texts

FILTER_BITS = 1 << 22
#: So many slots tell most texts without a candidate apart before a shuffle.
SLOTS = 1 << 18


def _phrases(window: int):
    def run(batches):
        for batch in batches:
            items, names, lengths, terms = [], [], [], []
            for row, _, data, offsets in blocks_of_texts(batch.column("text")):
                words, at = words_of_texts(ALPHANUMERIC_FOLDED, data, offsets)
                for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                    size = min(window, b - a)
                    for k, name in enumerate(rolling(words[a:b], size).tolist() if size else []):
                        items.append(batch.column("item")[row + i].as_py())
                        names.append(name)
                        lengths.append(size)
                        terms.append(words[a + k:a + k + size].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(np.array(names, U64).view(np.int64)), pa.array(lengths, pa.int32()),
                 pa.array(terms, pa.list_(pa.int64()))], names=["item", "phrase", "length", "terms"])
    return run


def _count_terms(wanted):
    def run(batches):
        for batch in batches:
            found = [np.empty(0, U64)]
            for _, _, data, offsets in blocks_of_texts(batch.column("text")):
                words, _ = words_of_texts(ALPHANUMERIC_FOLDED, data, offsets)
                found.append(words[marked(wanted.value, words)])
            terms, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], names=["term", "n"])
    return run


def _postings(wanted):
    def run(batches):
        for batch in batches:
            sizes, ends, terms, places = [], [np.zeros(1, np.int64)], [np.empty(0, U64)], [np.empty(0, np.int64)]
            for _, _, data, offsets in blocks_of_texts(batch.column("text")):
                words, at = words_of_texts(ALPHANUMERIC_FOLDED, data, offsets)
                kept = np.flatnonzero(marked(wanted.value, words))
                sizes.append(np.diff(at))
                ends.append(ends[-1][-1] + np.searchsorted(kept, at[1:]))
                terms.append(words[kept])
                places.append(kept - at[np.searchsorted(at, kept, "right") - 1])
            ends = pa.array(np.concatenate(ends).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(np.concatenate([np.empty(0, np.int64), *sizes])),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(terms).view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(places).astype(np.int32)))],
                names=["doc_id", "row", "n_words", "terms", "places"])
    return run


def _compare(batches):
    """Splits the candidates of each text into exact and proximity matches."""
    for batch in batches:
        hits, exact, near = [], [], []
        columns = [batch.column("text"), batch.column("found")]
        for text, found in zip(*columns):
            words, _ = words_of_texts(ALPHANUMERIC_FOLDED, np.frombuffer(text.as_buffer(), np.uint8),
                                      np.array([0, len(text.as_buffer())]))
            edge, same, other = np.zeros(len(words) + 1, np.int64), set(), set()
            by_length = defaultdict(list)
            for x in found.as_py():
                by_length[x["length"]].append((x["start"], x["phrase"]))
            for length, pairs in by_length.items():
                starts, phrases = (np.array(x, np.int64) for x in zip(*pairs))
                runs = rolling(words, length).view(np.int64)
                match = (starts >= 0) & (starts < len(runs))
                match[match] = runs[starts[match]] == phrases[match]
                np.add.at(edge, starts[match], 1)
                np.add.at(edge, starts[match] + length, -1)
                same.update(phrases[match].tolist())
                other.update(phrases[~match].tolist())
            hits.append(int(np.count_nonzero(np.cumsum(edge[:-1]))))
            exact.append(list(same))
            near.append(list(other - same))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(hits, pa.int64()), pa.array(exact, pa.list_(pa.int64())), pa.array(near, pa.list_(pa.int64()))],
            names=["row", "n_hit", "exact", "near"])


def find_items(docs: DataFrame, items: DataFrame, window: int = 13, slack: int = 3) -> DataFrame:
    """What each row of ``docs`` (``doc_id``, ``text``) has of the test ``items`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
    A phrase is ``window`` neighbouring words of an item, or the whole item if
    it has fewer. Returns ``doc_id``, ``row`` (a hash of id and text), ``n_words``,
    ``n_hit`` (words inside any occurrence of a phrase), ``items`` (ids of the items with
    an occurring phrase, sorted as strings) and ``near_items`` (ids of items of
    which only the two rarest terms of a phrase, among those that ``docs`` has, stand within
    ``slack`` words of their distance). Texts or items without words match nothing. An item
    without id is listed as an empty string.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    phrases = stored(items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("string"))
                     .mapInArrow(_phrases(window), "item string, phrase long, length int, terms array<long>"), "phrases")

    distinct = phrases.dropDuplicates(["phrase"])
    terms = distinct.select("phrase", "length", F.posexplode("terms").alias("offset", "term"))
    counts = (texts.select("text").mapInArrow(_count_terms(mark(terms, "term", FILTER_BITS)), "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")))
    # A phrase with a term that no document has cannot occur, but two others may still stand near each other.
    plans = (terms.join(counts, "term").groupBy("phrase", "length")
             .agg(F.sort_array(F.collect_list(F.struct("n", "offset", "term"))).alias("rarest"))
             .filter((F.size("rarest") > 1) | (F.col("length") == 1))
             .select("phrase", "length", F.get("rarest", F.lit(0)).alias("first"), F.get("rarest", F.lit(1)).alias("second")))
    plans = stored(plans, "plans")
    anchors = plans.select("first.term").unionByName(plans.select("second.term"))
    index = stored(texts.mapInArrow(_postings(mark(anchors, "term", FILTER_BITS)),
                                    "doc_id long, row long, n_words long, terms array<long>, places array<int>"), "index")

    postings = index.select("row", F.explode(F.arrays_zip("terms", "places")).alias("p")).select(
        "row", F.col("p.terms").alias("term"), F.col("p.places").alias("place"))
    starts = (plans.withColumn("term", F.col("first.term")).join(postings, "term")
              .select("row", "phrase", "length", "second", "place", (F.col("place") - F.col("first.offset")).alias("start"))
              .filter(F.col("start") >= -slack))
    follows = postings.select(F.col("row").alias("row2"), F.col("term").alias("term2"), F.col("place").alias("place2"))
    both = starts.filter("second is not null").join(
        follows, (F.col("row") == F.col("row2")) & (F.col("second.term") == F.col("term2")) & (F.col("place2") != F.col("place"))
        & (F.abs(F.col("place2") - F.col("start") - F.col("second.offset")) <= slack), "left_semi")
    found = stored(both.unionByName(starts.filter("second is null")).groupBy("row").agg(
        F.collect_set(F.struct("start", "phrase", "length")).alias("found")), "found")

    slots = found.select(F.pmod("row", F.lit(SLOTS)).alias("slot")).distinct()
    matches = stored(texts.withColumn("slot", F.pmod("row", F.lit(SLOTS)))
                     .join(F.broadcast(slots), "slot", "left_semi").select("row", "text")
                     .join(found, "row").dropDuplicates(["row"])
                     .mapInArrow(_compare, "row long, n_hit long, exact array<long>, near array<long>"), "matches")
    names = phrases.select("phrase", "item").distinct()
    listed = matches.select("row", "n_hit")
    for kind, column in (("exact", "items"), ("near", "near_items")):
        own = (matches.select("row", F.explode(kind).alias("phrase")).join(names, "phrase")
               .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias(column)))
        listed = listed.join(own, "row", "left")
    none = F.array().cast("array<string>")
    return index.select("doc_id", "row", "n_words").join(listed, "row", "left").select(
        "doc_id", "row", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.array_except(F.coalesce("near_items", none), F.coalesce("items", none)).alias("near_items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, least: float = 0.05) -> DataFrame:
    """``docs`` without those of whose words at least the part ``least`` lies in phrases of ``items``."""
    found = find_items(docs, items, slack=0).filter((F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * least))
    row = F.xxhash64(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.withColumn("__row", row).join(
        found.select(F.col("row").alias("__row")).distinct(), "__row", "left_anti").select(*docs.columns)

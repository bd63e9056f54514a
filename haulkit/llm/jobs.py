"""The corpus operators applied to the tables of a folder.

Every job takes ``(spark, tables_dir)`` and covers its whole table. Where an operator
returns texts or lists, the job returns digests of them, which are small enough to compare
between runs.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulkit.llm.centroids import cluster_vectors
from haulkit.llm.licence_scan import scan_licences
from haulkit.llm.line_dedup import drop_repeated_lines
from haulkit.llm.long_repeats import drop_long_repeats
from haulkit.llm.neighbours import nearest
from haulkit.llm.packing import pack_documents
from haulkit.llm.part_codes import encode_vectors
from haulkit.llm.personal_data import CERTAIN, personal_data
from haulkit.llm.phrase_index import find_items
from haulkit.llm.quality import score_quality, train
from haulkit.llm.shards import shard_documents
from haulkit.llm.shingle_join import near_duplicates
from haulkit.llm.storage import stored
from haulkit.llm.url_trust import judge_urls
from haulkit.sources.tables import read_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Documents with at least this score are good.
GOOD_SCORE = 0.7
#: Over how many keys the vectors of one label are dealt.
LABEL_PARTS = 64


def default_tokenizer() -> str:
    """The word tokeniser in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, which training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer(), 4096, 1, with_ids=False)


def long_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the others."""
    return drop_long_repeats(read_table(spark, tables_dir, "documents"), 50).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document whose three-word shingles agree by 90 per cent."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), 3, (90, 100)).select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, which it holds, and which it may hold in altered words."""
    found = find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), 13)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "near_items")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards with equally many documents; ``law`` says what is equal."""
    return shard_documents(read_table(spark, tables_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses as boilerplate, and a digest of the others."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"), 20, 3).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document, by a model that held-out documents have no part in."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id"))))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that mentions a licence, and the notice it follows."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each vector, with how tight its cluster and the whole clustering are."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), 16, 64, 64, 3)
    clusters = found.centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    # A row for each cluster.
    return found.vectors.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many addresses and numbers of persons each document holds, and where."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    places = lambda found: F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", *map(count, CERTAIN), F.sha2(places(F.filter("found", lambda x: x["kind"].isin(*CERTAIN))), 256).alias("base_sha256"),
                       places(F.col("found")).alias("spans"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector in sixteen bytes, with what that loses for it and for all vectors of its label."""
    found = encode_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"), 16, 64, 256, 2)
    books = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stored(found.vectors, "codes").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(LABEL_PARTS)))
    # A label may hold a large share of all vectors, so its rows are dealt over several keys.
    labels = (coded.groupBy("label").agg(F.sum("error").alias("label_error"))
              .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LABEL_PARTS - 1).cast("long"))).alias("part")))
    same = coded["label"].eqNullSafe(labels["label"]) & (coded["part"] == labels["part"])
    return coded.join(labels, same).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books).alias("codebooks_sha256"))

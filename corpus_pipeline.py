"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and
works on all documents that the one before it kept; all but the last return the columns
of ``documents``. ``run`` writes each result and reads it back, so a lost
executor never sends the run back beyond the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.llm.jobs import GOOD_SCORE, default_tokenizer, held_out
from haulkit.llm.line_dedup import drop_repeated_lines
from haulkit.llm.packing import pack_documents
from haulkit.llm.phrase_index import drop_contaminated
from haulkit.llm.quality import score_quality, train
from haulkit.llm.shingle_join import drop_near_duplicates
from haulkit.llm.storage import stored
from haulkit.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that the quality model rejects."""
    labels = read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    return score_quality(docs, train(docs, labels)).filter(F.col("quality_score") >= GOOD_SCORE).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that many documents repeat."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that give benchmark items away."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the tokens of every document in sequences of 4096."""
    return pack_documents(docs, default_tokenizer())


STAGES = [("quality", keep_good), ("lines", drop_boilerplate), ("near duplicates", keep_distinct),
          ("benchmark", keep_clean), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of all documents that pass every stage, with their places; ``packing.sequences`` joins them."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

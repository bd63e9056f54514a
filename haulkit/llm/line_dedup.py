"""Removal of lines that many documents repeat, such as menus and notices.

Every line is exploded with its position and reduced to a 128-bit hash of its
key (the line without surrounding white space, A-Z lower-cased). Distinct
documents are counted per hash; lines over the threshold are dropped by
position, and what remains is put together again. Only hashes, ids and
positions are shuffled for the count, each text once at the end.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other letters as they are."""
    # lower() knows all alphabets; where a text is pure ASCII that's the same, and faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def line_key(line: Column) -> Column:
    """The line as it is compared: stripped at both ends, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with ``text`` freed of repeated lines, plus ``n_lines`` (before) and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and occurs in at
    least ``min_docs`` documents stays only in the document with the largest
    ``doc_id`` that holds it. Null and empty texts have one empty line. Input
    columns named ``n_lines`` or ``n_dropped`` are replaced, all others are kept.
    Rows that share a ``doc_id`` count as one document; a null one is the smallest.
    """
    text, doc = F.coalesce("text", F.lit("")), F.coalesce("doc_id", F.lit(-(1 << 63)))
    # Names a row by its content, so that repeated rows meet the same result.
    row = [F.xxhash64(doc, text).alias("__row1"), F.xxhash64(F.lit(1), text, doc).alias("__row2")]
    lines = (
        docs.select(*row, doc.alias("__doc"), F.posexplode(F.split(text, "\n")).alias("__at", "__line"))
        .select("__row1", "__row2", "__doc", "__at", line_key(F.col("__line")).alias("__key"))
        .filter(F.length("__key") >= min_chars)
        .select("__row1", "__row2", "__doc", "__at",
                F.xxhash64("__key").alias("__hash1"), F.xxhash64(F.lit(1), "__key").alias("__hash2")))
    repeated = (lines.groupBy("__hash1", "__hash2")
                .agg(F.countDistinct("__doc").alias("__docs"), F.max("__doc").alias("__last"))
                .filter(F.col("__docs") >= min_docs).drop("__docs"))
    dropped = (lines.join(repeated, ["__hash1", "__hash2"]).filter("__doc < __last")
               .groupBy("__row1", "__row2").agg(F.sort_array(F.collect_set("__at")).alias("__drop")))
    marked = (docs.withColumns({"__row1": row[0], "__row2": row[1]})
              .join(dropped, ["__row1", "__row2"], "left")
              .withColumns({"__lines": F.split(text, "\n"), "n_dropped": F.coalesce(F.size("__drop"), F.lit(0)).cast("long")})
              .withColumn("n_lines", F.size("__lines").cast("long")))
    # The kept lines are the slices between dropped positions.
    cuts = marked.withColumn("__cuts", F.concat(F.array(F.lit(-1)), "__drop", F.array(F.size("__lines"))))
    kept = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("__cuts") - 1),
        lambda i: F.slice("__lines", F.get("__cuts", i - 1) + 2, F.get("__cuts", i) - F.get("__cuts", i - 1) - 1)))
    return (cuts.withColumn("text", F.when(F.col("__drop").isNull(), text).otherwise(F.array_join(kept, "\n")))
            .select(*[c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")], "n_lines", "n_dropped"))

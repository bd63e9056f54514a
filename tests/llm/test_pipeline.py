"""Each stage of the corpus pipeline, and all of them in a row, on invented texts."""

import random

import pytest

import corpus_pipeline
from haulkit.llm.packing import sequences

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LINE = "This line stands at the foot of every page"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good and shouted texts, half of them labelled; copies, a common line, a benchmark passage and odd rows."""
    rng = random.Random(6)
    words = ["river", "mill", "stone", "bridge", "garden", "winter", "market", "letter", "window", "cloud", "harbour", "field"]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "s", "ed", ","]) for _ in range(n)) + "."
    rows = [(i, prose(60) if i % 2 else prose(60).upper().replace(" ", "!! ")) for i in range(200)]
    rows += [(i, prose(40) + "\n" + LINE) for i in range(201, 211, 2)]
    passage = prose(30)
    rows += [(301, rows[1][1]), (303, rows[3][1] + " end"), (305, passage), (307, None), (309, ""), (1, rows[1][1]), (None, rows[5][1] + " x")]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(i, t, None, "made up", len(t or "")) for i, t in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, folder


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_rejected_documents_go(spark, tables):
    docs, folder = tables
    kept = STAGES["quality"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert {i for i in ids(kept) if i and i < 200} == set(range(1, 200, 2))


def test_common_lines_go(spark, tables):
    docs, folder = tables
    left = STAGES["lines"](spark, docs, folder)
    assert ids(left) == ids(docs) and left.columns == docs.columns
    assert [r.doc_id for r in left.filter(left.text.contains(LINE)).collect()] == [209]
    assert left.filter("n_chars <> length(text)").count() == 0


def test_one_of_each_group_stays(spark, tables):
    docs, folder = tables
    left = ids(STAGES["near duplicates"](spark, docs, folder))
    # 301, 303 and the row without an id repeat earlier texts, and one row is there twice.
    assert left == sorted(set(ids(docs)) - {301, 303, None}, key=str)


def test_benchmark_passages_go(spark, tables):
    docs, folder = tables
    assert ids(STAGES["benchmark"](spark, docs, folder)) == [i for i in ids(docs) if i != 305]


def test_whole_run(spark, tables):
    _, folder = tables
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert set(range(1, 200, 2)) | {201, 209} <= kept and not kept & {0, 2, 301, 303, 305}
    assert sum(len(r.ids) for r in sequences(packed).collect()) == sum(r.length for r in packed.collect())


def test_empty_tables(spark, tables, tmp_path):
    docs, folder = tables
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

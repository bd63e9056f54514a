import glob
import os
import re

from pyspark.sql import functions as F

from haulkit.sources.avro_probe import probe_avro
from haulkit.sources.files import (
    AVRO_FORMAT,
    empty_file_outputs,
    profile_stored_files,
    read_delimited,
    read_file_outputs,
    read_slice,
    replace_slice,
    write_file_outputs,
)
from haulkit.sources.staging import CatalogStaging


def test_avro_slice_profile_and_brackets(spark, scratch):
    slice_dir = os.path.join(scratch, "site", "2018", "01", "02")
    full = os.path.join(slice_dir, "[src].[StdShiftLoads]")
    spark.range(5).withColumn("v", F.col("id") * 2).coalesce(1).write.format(AVRO_FORMAT).save(full)
    empty = os.path.join(slice_dir, "[src].[StdShiftDumps]")
    spark.range(0).coalesce(1).write.format(AVRO_FORMAT).save(empty)
    df = read_slice(spark, scratch, "site/2018/01/02", "[src].[StdShiftLoads]", fmt="avro")
    assert df.count() == 5 and "source_file" in df.columns
    prof = {r["file_path"].split("/")[-2]: (r["rows"], r["status"])
            for r in profile_stored_files(spark, slice_dir).collect()
            if r["file_path"].endswith(".avro")}
    assert prof["[src].[StdShiftLoads]"] == (5, "Success")
    assert prof["[src].[StdShiftDumps]"] == (0, "Failed")


def test_replace_slice_with_no_rows(spark, scratch):
    replace_slice(spark.range(3), scratch, "2018/01/01", "t")
    replace_slice(spark.range(2), scratch, "2018/01/02", "t")
    replace_slice(spark.range(0), scratch, "2018/01/01", "t")
    assert read_slice(spark, scratch, "2018/01/01", "t").count() == 0
    assert read_slice(spark, scratch, "2018/01/02", "t").count() == 2


def test_delimited_keeps_sentinel(spark, scratch):
    path = os.path.join(scratch, "t.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("a\x01b\n1\x01\\N\n2\x01x\n")
    rows = read_delimited(spark, path).orderBy("a").collect()
    assert [(r["a"], r["b"]) for r in rows] == [("1", "\\N"), ("2", "x")]


def test_catalog_staging_reload_and_append(spark, scratch):
    st = CatalogStaging(spark, "stage_test_db", scratch + "/db")
    st.create("k long, v string", "t")
    st.write(spark.createDataFrame([(1, "a")], "k long, v string"), "t", "append")
    st.write(spark.createDataFrame([(1, "a")], "k long, v string"), "t", "append")
    assert st.read("t").count() == 2
    st.reload(spark.createDataFrame([(2, "b")], "k long, v string"), "t")
    assert [tuple(r) for r in st.read("t").collect()] == [(2, "b")]


def _land_avro(spark, df, root, rel, scratch):
    """Writes ``df`` as one Avro file at ``root/rel`` (test fixture)."""
    import glob
    import shutil
    tmp = os.path.join(scratch, "tmp-" + str(abs(hash(rel))))
    df.coalesce(1).write.format(AVRO_FORMAT).save(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.avro"))[0]
    os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
    shutil.copyfile(part, os.path.join(root, rel))


def test_avro_probe_counts_rows_and_finds_broken_files(spark, scratch):
    spark.range(50_000).repartition(1).write.format(AVRO_FORMAT).save(f"{scratch}/good")
    spark.range(0).repartition(1).write.format(AVRO_FORMAT).save(f"{scratch}/empty")
    data = open(glob.glob(f"{scratch}/good/part-*")[0], "rb").read()
    assert len(data) > 100_000
    for name, part in {"cut": data[:-1000], "changed": data[:-16] + b"x" * 16, "text": b"Obj text", "header": data[:20]}.items():
        os.makedirs(f"{scratch}/{name}")
        open(f"{scratch}/{name}/part-0.AVRO", "wb").write(part)
    found = {r.path.split("/")[-2]: (r.rows, r.status) for r in probe_avro(spark, scratch).collect()}
    assert found == {"good": (50_000, "Success"), "empty": (0, "Failed")} | {
        name: (None, "Unreadable") for name in ("cut", "changed", "text", "header")}


def test_many_outputs_are_listed_by_few_tasks(spark, scratch):
    write_file_outputs(spark.range(150).select("id", F.concat(F.lit("curated/"), "id").alias("curated_path")), f"{scratch}/t")
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        assert read_file_outputs(spark, f"{scratch}/t").count() == 150
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("listing") for s in status.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) <= 4 * spark.sparkContext.defaultParallelism


def test_outputs_of_many_rows_are_written_by_more_tasks(spark, scratch):
    rows = spark.range(200).select("id", F.concat(F.lit("curated/"), "id").alias("curated_path"))
    tasks = {}
    for known in (200, 12_000_000):
        write_file_outputs(rows, f"{scratch}/{known}", rows=known)
        stored = read_file_outputs(spark, f"{scratch}/{known}")
        assert stored.count() == 200
        tasks[known] = len({re.search(r"part-(\d+)", p)[1] for p in stored.inputFiles()})
    assert tasks[200] <= 3 * spark.sparkContext.defaultParallelism < tasks[12_000_000]


def test_emptied_outputs_are_found_by_any_name(spark, scratch):
    names = ["curated/a b/[x]=1%2F", "curated/ü:{'\"#*?^}", "curated/kept"]
    rows = spark.createDataFrame(list(enumerate(names)), "id long, curated_path string")
    write_file_outputs(rows, f"{scratch}/t")
    empty_file_outputs(spark, f"{scratch}/t", [*names[:2], "curated/never stored"], rows.drop("curated_path").schema)
    assert [r["curated_path"] for r in read_file_outputs(spark, f"{scratch}/t").collect()] == ["curated/kept"]
    assert len(os.listdir(f"{scratch}/t")) == len(names)

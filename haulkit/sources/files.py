"""File sources and sinks: Avro, Parquet and delimited text scans, and the
partitioned curated-zone layout with per-file outputs.

The curated zone holds one dataset per feed table. Each raw file's rows
become one partition of that dataset, keyed by the curated file name, so a
rerun replaces exactly the outputs it rewrites (dynamic partition
overwrite) and leaves every other file untouched. A partition becomes
visible only when its job commits, so a stopped run never leaves a
half-written output where readers can see it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
CTRL_A = "\x01"
ROWS_PER_TASK = 200_000
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing = Lock()


def read_avro(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scans Avro with its embedded schema. Each row keeps the file it came
    from in ``source_file``."""
    df = spark.read.format(AVRO_FORMAT).load(path)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def read_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.parquet(*([path] if isinstance(path, str) else path))


def read_delimited(spark: SparkSession, path: str | list[str], sep: str = CTRL_A,
                   multiline: bool = False) -> DataFrame:
    """Scans delimited text with a header; every column is a string. No
    ``nullValue`` is set, so sentinels such as ``\\N`` stay text."""
    return (spark.read.option("header", True).option("sep", sep)
            .option("inferSchema", False).option("multiLine", multiline).csv(path))


def escape_glob(path: str) -> str:
    """Makes ``[`` and ``]`` in a file name literal for Hadoop path globbing."""
    return path.replace("[", "\\[").replace("]", "\\]")


def read_slice(spark: SparkSession, root: str, slice_path: str, table: str,
               fmt: str = "parquet") -> DataFrame:
    """Scans one table of one slice directory. Brackets in file names are
    taken literally."""
    path = escape_glob(f"{root.rstrip('/')}/{slice_path.strip('/')}/{table}")
    if fmt == "avro":
        return read_avro(spark, path)
    if fmt == "text":
        return read_delimited(spark, path)
    return spark.read.parquet(path)


def profile_stored_files(spark: SparkSession, path: str, fmt: str = "avro") -> DataFrame:
    """One row per data file under ``path``: ``file_path``, ``size_bytes``,
    ``rows`` and ``status`` (``Success`` when it holds a row). Files are
    listed without reading their bytes; rows are counted in one scan of all
    files, grouped by the file each row came from."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
               .select(F.col("path").alias("file_path"), F.col("length").alias("size_bytes")))
    if fmt == "avro":
        data = spark.read.format(AVRO_FORMAT).option("recursiveFileLookup", True).load(path)
    elif fmt == "text":
        data = (spark.read.option("header", True).option("sep", CTRL_A)
                .option("recursiveFileLookup", True).csv(path))
    else:
        data = spark.read.option("recursiveFileLookup", True).parquet(path)
    counts = data.groupBy(F.col("_metadata.file_path").alias("_fp")).agg(
        F.count(F.lit(1)).alias("rows"))
    # The listing gives plain paths and the scan URL-encoded ones; compare decoded.
    j = listing.join(counts, F.url_decode(counts["_fp"]) == F.url_decode(listing["file_path"]),
                     "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return j.select("file_path", "size_bytes", rows.alias("rows"),
                    F.when(rows > 0, F.lit("Success")).otherwise(F.lit("Failed")).alias("status"))


def curated_path_of(file_path: Column | str) -> Column:
    """Curated name of a raw file: ``raw/`` becomes ``curated/``, brackets are
    dropped and ``.avro`` becomes ``.parquet``."""
    c = F.col(file_path) if isinstance(file_path, str) else file_path
    c = F.regexp_replace(c, r"^raw/", "curated/")
    c = F.regexp_replace(c, r"[\[\]]", "")
    return F.regexp_replace(c, r"\.avro$", ".parquet")


def append_parquet(df: DataFrame, path: str, files: int | None = None) -> None:
    """Appends Parquet; ``files`` caps the number of files written (no cap by default)."""
    (df.coalesce(files) if files else df).write.mode("append").parquet(path)


def write_file_outputs(df: DataFrame, path: str, key: str = "curated_path",
                       split: str | None = None, rows: int | None = None) -> None:
    """Writes rows as one output per value of ``key`` (a partition of the
    dataset at ``path``). Outputs written here replace earlier ones of the
    same key; all others stay.

    Rows are hash-partitioned on ``key`` into a fixed number of tasks (one
    per shuffle partition, never coalesced away), so the many small outputs
    of a run are created in parallel, each by one task. When ``split`` names
    an integer column, rows of one output are further spread over that many
    values, so a very large output is written by several tasks. If the number
    of ``rows`` is known, it sets the number of tasks: a few for each core,
    and more once these would write over ``ROWS_PER_TASK`` each.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if rows is None:
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
    else:
        tasks = max(3 * cores, -(-rows // ROWS_PER_TASK))
    cols = [c for c in df.columns if c != split]
    clustered = df.repartition(tasks, key, split) if split else df.repartition(tasks, key)
    (clustered.select(*cols).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(path))


def replace_slice(df: DataFrame, root: str, slice_path: str, table: str) -> None:
    """Replaces one table of one slice directory, even with no rows."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{slice_path.strip('/')}/{table}")


def stored_outputs(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to the dataset at ``path`` yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def empty_file_outputs(spark: SparkSession, path: str, names: Iterable[str], schema: T.StructType, key: str = "curated_path") -> None:
    """Replaces those of the named outputs that are stored by empty ones; ``schema`` is theirs, without ``key``.

    Each name is looked up by its folder, so the other outputs are never listed."""
    none = spark.createDataFrame([], schema)
    for name in names:
        # Partition folders have these characters in hexadecimal.
        escaped = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", name)
        folder = f"{path}/{key}={escaped}"
        if stored_outputs(spark, folder):
            none.write.mode("overwrite").parquet(folder)


@contextmanager
def _few_listing_tasks(spark: SparkSession):
    """Lists many folders in a few tasks for each core. By default each folder is a task, and starting it takes
    longer than listing it."""
    with _listing:
        before = spark.conf.get(LISTING_TASKS)
        spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
        try:
            yield
        finally:
            spark.conf.set(LISTING_TASKS, before)


def read_file_outputs(spark: SparkSession, path: str) -> DataFrame | None:
    """The committed outputs of a dataset written by ``write_file_outputs``,
    or None when nothing has been written there yet."""
    try:
        with _few_listing_tasks(spark):
            return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise

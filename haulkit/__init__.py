"""haulkit: Spark jobs that turn mine fleet-dispatch feeds into reporting tables.

Layers, from the bottom up:

* ``functions``  -- column expressions (lenient casts, time texts, lineage labels).
* ``operators``  -- DataFrame-in, DataFrame-out transformations: the reporting
  entities of the dispatch, cycle and extract feed families, plus the fleet
  analytics built on the same feeds.
* ``sources``    -- readers and writers (Parquet, Avro, delimited text, JDBC,
  staging tables) and the landing-zone listing.
* ``plans``      -- multi-step jobs: file profiling and slice verdicts, raw to
  curated ingest, backfill, upserts and publishing to staging tables.
* ``streaming``  -- Structured Streaming versions of the continuous jobs.
* ``jobs``       -- one callable per named job, taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]

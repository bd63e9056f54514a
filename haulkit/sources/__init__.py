"""Readers and writers: Parquet, Avro and delimited text, the curated zone,
the landing zone listing, and staging targets (JDBC or Spark catalog)."""

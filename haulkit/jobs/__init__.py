"""One function per named job, each taking ``(spark, tables_dir)`` and returning
a DataFrame, with SQL statements of the same results for cross-checking."""

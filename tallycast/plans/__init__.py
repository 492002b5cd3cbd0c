"""Predefined jobs that run on a directory of archived tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Backfills and
streaming jobs can be rerun into the same directory; other jobs fail if their tables already exist.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as a reference.
"""

"""Built-in jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` holds the input tables as ``<table>.parquet``. A job that writes snapshots, models or
exports also takes ``lake_dir``, which defaults to a new lake in the shared scratch directory.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as a reference.
"""

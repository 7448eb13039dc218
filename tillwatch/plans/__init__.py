"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` contains one ``<table>.parquet`` per input table. Jobs that write queues or tables use a
new directory under ``spark.checkpoint.dir``. Streaming jobs read up to ``max_files`` files per
micro-batch (all files by default). Each ``*_sql`` module contains DuckDB reference queries for the
corresponding job module; the tests compare their results.
"""

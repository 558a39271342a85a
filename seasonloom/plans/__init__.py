"""Predefined jobs over the input tables, one module per domain.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Its input may be Parquet or CSV files with a header;
see ``sources.tables.read_table``. Jobs that persist tables also take a ``store_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``. Each domain's ``*_sql`` module holds the DuckDB reference
queries that the tests compare the job output against.
"""

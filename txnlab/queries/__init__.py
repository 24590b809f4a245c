"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``. Where a query can be expressed in plain SQL, an adjacent
``*_SQL`` constant holds the DuckDB equivalent, and the tests compare the two results.
"""

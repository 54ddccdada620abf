"""Built-in jobs for the profile tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` contains the tables
as ``<name>.parquet``. Jobs that write output use a new directory under ``spark.checkpoint.dir``.
Each module has a companion ``<module>_sql.py`` with equivalent DuckDB queries used by the tests.
"""

"""Built-in queries over a directory of tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files use a new
directory under ``spark.checkpoint.dir`` and return the data read back from those files. Where a
query can be expressed in plain SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent.
"""

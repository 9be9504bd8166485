"""Predefined queries over a directory of the standard input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new directory under
``spark.checkpoint.dir``. Queries expressible in plain SQL have a DuckDB equivalent in an adjacent
``<NAME>_SQL`` constant, and the tests check that the results match.
"""

"""Predefined queries over a folder of input tables.

Each query takes ``(spark, sf_dir)``, where ``sf_dir`` is the source file directory, and returns a
DataFrame. Queries that run a job write to shared scratch space and read the output back. Where a
result can be expressed in SQL, a ``*_SQL`` constant next to the function provides a simple DuckDB
reference implementation; the tests compare the two.
"""

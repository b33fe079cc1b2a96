"""Predefined queries over a directory containing the standard tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files take an
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
provide reference implementations in DuckDB SQL, which the tests compare the queries against.
"""

"""Shop analytics, with one package per subject area.

Most modules contain DataFrame transformations. In each package, ``queries`` exposes them as
functions of ``(spark, data_dir)`` that read a directory of Parquet tables, and ``sql/`` holds
equivalent plain SQL queries, which the tests run on DuckDB to cross-check the results.
"""

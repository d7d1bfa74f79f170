"""Predefined queries: functions of ``(spark, data_dir)`` that read a directory of a shop's Parquet tables.

Queries that write data also accept an ``output`` directory, which defaults to a new scratch
directory. The ``*_sql`` modules provide equivalent DuckDB reference SQL for the tests.
"""

"""Helpers for comparing Spark results with DuckDB and building small DataFrames."""

import functools
import importlib
import math
from decimal import Decimal

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tests import shops
from tillsight import schemas
from tillsight.operators.relational import create_local_df
from tillsight.queries.catalog import QUERIES

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def sql_for(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


@functools.cache
def database(data_dir: str):
    connection = duckdb.connect()
    for table in shops.TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return database(data_dir).cursor().execute(sql).fetchall()


def rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance."""
    if not ordered:
        actual, expected = (sorted(side, key=_sort_key) for side in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    sql_schema = [
        (name, dtype.lower())
        for name, dtype, *_ in sql_rows(f"DESCRIBE {sql}", data_dir)
    ]
    assert df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype in sql_schema
    ]
    assert_same_rows(rows(df), sql_rows(sql, data_dir), ordered)


def raw_frame(spark, lines: list[tuple]) -> DataFrame:
    return create_local_df(spark, lines, schemas.RAW_TRANSACTIONS)


def customer_frame(spark, rfm_rows: list[tuple]) -> DataFrame:
    """Build an RFM DataFrame from (recency_days, frequency, monetary[, label]) tuples, with customer IDs starting at 1."""
    records = [
        (customer_id, recency, frequency, Decimal(f"{monetary:.2f}"), *label)
        for customer_id, (recency, frequency, monetary, *label) in enumerate(
            rfm_rows, 1
        )
    ]
    has_labels = any(len(row) > 3 for row in rfm_rows)
    return create_local_df(
        spark, records, schemas.RFM + (", segment_label string" if has_labels else "")
    )


def frame(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def sql_frame(sql: str, data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(
        sql_rows(sql, data_dir),
        columns=[row[0] for row in sql_rows(f"DESCRIBE {sql}", data_dir)],
    )

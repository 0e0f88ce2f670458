"""Helpers for comparing a Spark result with its SQL definition, run by DuckDB on the same files."""

import math
from collections.abc import Callable
from functools import partial
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from homeledger.definitions import get_sql_definition, with_shared_views
from homeledger.workspace import run_concurrently


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def query_views(query: str, data_dir: str) -> pd.DataFrame:
    """Run ``query`` against the views shared by the SQL definitions."""
    return run_sql(with_shared_views(query), data_dir).to_pandas()


def assert_matches_sql_definition(
    spark: SparkSession, query_fn: Callable, data_dirs: list[str]
) -> None:
    """Assert that ``query_fn`` matches its SQL definition, checking ``data_dirs`` concurrently."""

    def compare(data_dir: str) -> None:
        try:
            result = query_fn(spark, data_dir).toArrow()
            assert_matches_sql(result, get_sql_definition(query_fn), data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(spark, *(partial(compare, data_dir) for data_dir in data_dirs))


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors cannot change the order."""
    is_float = [pa.types.is_floating(data_type) for data_type in table.schema.types]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)

    def sort_key(value) -> tuple:
        return (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [sort_key(row[i]) for i in column_order])


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-14)
    return a == b

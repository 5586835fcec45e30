"""Helpers for running SQL definitions in DuckDB and comparing results regardless of row order."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from rulegauge.definitions import prepend_shared_ctes
from rulegauge.sources.schemas import LOG_SCHEMAS


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query against the logs in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in (*LOG_SCHEMAS, "site_zones"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def query_shared_relations(query: str, data_dir: str) -> list[tuple]:
    """Run a query against the shared CTEs of the SQL definitions and return its rows."""
    return run_sql(prepend_shared_ctes(query), data_dir)[1]


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    expected_columns, expected_rows = run_sql(query, data_dir)
    assert result.columns == expected_columns, f"{result.columns} != {expected_columns}"
    assert_same_rows(result, expected_rows)

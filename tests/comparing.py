"""Assertion helpers that ignore row order and compare floats within a tolerance."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from haulcast.sources.tables import INPUT_SCHEMAS


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows in place of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the columns and rows match DuckDB's result for ``query`` on the same tables."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(query)
        assert actual_df.columns == list(expected.columns)
        assert_same_rows(actual_df, expected.fetchall())


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)],
        str(row),
    )


def _values_equal(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return actual == wanted

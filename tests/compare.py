"""Helpers for comparing job output with SQL or brute-force reference results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.statements import render_statement


def run_statement(name: str, data_dir: str | Path) -> pa.Table:
    """Run a named SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(render_statement(name)).to_arrow_table()


def close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return actual == expected or (
            len(actual) == len(expected) and all(map(close, actual, expected))
        )
    return actual == expected


def assert_rows_equal(actual: DataFrame | list, expected: list) -> None:
    """Assert that rows match in any order, with a tolerance for floats.

    Float and list values are excluded from the sort key, so the remaining columns must distinguish the rows.
    """

    def sort_rows(rows: list) -> list[tuple]:
        return sorted(
            map(tuple, rows),
            key=lambda row: [repr(v) for v in row if not isinstance(v, float | list)],
        )

    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""

    def get_schema(table: pa.Table) -> list[tuple]:
        return [
            (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
            for f in table.schema
        ]

    def to_rows(table: pa.Table) -> list[tuple]:
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))

    assert get_schema(actual) == get_schema(
        expected
    ), f"columns {get_schema(actual)} instead of {get_schema(expected)}"
    assert_rows_equal(to_rows(actual), to_rows(expected))


def assert_matches_statement(
    result_df: DataFrame, name: str, data_dir: str | Path
) -> None:
    assert_tables_equal(result_df.toArrow(), run_statement(name, data_dir))


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

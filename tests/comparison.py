"""Helpers for comparing Spark results with DuckDB or plain Python reference results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeworks.sources.tables import DAY_COLUMN, KeyedTable

TABLES = (
    "feed_frames",
    "trade_log",
    "trades",
    "minute_aggregates",
    "hour_aggregates",
    "price_cache",
    "api_requests",
)


def run_sql(query: str, capture_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB with the tables in ``capture_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(capture_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, non-nested types and rows match, ignoring row order."""
    table = actual.toArrow()
    assert table.column_names == expected.column_names
    for actual_field, expected_field in zip(table.schema, expected.schema, strict=True):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), (actual_field, expected_field)
    assert_same_rows(collect_sorted_rows(table), collect_sorted_rows(expected))


def collect_sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_row_sort_key,
    )


def collect_complete_trades(trades_df: DataFrame) -> list[dict]:
    """Return archived trades with no nulls, in trade order, without using the code under test."""
    rows = (row for row in trades_df.toArrow().to_pylist() if None not in row.values())
    return sorted(rows, key=lambda row: (row["made_at"], row["seq"]))


def collect_priced_trades(trades_df: DataFrame) -> list[dict]:
    """Filter :func:`collect_complete_trades` to positive sizes and finite positive prices."""
    return [
        row
        for row in collect_complete_trades(trades_df)
        if row["size"] > 0 and 0 < row["price"] < math.inf
    ]


def collect_table_rows(table: KeyedTable) -> list[tuple]:
    """Return the current rows of a keyed table, without the day partition column."""
    return collect_sorted_rows(table.read().drop(DAY_COLUMN))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding differences."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so float rounding cannot change the order."""
    exact_key = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [f"{value:.6e}" for value in row if isinstance(value, float)]

"""Helpers for building small test datasets and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reeltally.operators.sql import VALID_EVENTS, utc_day
from reeltally.sources.tables import TABLES, table_path

START = datetime(2024, 3, 1, tzinfo=UTC)


def at(minutes: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(days=days, minutes=minutes)


def movie(movie_id, title="T", avg="3.50", cnt=10, std="1.00", year=2000) -> tuple:
    """Build an ``avg_ratings`` row."""
    return (movie_id, title, avg and Decimal(avg), std and Decimal(std), cnt, year)


def event(
    event_id, movie_id=1, rating=4.0, title="T", old=3.5, sent=START, dumped=START
) -> tuple:
    """Build a ``rating_events`` row."""
    return (event_id, movie_id, title, rating, old, sent, dumped)


def file_lines(file_name: str, *lines: str) -> list[tuple]:
    """Build ``(file name, line number, text)`` rows representing a text file."""
    return [
        (file_name, line_number, text)
        for line_number, text in enumerate(lines, start=1)
    ]


def write_data_dir(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the given rows as Parquet tables in ``data_dir``. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.pop(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, table_path(str(data_dir), name))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            # Load via Arrow: on Parquet scans, DuckDB skips range filters based on statistics that ignore NaN.
            connection.from_arrow(pq.read_table(table_path(data_dir, name))).create(
                name
            )
        return connection.sql(sql).to_arrow_table()


def sql_frame(data_dir: str, sql: str) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame for brute-force calculations."""
    return run_sql(data_dir, sql).to_pandas()


def load_valid_events(data_dir: str) -> pd.DataFrame:
    """Load events with a movie id and a valid rating, adding ``star`` and ``dump_day`` columns."""
    derived_columns = f"ceil(rating)::INT AS star, {utc_day('dumped_at')} AS dump_day"
    return sql_frame(data_dir, f"SELECT *, {derived_columns} FROM {VALID_EVENTS}")


@contextmanager
def plans_of_large_inputs(spark: SparkSession) -> Iterator[None]:
    """Force large-input query plans (multiple partitions, salted joins) on small inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        with patch.multiple(
            "reeltally.operators.joins", BROADCAST_BYTES=-1, SLICE_ROWS=5
        ):
            yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance with the standard dynamic programming algorithm."""
    previous = list(range(len(b) + 1))
    for row, x in enumerate(a, start=1):
        current = [row]
        for y, diagonal, above in zip(b, previous, previous[1:]):
            current.append(min(diagonal + (x != y), above + 1, current[-1] + 1))
        previous = current
    return previous[-1]


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamp columns cast to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(_to_utc(column).to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results contain the same rows, ignoring order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_rows(actual, expected)


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(name, _to_utc(table[name]).type) for name in table.column_names]


def _to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    float_keys = [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]
    return [isinstance(value, float) for value in row], exact_keys, float_keys


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b

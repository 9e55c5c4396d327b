"""Compare Spark and DuckDB results, ignoring row order."""

import json
import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wickwork.plans.catalog import Query, get_sql_definition
from wickwork.sources.tables import SCHEMAS, get_table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(get_table_path(data_dir, name))
        if path.exists():
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(files).create_view(name)
    return connection


def to_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(name, value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_pandas(result: DataFrame) -> pd.DataFrame:
    """Return rows as a pandas DataFrame, with timestamps converted to naive UTC."""
    return pd.DataFrame(to_dicts(result), columns=result.columns)


def to_sorted_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in to_dicts(result.select(*columns))),
        key=_sort_key,
    )


def assert_matches_sql(result: DataFrame, query: Query, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the query's SQL run in DuckDB."""
    expected = connect(data_dir).sql(get_sql_definition(query)).to_arrow_table()
    actual = result.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order, tolerating float error from summation order."""
    actual_rows, expected_rows = (
        sorted(
            (tuple(row.values()) for row in to_dicts(result)), key=_floats_last_sort_key
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_value(name: str, value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset() if value.tzinfo else value
    if name == "envelope":
        return repr(
            json.loads(value, parse_float=lambda digits: Decimal(digits).normalize())
        )
    return value


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _floats_last_sort_key(row: tuple) -> tuple:
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-10)
    return ours == theirs

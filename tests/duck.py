"""DuckDB helpers that compute expected results from the input tables independently of Spark."""

from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import DataFrame, Row

from audiloom.functions.days import day_range
from audiloom.sources.schemas import INPUT_SCHEMAS

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
}


class QueryResult(NamedTuple):
    dtypes: list[tuple[str, str]]
    rows: list[Row]


def collect_result(df: DataFrame) -> QueryResult:
    return QueryResult(df.dtypes, df.collect())


def connect(data_dir: str):
    """Return a connection loaded with the input tables and the results of each stored query for each run day."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE TABLE {table} AS FROM '{Path(data_dir) / table}.parquet'"
        )
    connection.execute(
        "CREATE TABLE accepted_queries (query VARCHAR, bound_day VARCHAR)"
    )
    connection.execute(
        "CREATE TABLE stored_query_rows (query VARCHAR, bound_day VARCHAR, scode VARCHAR)"
    )
    for (query,) in connection.sql(
        "SELECT DISTINCT query FROM query_rules WHERE query IS NOT NULL"
    ).fetchall():
        for day in day_range("20230724", "20230730"):
            bound_query = query.replace("{day}", day)
            try:
                connection.execute(
                    f"INSERT INTO stored_query_rows SELECT ?, ?, scode FROM ({bound_query}\n)",
                    [query, day],
                )
            except duckdb.Error:
                continue
            connection.execute(
                "INSERT INTO accepted_queries VALUES (?, ?)", [query, day]
            )
    return connection


def assert_matches_sql(result: QueryResult, connection, query: str) -> None:
    """Assert that `result` has the same columns, types and rows as the query output, including duplicates."""
    expected = connection.sql(query)
    assert result.dtypes == [
        (name, DUCKDB_TO_SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    actual_rows = _sort_rows(result.rows)
    expected_rows = _sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == [
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in expected_row
        ]


def _sort_rows(rows) -> list[list]:
    def sort_key(row):
        return [
            f"{value:.9e}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(map(list, rows), key=sort_key)

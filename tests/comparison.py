"""Helpers for comparing Spark results with DuckDB results on the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

SOURCE_TABLES = (
    "raw_transactions",
    "raw_products",
    "raw_promotions",
    "raw_csv_lines",
    "watermark_docs",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order, with a float tolerance of 1e-9."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for i, values in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(
                    *values
                ), f"{actual.slice(i, 1).to_pylist()} != {expected.slice(i, 1).to_pylist()}"


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `actual_df` matches the DuckDB result of `query` on the tables in `data_dir`."""
    assert_same_table(
        actual_df.toArrow(), connect(data_dir).sql(query).to_arrow_table()
    )


def get_formatted_plan(df: DataFrame) -> str:
    """Return the query plan that `df.explain("formatted")` would print."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )

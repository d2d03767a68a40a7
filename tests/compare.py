"""Helpers to compare results with each other or with DuckDB, and to inspect plans and files."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.tables import Table

_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def bag(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def max_row_share(rows: DataFrame, by: Column | None = None) -> float:
    """Return the fraction of rows in the largest partition, or largest ``by`` group if given."""
    groups_df = rows.select(
        (F.spark_partition_id() if by is None else by).alias("group")
    )
    counts = [count for _, count in groups_df.groupBy("group").count().collect()]
    return max(counts) / sum(counts)


def files_by_partition(table: Table) -> dict:
    paths = F.sort_array(F.collect_set("_metadata.file_path"))
    return dict(table.read().groupBy(table.partition_by).agg(paths).collect())


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        schema_rows = connection.sql(f"DESCRIBE {query}").fetchall()
        rows = connection.sql(query).fetchall()
    dtypes = [(name, dtype.lower()) for name, dtype, *_ in schema_rows]
    return [(name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in dtypes], rows


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, query)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert rows match in any order, tolerating floating-point error from summation order."""
    actual, expected = (bag(map(_hashable, rows)) for rows in (actual, expected))
    extra, missing = (
        sorted(difference.elements(), key=_sort_key)
        for difference in (actual - expected, expected - actual)
    )
    assert len(extra) == len(missing), f"extra {extra[:3]}, missing {missing[:3]}"
    for got, wanted in zip(extra, missing, strict=True):
        assert all(map(_close, got, wanted)), f"got {got}, wanted {wanted}"


def _hashable(row) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return [(value is None, type(value).__name__, value) for value in non_floats], str(
        row
    )


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

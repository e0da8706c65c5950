"""Helpers for comparing job output with independently computed reference results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cabinwise.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'"
                )
        relation = connection.sql(query)
        return [
            dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
        ]


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows and column order match, ignoring row order."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatches = {
            name: value
            for name, value in expected_row.items()
            if not _values_equal(actual_row[name], value)
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"

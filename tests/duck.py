"""Helpers for comparing a job's output with its DuckDB reference SQL."""

from __future__ import annotations

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stationcast.jobs import discover_jobs


def collect_sql_by_job() -> dict[str, str]:
    """Return the reference SQL for each job that defines it in a sibling ``*_sql`` module."""
    sql_by_job = {}
    for name, job in discover_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            sql_by_job[name] = getattr(
                importlib.import_module(f"{job.__module__}_sql"),
                f"{name.upper()}_SQL",
                None,
            )
    return {name: sql for name, sql in sql_by_job.items() if sql}


def run_query(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that the schema and rows match the output of ``sql``, within float tolerance. Return the row count."""
    actual = result_df.toArrow()
    expected = run_query(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if not _is_close(*pair)
            ]
            assert not mismatches, f"{name} differs in {len(mismatches)} rows"
    return actual.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list<{data_type.value_type}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

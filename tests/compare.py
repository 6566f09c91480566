"""Helpers for comparing Spark results with DuckDB or plain Python results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewmart import model
from reviewmart.plans.registry import load_sql_with_dependencies

INPUT_TABLES = (
    model.RAW_REVIEWS,
    model.RAW_PRODUCTS,
    model.REVIEW_RECORDS,
    model.PRODUCT_RECORDS,
    model.STORED_PRODUCTS,
    model.STORED_FACTS,
    model.STORED_DATES,
    model.STORED_CATEGORIES,
    model.STORED_REJECTS,
    model.REVIEW_CHUNKS,
    model.PRODUCT_CHUNKS,
)


def run_sql(data_dir: str | Path, sql: str, **upstream_results: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and any upstream results."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            if table.name in sql:
                path = Path(data_dir, f"{table.name}.parquet")
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
                )
        for name, result in upstream_results.items():
            connection.register(name, result)
        return connection.sql(sql).to_arrow_table()


@cache
def expected(data_dir: str | Path, name: str) -> pa.Table:
    """Run the named SQL file against ``data_dir``. Results are cached, so shared dependencies run once."""
    sql_by_name = load_sql_with_dependencies(name)
    upstream_results = {
        dependency: expected(data_dir, dependency)
        for dependency in sql_by_name
        if dependency != name
    }
    return run_sql(data_dir, sql_by_name[name], **upstream_results)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    """Order by non-float values first so that floating-point error cannot misalign rows."""
    exact_values = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual: Iterable[Sequence], wanted: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    wanted = sorted(wanted, key=_sort_key)
    for got, want in zip(actual, wanted):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(wanted), f"{len(actual)} rows, not {len(wanted)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{data_type.value_type}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_same_table(actual: pa.Table, wanted: pa.Table) -> None:
    """Assert that column names and types match in order, and that rows match in any order."""
    assert _column_types(actual) == _column_types(
        wanted
    ), f"{_column_types(actual)} != {_column_types(wanted)}"
    assert_same_rows(collect_tuples(actual), collect_tuples(wanted))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame is collected, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )

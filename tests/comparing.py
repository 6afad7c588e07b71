"""Helpers for comparing Spark results with reference SQL results."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from tillbook.plans import sql
from tillbook.sources.tables import TABLE_SCHEMAS


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run SQL in an in-process DuckDB, with the landing folder's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


@cache
def sql_frame(name: str, folder: str) -> pd.DataFrame:
    """Return the result of the named reference query, using nullable integer dtypes to preserve precision.

    The result is cached, so callers must not mutate it.
    """
    return run_sql(sql.statement(name), folder).to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype()}.get
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so floating-point error cannot misalign the rows being compared."""
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-9)
    return found == expected


def assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (found, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows, expected {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"

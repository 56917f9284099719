"""Helpers for creating data folders, running SQL over them and comparing results."""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from gridhaul.filesystem import Folder
from gridhaul.schemas import TABLES, to_ddl

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-9

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_data_folder(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write each input table to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, columns in TABLES.items():
        schema = pa.schema(
            {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(table, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table}.parquet")
    return str(folder)


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows; `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        rows, to_ddl(TABLES[schema]) if schema in TABLES else schema
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the tables of a data folder registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    abs_tolerances: Mapping[str, float] | None = None,
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats approximately.

    `abs_tolerances` overrides the absolute tolerance per column.
    """
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert [_type_name(t) for t in actual.schema.types] == [
        _type_name(t) for t in expected.schema.types
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            for name, value in actual_row.items():
                tolerance = (abs_tolerances or {}).get(name, ABSOLUTE_TOLERANCE)
                assert _is_close(
                    value, expected_row[name], tolerance
                ), f"{name}: {actual_row} != {expected_row}"


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_result_files(out_dir: Path) -> dict[tuple[str, str], str]:
    """Return the text of every result file, keyed by workflow and path within its folder."""
    files = (path for path in out_dir.glob("[!_]*/**/*") if path.is_file())
    return {
        tuple(
            path.relative_to(out_dir).as_posix().split("/", 1)
        ): path.read_bytes().decode()
        for path in files
    }


def inject_publish_failure(
    monkeypatch: pytest.MonkeyPatch, release_number: int
) -> None:
    """Simulate the worst-case job failure: after a release is written but before it is published."""
    original_write_text = Folder.write_text

    def failing_write_text(folder: Folder, name: str, text: str) -> None:
        if int(name.removesuffix(".json")) == release_number:
            raise ConnectionError("stopped")
        original_write_text(folder, name, text)

    monkeypatch.setattr(Folder, "write_text", failing_write_text)


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return (
        f"{_type_name(data_type.value_type)}[]"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    rows = [
        {name: _strip_timezone(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_columns = [field.name for field in fields_floats_last]
    return sorted(
        rows,
        key=lambda row: [(row[name] is not None, row[name]) for name in sort_columns],
    )


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _is_close(actual, expected, abs_tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=abs_tolerance
        )
    return actual == expected

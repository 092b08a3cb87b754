"""Shared test helpers for data directories, building rows and comparing results."""

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.operators import skew
from tillstar.registry import all_jobs, expected_sql
from tillstar.schema import STRING
from tillstar.session import default_setting
from tillstar.sources.files import Folder
from tillstar.sources.inputs import INPUT_SCHEMAS, STORED_TABLES

# Defaults for non-nullable columns that a test row omits.
_COLUMN_DEFAULTS = {"line_value": 0.0, "discount_amount": 0.0, "total_amount": 0.0}

# A synthetic raw row that passes validation.
VALID_RAW = {
    "order_id": "1",
    "order_date": "10/1/2020",
    "item_id": "7",
    "qty_ordered": "3",
    "price": "10",
    "value": "20",
    "discount_amount": "5",
    "total": "15",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def large_data_paths(spark: SparkSession, enabled: bool = True) -> Iterator[None]:
    """Force large-data code paths on small inputs: disable auto-broadcast and split hot keys."""
    with pytest.MonkeyPatch.context() as patch:
        if enabled:
            patch.setattr(skew, "PROBE_FRACTION", 1.0)
            patch.setattr(skew, "MIN_PROBE_HITS", 2)
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def run_with_crashes(action: Callable[[], object]) -> int:
    """Crash an action after its first write to each table, and retry it until it completes.

    Writes in flight during a crash are lost. Returns the number of crashes.
    """
    original_publish = Folder.publish
    written_paths = set()
    for crash_count in range(20):
        crashed_paths = []

        def publish_then_crash(folder: Folder, staged_file: str, name: str) -> None:
            if not crashed_paths:
                original_publish(folder, staged_file, name)
                if folder.path not in written_paths:
                    written_paths.add(folder.path)
                    crashed_paths.append(folder.path)
            if crashed_paths:
                raise SimulatedCrash

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Folder, "publish", publish_then_crash)
            try:
                action()
                return crash_count
            except (SimulatedCrash, StreamingQueryException):
                if not crashed_paths:
                    raise
    raise AssertionError("the action makes no progress")


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written to files within the block."""
    plans = []

    def wrap_write(write: Callable) -> Callable:
        def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            write(writer, *args, **kwargs)

        return record_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "save"):
            patch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        with default_setting(
            SparkSession.active(), "spark.sql.maxMetadataStringLength", "1000"
        ):
            yield plans


def day(number: int, month: int = 7) -> date:
    return date(2020, month, number)


def moment(number: int, month: int = 7, hour: int = 0) -> datetime:
    return datetime(2020, month, number, hour)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table from partial rows, filling omitted columns with defaults or nulls."""
    schema: StructType = INPUT_SCHEMAS[name]
    if name == "raw_sales":
        defaults = VALID_RAW
    else:
        defaults = {
            field.name: "" for field in schema if field.dataType == STRING
        } | _COLUMN_DEFAULTS
        defaults |= {"order_id": 1, "loaded_at": moment(1, 8), "uploaded_at": moment(1)}
    records = [defaults | {"row_id": row_id} | row for row_id, row in enumerate(rows)]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_input_df(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Build a JVM-backed DataFrame from tuples, so reading it needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def replay_star_loads(
    folder: str,
) -> Iterator[tuple[datetime, str, pa.Table, pa.Table]]:
    """Run each star table's single-load SQL once per load, yielding before and after snapshots."""
    with connect_duckdb(folder) as connection:
        connection.execute("CREATE TABLE feed AS FROM cleaned_feed")
        load_times = connection.sql(
            "SELECT DISTINCT loaded_at FROM feed ORDER BY 1"
        ).fetchall()
        for load_index, (loaded_at,) in enumerate(load_times):
            batch_sql = f"FROM feed WHERE loaded_at = '{loaded_at}'"
            connection.execute(f"CREATE OR REPLACE VIEW cleaned_feed AS {batch_sql}")
            for view, name in STORED_TABLES.items():
                before, snapshot = (
                    connection.sql(f"FROM {view}").to_arrow_table(),
                    f"{name}_{load_index}",
                )
                load_sql = expected_sql(all_jobs()[f"load_{name}"])
                connection.execute(f"CREATE TABLE {snapshot} AS {load_sql}")
                connection.execute(f"CREATE OR REPLACE VIEW {view} AS FROM {snapshot}")
                yield loaded_at, name, before, connection.table(
                    snapshot
                ).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as timezone-naive UTC."""
    selected = result.select(list(columns)) if columns else result
    table = selected.toArrow() if isinstance(selected, DataFrame) else selected
    return _sort_rows(
        list(zip(*(_strip_timezone(column).to_pylist() for column in table.columns)))
    )


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert rows match as multisets, allowing for floating-point error from summation order."""
    actual, expected = collect_sorted_rows(result), _sort_rows(
        [tuple(row) for row in expected]
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, folder: str) -> None:
    """Assert column names, types and rows match a DuckDB query over the folder's tables."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert _get_column_types(table) == _get_column_types(expected)
    assert_rows(table, collect_sorted_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(name, _strip_timezone(table[name]).type) for name in table.column_names]


def _strip_timezone(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-8)
    return left == right


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        non_float_keys = [
            (v is not None, v) for i, v in enumerate(row) if i not in float_indices
        ]
        return non_float_keys + [_value_sort_key(row[i]) for i in sorted(float_indices)]

    return sorted(rows, key=sort_key)


def _value_sort_key(value: float | None) -> tuple:
    if value is None or math.isnan(value):
        return (0 if value is None else 2, 0)
    return (1, round(value, 7))

"""Helpers for building small test tables and comparing results."""

import io
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, redirect_stdout
from decimal import Decimal
from pathlib import Path
from random import Random
from threading import Lock
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.storage import list_names, shared_dir


def get_input_data_dir(scale: str) -> str:
    """Return the directory containing the input tables for the given scale."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def append_rows(
    data_dir: Path | str, table_name: str, rows: Iterable[Mapping | tuple] | pa.Table
) -> str:
    """Append rows as a new Parquet file and return the data directory. Missing columns are null."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(SCHEMAS[table_name])
        records = [
            row if isinstance(row, Mapping) else dict(zip(schema.names, row))
            for row in rows
        ]
        rows = pa.Table.from_pylist(records, schema)
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def read_arrow_table(data_dir: Path | str, table_name: str) -> pa.Table:
    """Read a Parquet table with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def copy_tables(source_dir: str, target_dir: Path, *table_names: str) -> str:
    """Copy the named tables into a data directory that a test can append to."""
    for name in table_names:
        append_rows(target_dir, name, read_arrow_table(source_dir, name))
    return str(target_dir)


def corrupt_text(text: str, fragments: Sequence[str], rng: Random) -> str:
    """Corrupt text by inserting one or two fragments, each replacing up to two characters."""
    for _ in range(rng.randint(1, 2)):
        offset = rng.randint(0, len(text))
        text = (
            text[:offset]
            + rng.choice(fragments)
            + text[offset + rng.choice([0, 0, 1, 2]) :]
        )
    return text


def query(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB SQL query against the tables in a data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same rows in any order, with a tolerance for floats."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the reference SQL query."""
    actual = df.toArrow()
    expected = query(sql, data_dir)
    assert actual.schema.names == expected.schema.names, expected.schema.names
    assert actual.schema.types == expected.schema.types, expected.schema.types
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture plans of DataFrames written, staged or collected in this context, on any thread."""
    plans = []
    df_class = type(spark.range(0))
    stdout_lock = Lock()

    def wrap_action(action: property | Callable) -> property:
        def record_plan(df: DataFrame) -> object:
            with stdout_lock:
                plans.append(get_physical_plan(df))
            return action.__get__(df)

        return property(record_plan)

    with ExitStack() as patches:
        for name in ("write", "collect", "toArrow", "count"):
            patches.enter_context(
                patch.object(df_class, name, wrap_action(vars(df_class)[name]))
            )
        yield plans


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def list_scratch_dirs(spark: SparkSession) -> set[str]:
    """Return the names of existing scratch directories used for intermediate results."""
    return {name for name in list_names(spark, shared_dir(spark)) if "scratch" in name}


def _sort_key(row: tuple) -> tuple:
    def value_sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, Decimal(f"{value:.9g}") if isinstance(value, float) else value)

    return tuple(map(value_sort_key, row))


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

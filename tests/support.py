"""Shared test assertions and helpers."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.operators.ratings import RATINGS_SCHEMA
from tastegrid.sources.lines import NUMBERED_LINES_SCHEMA
from tastegrid.sources.tables import SCHEMAS, TEXT_INPUTS
from tastegrid.storage import scratch
from tastegrid.storage.versions import OutputFolder


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = RATINGS_SCHEMA
) -> DataFrame:
    """Create a small DataFrame from tuples."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_input(data_dir: Path, name: str, rows: Iterable[tuple]) -> None:
    """Write an input table to the data directory as Parquet."""
    schema = SCHEMAS.get(name, NUMBERED_LINES_SCHEMA)
    pq.write_table(_to_arrow_table(rows, schema), data_dir / f"{name}.parquet")


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (sorted(rows, key=_row_sort_key) for rows in (actual, expected))
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert _approx_equal(got, wanted), f"{got} is not {wanted}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in [*SCHEMAS, *TEXT_INPUTS]:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def get_published_path(spark: SparkSession, output_dir: Path) -> Path:
    """Return the directory of the latest published version of a job's output."""
    return Path(OutputFolder(spark, str(output_dir)).current_path())


def read_part_lines(directory: Path) -> list[str]:
    """Read the lines of all part files in a directory, in order."""
    parts = sorted(directory.glob("part-*"))
    return "".join(part.read_text(encoding="utf-8") for part in parts).split("\n")[:-1]


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def watching_scratch() -> Iterator[list[tuple[DataFrame, DataFrame]]]:
    """Record each scratch table write as a pair of source and materialized DataFrames."""
    writes, original_write = [], scratch.write_table

    def spy(df: DataFrame, path: str) -> DataFrame:
        writes.append((df, stored_df := original_write(df, path)))
        return stored_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "write_table", spy)
        yield writes


@contextmanager
def calls_of(owner: object, name: str) -> Iterator[list[tuple]]:
    """Spy on ``owner.<name>``, recording the first argument and return value of each call."""
    calls, original_func = [], getattr(owner, name)

    def spy(*args, **kwargs):
        calls.append((args[0], result := original_func(*args, **kwargs)))
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, spy)
        yield calls


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _approx_equal(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return got == wanted or (
            len(got) == len(wanted) and all(map(_approx_equal, got, wanted))
        )
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted

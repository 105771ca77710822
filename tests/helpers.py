"""Test helpers for building small inputs and reading results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from linetally.sources.tables import LINES_SCHEMA, SCHEMAS
from linetally.storage import paths

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(data: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
    )


def make_df(spark: SparkSession, data: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(data, schema), schema)


def make_line_rows(
    files: Mapping[str, Iterable[str | None]], step: int = 100
) -> list[tuple]:
    return [
        (name, i * step, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]


def make_lines_df(
    spark: SparkSession, files: Mapping[str, Iterable[str | None]]
) -> DataFrame:
    return make_df(spark, make_line_rows(files), LINES_SCHEMA)


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(rows(df))


def write_files(folder: Path, files: Mapping[str, bytes | Iterable[str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        data = (
            content
            if isinstance(content, bytes)
            else "".join(f"{line}\n" for line in content).encode()
        )
        (folder / name).write_bytes(data)
    return str(folder)


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of a directory's part files, in file name order."""
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def read_output_per_source(folder: Path) -> dict[str, list[str]]:
    return {
        child.name.partition("=")[2]: read_output_lines(child)
        for child in folder.iterdir()
        if child.is_dir()
    }


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a relative tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def approx_row(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )

    assert sorted(actual, key=sort_key) == [
        approx_row(row) for row in sorted(expected, key=sort_key)
    ]


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))


@contextmanager
def stop_before_commit(finished: int) -> Iterator[None]:
    """Allow ``finished`` store commits, then fail the next one after its data is written but before its manifest."""
    original_create_text = paths.create_text
    call_counter = count()

    def failing_create_text(*args) -> None:
        if next(call_counter) == finished:
            raise InterruptedError("stopped by the test")
        original_create_text(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(paths, "create_text", failing_create_text)
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("+- == Initial Plan ==")[0]
    )

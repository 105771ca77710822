"""Helpers for running vectorized code in Spark tasks on size-limited batches of text."""

import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import linetally
from linetally.llm.support.arrays import slice_by_size
from linetally.llm.support.columns import IntermediateColumns
from linetally.session import overridden
from linetally.storage.scratch import stage

BATCH_BYTES_KEY = "spark.linetally.batchBytes"

Columns = Mapping[str, Any]

_CONTEXTS_WITH_LIBRARY: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the target bytes of text per batch. A single text larger than this is still processed whole."""
    return int(spark.conf.get(BATCH_BYTES_KEY, str(4 * 2**20)))


def total(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def estimate_shard_count(docs: DataFrame) -> int:
    """Estimate the shard count for data derived from ``docs``, targeting two batches of text per shard."""
    return (
        total(docs, F.octet_length("text") + 1)
        // (2 * get_batch_bytes(docs.sparkSession))
        + 1
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its upstream shuffle files."""
    with overridden(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return stage(df)


def prepare_task_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    """Convert a task's output DDL to an Arrow schema.

    Every task needs a schema, so this also ensures that executors can import the library.
    """
    _ship_library(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def map_partitions(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches, producing any number of rows. Requires a ``text`` column."""
    schema = prepare_task_schema(docs.sparkSession, ddl)
    batch_bytes = get_batch_bytes(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        ):
            yield to_record_batch(columns, schema)

    return docs.mapInArrow(run, ddl)


def map_batches(
    docs: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each batch, producing any number of rows. Requires a ``text`` column."""
    return map_partitions(docs, lambda batches: map(func, batches), ddl)


def add_columns(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str, **inputs: Column
) -> DataFrame:
    """Add or replace the columns in ``ddl``. Only ``inputs``, which must include ``text``, leave the JVM."""
    schema = prepare_task_schema(df.sparkSession, ddl)
    batch_bytes = get_batch_bytes(df.sparkSession)
    names = list(inputs)

    @F.arrow_udf(ddl)
    def run(*columns: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(func(chunk), schema)
            for chunk in _split_batch(
                pa.record_batch(list(columns), names), batch_bytes
            )
        ]
        return pa.concat_batches(batches).to_struct_array()

    intermediates = IntermediateColumns(df)
    result = intermediates.let(run(*inputs.values()))
    return intermediates.finish(**{name: result[name] for name in schema.names})


def _split_batch(batch: pa.RecordBatch, batch_bytes: int) -> list[pa.RecordBatch]:
    return [
        batch[row_slice]
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), batch_bytes
        )
    ]


def _ship_library(sc: SparkContext) -> None:
    """Zip the package and distribute it to the executors, unless it was already submitted as an archive."""
    package_dir = Path(linetally.__file__).parent
    if sc in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
        return
    archive = Path(SparkFiles.getRootDirectory(), "outgoing", "linetally-library.zip")
    archive.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.write(module, module.relative_to(package_dir.parent))
    sc.addPyFile(str(archive))
    _CONTEXTS_WITH_LIBRARY.add(sc)

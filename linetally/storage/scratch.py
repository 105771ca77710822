"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``, where they outlive any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from linetally.session import get_broadcast_threshold, is_local
from linetally.storage import paths

_FIELD_BYTES = 16

# Stack of active ``cleaned_up`` blocks, innermost last. Each entry lists the directories created in that block.
_cleanup_scopes: list[list[str]] = []


@contextmanager
def cleaned_up(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created in the block on exit, even if it raises.

    DataFrames that depend on them cannot be read afterwards. Results created outside such a block are kept until
    the application exits.
    """
    _cleanup_scopes.append([])
    try:
        yield
    finally:
        for path in _cleanup_scopes.pop():
            file_system, hadoop_path = paths.resolve(spark, path)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def _register_cleanup(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = paths.resolve(spark, path)
    file_system.deleteOnExit(hadoop_path)
    if _cleanup_scopes:
        _cleanup_scopes[-1].append(path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="linetally-")
        file_system, hadoop_path = paths.resolve(spark, checkpoint_dir)
        file_system.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new scratch directory that is registered for cleanup."""
    scratch_dir = paths.join(get_checkpoint_dir(spark), f"linetally-{uuid.uuid4().hex}")
    file_system, hadoop_path = paths.resolve(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    _register_cleanup(spark, scratch_dir)
    return paths.join(scratch_dir, name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, preserving partitioning and order."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    # Spark does not delete checkpoints when the application exits, so register this one for cleanup.
    _register_cleanup(
        df.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    return checkpointed_df


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Unlike a checkpoint, this gives the planner accurate size statistics."""
    path = create_scratch_path(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its size and any additional metrics observed while writing it."""

    df: DataFrame
    rows: int
    bytes: int
    totals: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= get_broadcast_threshold(self.df.sparkSession)

    def select(self, *columns: str) -> "Measured":
        """Select ``columns``, keeping the recorded size as an upper bound."""
        return replace(self, df=self.df.select(*columns))

    def distinct(self, *columns: str) -> "Measured":
        """Select the distinct values of ``columns``, keeping the recorded size as an upper bound."""
        return replace(self, df=self.df.select(*columns).distinct())

    def renamed(self, *columns: str) -> "Measured":
        """Return a copy with the columns renamed by position."""
        return replace(self, df=self.df.toDF(*columns))


def measure(df: DataFrame, **totals: Column) -> Measured:
    """Checkpoint a DataFrame with a flat schema, computing its size and the ``totals`` aggregates in the same pass."""
    observation = Observation()
    metrics = {
        "_rows": F.count("*"),
        "_bytes": F.sum(_estimate_row_bytes(df)),
        **totals,
    }
    checkpointed_df = checkpoint(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    values = observation.get
    return Measured(
        checkpointed_df,
        values["_rows"],
        values["_bytes"] or 0,
        {name: values[name] for name in totals},
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    size = F.lit(_FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
    return size

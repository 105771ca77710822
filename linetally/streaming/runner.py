"""Helpers for running streaming queries and committing their micro-batches to a store exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from linetally.session import is_local, overridden, get_unset_defaults
from linetally.storage import paths
from linetally.storage.scratch import Measured, measure
from linetally.storage.store import Change, Store

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def build_store_writer(
    stream_df: DataFrame,
    store: Store,
    build_changes: Callable[[Measured], Sequence[Change]],
) -> DataStreamWriter:
    """Build a writer that commits ``build_changes(batch)`` for each micro-batch of new or updated rows.

    Batch n is committed as store version n, so a batch that Spark replays after a restart is never committed twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.version not in (batch_id - 1, batch_id):
            raise RuntimeError(
                f"batch {batch_id} does not follow version {store.version} of {store.folder}"
            )
        # Materialize even a replayed batch, because that is what advances the query's state store.
        batch = measure(batch_df)
        if store.version < batch_id:
            store.commit(*build_changes(batch))

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", paths.join(store.folder, "checkpoint"))


def build_parquet_writer(
    stream_df: DataFrame, path: str, *partition_by: str
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table. The file sink's metadata log makes it exactly-once."""
    writer = stream_df.writeStream.format("parquet").partitionBy(*partition_by)
    return writer.option("path", path).option(
        "checkpointLocation", f"{path}_checkpoint"
    )


def run(writer: DataStreamWriter, spark: SparkSession, interval: str | None) -> None:
    """Run a streaming query until all available data is processed or, with an ``interval``, until stopped."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # The checkpoint fixes the partition count permanently, so on a cluster it must not depend on the executor count.
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
        if is_local(spark)
        else {}
    )
    with overridden(spark, get_unset_defaults(spark, _STATE_DEFAULTS | shuffle_conf)):
        query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

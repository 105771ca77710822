"""An inverted index maintained incrementally from a stream of key-value pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.lists import group_concat
from linetally.operators.skew import lookup_join
from linetally.storage.scratch import Measured, checkpoint
from linetally.storage.store import Change, Store, Table
from linetally.streaming.runner import build_store_writer, run

LISTS = Table("lists", "value string, key_cnt bigint, keys string", key=("value",))


def live_inversion(
    pairs: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain a sorted list of keys for each value, rewriting only the lists that gain a key.

    Stored lists are split on commas for merging, so keys must not contain commas. Keys parsed from ``key,value``
    lines never do.
    """
    store = Store(pairs.sparkSession, output)
    keys = F.col("keys")
    key_cnt = F.when(keys == "", 0).otherwise(
        F.octet_length(keys) - F.octet_length(F.replace(keys, F.lit(","))) + 1
    )

    def build_changes(batch: Measured) -> list[Change]:
        affected_lists = lookup_join(
            store.read(LISTS), batch.distinct("value"), ["value"], "left_semi"
        )
        stored_pairs = checkpoint(
            affected_lists.select(F.explode(F.split(keys, ",")).alias("key"), "value")
        )
        merged_lists = group_concat(
            batch.df.unionByName(stored_pairs), "value", "key"
        ).withColumnRenamed("items", "keys")
        return [
            Change(LISTS, merged_lists.withColumn("key_cnt", key_cnt.cast("bigint")))
        ]

    run(
        build_store_writer(pairs.select("key", "value"), store, build_changes),
        store.spark,
        interval,
    )
    return store.read(LISTS)

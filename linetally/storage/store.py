"""Keyed Parquet tables with atomic multi-table commits, for incremental and streaming jobs.

A commit writes only the changed rows, as a new layer in its own directory, followed by a small manifest listing each
table's layers. Changes become visible only once the manifest exists, so a failure at any point leaves either the old
state or the new state, never a partial update. A store supports one writer at a time.
"""

import json
import uuid
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linetally.storage import paths

# Tiered compaction threshold: this many layers with the same update count are compacted into one. After n updates a
# table has O(log n) layers, and each row has been rewritten O(log n) times.
FOLD_AT = 8


@dataclass(frozen=True)
class Table:
    """A stored table with one row per ``key``; ``schema`` is a DDL string.

    ``append_only`` declares that no key is ever written twice, so the table can be read without a shuffle.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    append_only: bool = False

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


@dataclass(frozen=True)
class Change:
    """Rows to upsert and keys to delete. If a key appears in both, the upsert takes precedence."""

    table: Table
    upserts: DataFrame
    removals: DataFrame | None = None


class _Layer(NamedTuple):
    folder: str
    updates: int


class Store:
    """A snapshot of the tables in a directory, taken when opened and advanced by this instance's commits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._manifests = paths.join(folder, "manifests")
        self._written: set[_Layer] = set()
        self._retired: dict[str, list[_Layer]] = {}
        manifest_path = paths.find_last_match(
            spark, paths.join(self._manifests, "*.json")
        )
        manifest = (
            json.loads(paths.read_text(spark, manifest_path)) if manifest_path else {}
        )
        self.version: int = manifest.get("version", -1)
        self._layers = {
            name: [_Layer(*layer) for layer in layers]
            for name, layers in manifest.get("tables", {}).items()
        }

    def holds(self, table: Table) -> bool:
        """Return whether any commit has written to ``table``."""
        return table.name in self._layers

    def read(self, table: Table) -> DataFrame:
        """Return the current rows of ``table`` (empty if never written). Key filters are pushed down to the scans."""
        if not self.holds(table):
            return self.spark.createDataFrame([], table.schema).limit(0)
        return (
            _get_latest_records(table, self._scan(table, self._layers[table.name]))
            .filter(~F.col("_removed"))
            .drop("_removed")
        )

    def commit(self, *changes: Change) -> None:
        """Commit all ``changes`` atomically as the next version."""
        old_layers = self._layers
        new_layers = old_layers | {
            change.table.name: self._write(change) for change in changes
        }
        manifest = json.dumps({"version": self.version + 1, "tables": new_layers})
        paths.create_text(
            self.spark, self._manifests, f"{self.version + 1:012d}.json", manifest
        )
        self.version, self._layers = self.version + 1, new_layers
        for name, layers in old_layers.items():
            if superseded := [
                layer for layer in layers if layer not in new_layers[name]
            ]:
                self._retire(name, superseded)

    def _scan(self, table: Table, layers: list[_Layer]) -> list[DataFrame]:
        reader = self.spark.read.schema(f"{table.schema}, _removed boolean")
        return [
            reader.parquet(paths.join(self.folder, layer.folder)) for layer in layers
        ]

    def _write(self, change: Change) -> list[_Layer]:
        """Write a change, compacting it with the newest layers if their tier is full, and return the table's layers."""
        table = change.table
        retained, to_compact, num_updates, tier_capacity = (
            self._layers.get(table.name, []),
            [],
            1,
            FOLD_AT - 1,
        )
        while [layer.updates for layer in retained[-tier_capacity:]] == [
            num_updates
        ] * tier_capacity:
            retained, to_compact, num_updates = (
                retained[:-tier_capacity],
                retained[-tier_capacity:] + to_compact,
                num_updates * FOLD_AT,
            )
        merged_df = _get_latest_records(
            table, [*self._scan(table, to_compact), _change_to_layer(change)]
        )
        if not retained:
            merged_df = merged_df.filter(~F.col("_removed"))
        layer = _Layer(
            paths.join(table.name, f"{self.version + 1:012d}-{uuid.uuid4().hex}"),
            num_updates,
        )
        merged_df.sortWithinPartitions(*table.key).write.parquet(
            paths.join(self.folder, layer.folder)
        )
        self._written.add(layer)
        return [*retained, layer]

    def _retire(self, table_name: str, superseded: list[_Layer]) -> None:
        """Retain newly superseded layers for active readers; delete previously retired ones this instance wrote."""
        for layer in self._written.intersection(self._retired.get(table_name, [])):
            file_system, hadoop_path = paths.resolve(
                self.spark, paths.join(self.folder, layer.folder)
            )
            file_system.delete(hadoop_path, True)
            self._written.remove(layer)
        self._retired[table_name] = superseded


def _change_to_layer(change: Change) -> DataFrame:
    upserts = change.upserts.select(
        *change.table.columns, F.lit(False).alias("_removed")
    )
    if change.removals is None:
        return upserts
    tombstones = change.removals.select(
        *change.table.key, F.lit(True).alias("_removed")
    )
    return upserts.unionByName(tombstones, allowMissingColumns=True)


def _get_latest_records(table: Table, layers: list[DataFrame]) -> DataFrame:
    """Return the latest record for each key, including tombstones.

    A key has at most two rows per layer, so window partitions stay small.
    """
    if len(layers) == 1 or table.append_only:
        return reduce(DataFrame.unionByName, layers)
    records = reduce(
        DataFrame.unionByName,
        [layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(layers)],
    )
    latest_first = Window.partitionBy(*table.key).orderBy(F.desc("_layer"), "_removed")
    return (
        records.withColumn("_age", F.row_number().over(latest_first))
        .filter(F.col("_age") == 1)
        .drop("_layer", "_age")
    )

"""Approximate key membership, used to rule out rows of a large table that have no join match without shuffling it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.support.columns import unique_column_name
from linetally.llm.support.tasks import settle
from linetally.session import get_broadcast_threshold

_CELL_BITS = 64
_KEYS_PER_CELL = 4
# Conservative estimate of one cell's size in a broadcast hash table.
_CELL_BYTES = 64


@dataclass(frozen=True)
class KeyFilter:
    """A single-hash Bloom filter, stored as a ``[cell, bits]`` bitmap.

    It has no false negatives and a false positive rate of about 1/16. Its size is capped at the broadcast threshold,
    beyond which the false positive rate increases.
    """

    bitmap: DataFrame
    cells: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyFilter":
        num_cells = (
            min(
                df.count() // _KEYS_PER_CELL,
                get_broadcast_threshold(df.sparkSession) // _CELL_BYTES,
            )
            + 1
        )
        cell, bit = _position(F.col(key), num_cells)
        bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
        return cls(
            settle(df.groupBy(cell.alias("cell")).agg(bits.alias("bits"))), num_cells
        )

    def mark(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether ``key`` may be in the filter.

        ``key`` must have the same data type as the column the filter was built from.
        """
        aliases = {
            column: unique_column_name(df, column) for column in self.bitmap.columns
        }
        cell, bit = _position(F.col(key), self.cells)
        joined = df.join(
            F.broadcast(self.bitmap.withColumnsRenamed(aliases)),
            cell == F.col(aliases["cell"]),
            "left",
        )
        might_contain = F.coalesce(F.bit_get(aliases["bits"], bit) == 1, F.lit(False))
        return joined.withColumn(output_col, might_contain).drop(*aliases.values())

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches on ``key``.

        Each result evaluates ``df`` separately, so it must be deterministic.
        """
        flag_col = unique_column_name(df, "passes")
        marked = self.mark(df, key, flag_col)
        return marked.filter(F.col(flag_col)).drop(flag_col), marked.filter(
            ~F.col(flag_col)
        ).drop(flag_col)


def _position(key: Column, num_cells: int) -> tuple[Column, Column]:
    bit_index = F.pmod(F.xxhash64(key), F.lit(num_cells * _CELL_BITS))
    return F.floor(bit_index / _CELL_BITS), (bit_index % _CELL_BITS).cast("int")

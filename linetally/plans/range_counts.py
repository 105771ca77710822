"""Hit counts per IP for multiple time ranges, computed in one pass over the logs.

Time is divided into aligned blocks of 1, 64, 64^2, ... seconds. A range is the disjoint union of at most a few hundred
blocks, and a hit falls in exactly one block of each size. This turns the range join into an equi-join, with a cost
per hit that does not grow with the number or length of the ranges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.clock import epoch_seconds, strict_time
from linetally.operators.counting import count_by_key, merge_counts
from linetally.operators.logs import parse_hits
from linetally.operators.skew import salted_join
from linetally.sinks.tables import replace_table
from linetally.sinks.text import replace_output
from linetally.storage import paths
from linetally.storage.scratch import checkpoint, measure

PER_RANGE = "per_range"
INVALID_RANGES = "unreadable_ranges"

_LEVEL_BITS = 6
# The largest blocks span 34 years.
_LEVELS = 6


def access_counts_per_range(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return ``[range_id, ip, cnt]`` hit counts for ``[range_id, begin_text, end_text]`` ranges, which may overlap."""
    blocks = measure(_split_ranges_into_blocks(ranges))
    epoch_second = F.col("second")
    block_ids = [
        _block_id(F.shiftright(epoch_second, level * _LEVEL_BITS), level)
        for level in range(_LEVELS)
    ]
    hits = (
        parse_hits(log)
        .withColumn("second", epoch_seconds(F.col("ts")))
        .select("ip", F.explode(F.array(*block_ids)).alias("block"))
    )
    if blocks.fits_broadcast:
        broadcast_blocks = F.broadcast(blocks.df)
        block_counts = count_by_key(
            hits.join(broadcast_blocks, "block", "left_semi"), "block", "ip"
        ).join(broadcast_blocks, "block")
    else:
        block_counts = salted_join(
            checkpoint(count_by_key(hits, "block", "ip")), blocks.df, ["block"]
        )
    return merge_counts(block_counts, "range_id", "ip")


def unreadable_ranges(ranges: DataFrame) -> DataFrame:
    """Return the ranges with a missing or unparseable bound."""
    return ranges.filter(
        strict_time(F.col("begin_text")).isNull()
        | strict_time(F.col("end_text")).isNull()
    )


def publish_range_counts(log: DataFrame, ranges: DataFrame, output: str) -> DataFrame:
    """Publish each range's counts to ``per_range/range_id=<id>`` and the invalid ranges to ``unreadable_ranges``."""
    counts = checkpoint(access_counts_per_range(log, ranges))
    replace_table(unreadable_ranges(ranges), paths.join(output, INVALID_RANGES))
    replace_output(counts, paths.join(output, PER_RANGE), by="range_id")
    return counts


def _split_ranges_into_blocks(ranges: DataFrame) -> DataFrame:
    """Return ``[range_id, block]`` for each block that is fully contained in a range but whose parent block is not."""
    level = F.col("level")
    low = F.col("low")
    high = F.col("high")
    fan_out = 2**_LEVEL_BITS
    block_seconds = F.pow(fan_out, level)
    has_parent = level < _LEVELS - 1
    left_end = F.when(
        has_parent, F.least(F.ceil(low / fan_out) * fan_out, high)
    ).otherwise(high)
    right_start = F.greatest(F.floor(high / fan_out) * fan_out, left_end)
    return (
        ranges.select(
            "range_id",
            epoch_seconds(strict_time(F.col("begin_text"))).alias("start"),
            (epoch_seconds(strict_time(F.col("end_text"))) + 1).alias("stop"),
            F.explode(F.lit(list(range(_LEVELS)))).alias("level"),
        )
        .withColumns(
            {
                "low": F.ceil(F.col("start") / block_seconds),
                "high": F.floor(F.col("stop") / block_seconds),
            }
        )
        .filter(low < high)
        .withColumn(
            "number",
            F.explode(
                F.concat(_range_array(low, left_end), _range_array(right_start, high))
            ),
        )
        .select("range_id", _block_id(F.col("number"), level).alias("block"))
    )


def _range_array(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def _block_id(block_index: Column, level: Column | int) -> Column:
    return block_index * _LEVELS + level

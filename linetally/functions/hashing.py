"""Fixed-size representations of keys and sets: hash fingerprints and bitsets."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*keys: str) -> Column:
    """Hash string ``keys`` for use as the leading key of a sort-based aggregation or window.

    Prepending the hash does not change the groups. Spark's sort is fast only when the eight-byte prefixes of the first
    key differ, which is rare for log lines or file names but almost guaranteed for their hashes.
    """
    return F.xxhash64(*keys).alias("_fingerprint")


def bitset_agg(value: Column) -> Column:
    """Aggregate integers into a 64-bit bitset, using each value's lowest six bits as the bit index."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63))
    )

"""Joins and group aggregations for skewed data, where a single key accounts for much of a table.

Adaptive query execution only splits a skewed join whose inputs come directly from a shuffle, and never splits a
window. These operators detect hot keys and salt their rows, which affects partitioning but never results. The salt
is a hash of the whole row, so a retried task sends each row to the same partition. This also means that exact
duplicates get the same salt, so aggregate them first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.session import get_hot_key_threshold
from linetally.storage.scratch import Measured, measure

# Caps the broadcast size. Any key beyond the cap has under 1/100,000 of the rows and is not treated as hot.
MAX_HOT_KEYS = 100_000
MAX_SPLITS = 10_000

SALT = "_salt"
PIECE = "_piece"

# Sampled rows needed to estimate the row count of a key near the hot key threshold to within a few percent.
_ROWS_TO_SEE = 1000
# Sampled rows needed to estimate the same count to within 50%.
_ROWS_TO_GLIMPSE = 20


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], copies: bool = False, limit: int | None = None
) -> DataFrame:
    """Return the ``keys`` whose row count exceeds the per-task ``limit``, each with its number of ``_splits``.

    Skew detection only needs approximate counts, so they are estimated from a deterministic hash sample. Set
    ``copies`` to count every row if there may be exact duplicates, as the sample would include all or none of them.
    """
    limit = limit or get_hot_key_threshold(df.sparkSession)
    sample_factor = 1 if copies else max(1, limit // _ROWS_TO_SEE)
    sample = (
        df
        if sample_factor == 1
        else df.filter(F.pmod(F.hash(*df.columns), F.lit(sample_factor)) == 0)
    )
    return (
        sample.groupBy(*keys)
        .agg((F.count("*") * sample_factor).alias("_rows"))
        .filter(F.col("_rows") > limit)
        .orderBy(F.desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *keys,
            F.least(F.ceil(F.col("_rows") / limit), F.lit(MAX_SPLITS)).alias("_splits"),
        )
    )


def range_bucket_hot_keys(df: DataFrame, key: str, item_col: str) -> DataFrame:
    """Add ``PIECE``, the ascending range bucket index of ``item_col`` within each hot key, or null for other keys.

    Ties are broken by input partition ID, so even a heavily duplicated row is split across buckets. The boundaries
    are sampled in a separate lightweight pass and materialized, so a retried task assigns the same buckets.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    with_partition_id = df.withColumn("_origin", F.spark_partition_id())
    sample = measure(
        with_partition_id.withColumn("_lot", F.rand(0) * threshold).filter(
            F.col("_lot") < _ROWS_TO_GLIMPSE
        )
    ).df
    hot_keys = F.broadcast(
        find_hot_keys(
            sample, [key], copies=True, limit=min(threshold, _ROWS_TO_GLIMPSE)
        )
    )
    bounds = measure(
        null_safe_join(sample.filter("_lot < 1"), hot_keys, [key], "left_semi")
        .orderBy("_lot")
        .limit(MAX_HOT_KEYS)
    )
    if not bounds.rows:
        return df.withColumn(PIECE, F.lit(None).cast("int"))

    sort_key = F.struct(item_col, "_origin")
    bounds_by_key = F.broadcast(
        bounds.df.groupBy(key).agg(
            F.sort_array(F.collect_set(sort_key)).alias("_bounds")
        )
    )
    bucketed = null_safe_join(
        with_partition_id, bounds_by_key, [key], "left"
    ).withColumn(PIECE, F.when(F.isnotnull("_bounds"), 0))
    # Binary search over the boundaries, unrolled so that it runs in whole-stage codegen.
    for bit in reversed(range(bounds.rows.bit_length())):
        candidate = F.col(PIECE) + 2**bit
        bucketed = bucketed.withColumn(
            PIECE,
            F.when(F.get("_bounds", candidate - 1) <= sort_key, candidate).otherwise(
                F.col(PIECE)
            ),
        )
    return bucketed.drop("_bounds", "_origin")


def aggregate_by_bucket(
    df: DataFrame, keys: Sequence[str | Column], *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Aggregate by ``keys`` and ``PIECE`` in one shuffle.

    Returns the final aggregates of unbucketed groups and the partial aggregates of bucketed groups.
    """
    # Spark would push a direct filter on PIECE below the shuffle, and then scan and shuffle once for each output.
    aggregated = df.groupBy(*keys, PIECE).agg(
        *aggregates, (F.count(PIECE) == 0).alias("_whole")
    )
    return aggregated.filter("_whole").drop("_whole", PIECE), aggregated.filter(
        ~F.col("_whole")
    ).drop("_whole")


def salt_hot_keys(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a salt that distributes each hot key's rows across its splits. All other rows get salt 0."""
    salt = F.when(F.col("_splits").isNull(), 0).otherwise(
        F.pmod(F.xxhash64(*df.columns), F.col("_splits"))
    )
    return (
        null_safe_join(df, F.broadcast(hot_keys), keys, "left")
        .withColumn(SALT, salt)
        .drop("_splits")
    )


def replicate_hot_keys(
    lookup: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each hot key's rows once per salt value, for joining with the output of ``salt_hot_keys``."""
    salts = F.sequence(F.lit(0), F.coalesce(F.col("_splits") - 1, F.lit(0)))
    return (
        null_safe_join(lookup, F.broadcast(hot_keys), keys, "left")
        .withColumn(SALT, F.explode(salts))
        .drop("_splits")
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` of any size with few rows per key, salting the hot keys of ``df``.

    ``how`` must be inner or a left join type. ``df`` is evaluated twice, so it must be deterministic and cheap.
    """
    hot_keys = find_hot_keys(df, keys)
    return null_safe_join(
        salt_hot_keys(df, hot_keys, keys),
        replicate_hot_keys(lookup, hot_keys, keys),
        [*keys, SALT],
        how,
    ).drop(SALT)


def lookup_join(
    df: DataFrame, lookup: Measured, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join to avoid a shuffle if the lookup's measured size allows it, otherwise ``salted_join``."""
    if lookup.fits_broadcast:
        return null_safe_join(df, F.broadcast(lookup.df), keys, how)
    return salted_join(df, lookup.df, keys, how)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not need a whole group in one task.

    ``df`` is evaluated more than once, so it must be deterministic and cheap.
    """
    totals = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return lookup_join(df, measure(totals), keys)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns, treating null keys as equal, as ``groupBy`` does."""
    right_aliases = {key: f"_right_{key}" for key in keys}

    def build_condition(key: str) -> Column:
        left_col = F.col(key)
        right_col = F.col(right_aliases[key])
        return (
            left_col.eqNullSafe(right_col)
            if left.schema[key].nullable and right.schema[key].nullable
            else left_col == right_col
        )

    return left.join(
        right.withColumnsRenamed(right_aliases),
        [build_condition(key) for key in keys],
        how,
    ).drop(*right_aliases.values())

"""Aggregate strings by key into sorted, delimited lists. Duplicates are kept and empty values are dropped."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.skew import (
    PIECE,
    range_bucket_hot_keys,
    null_safe_join,
    aggregate_by_bucket,
)


def group_concat(df: DataFrame, key: str, value: str, sep: str = ",") -> DataFrame:
    """Return ``[key, items]``, with each key's values sorted and joined by ``sep``.

    A hot key's values are range-bucketed, then sorted and concatenated in parallel, so only the per-bucket strings are
    merged in one task. The result must still fit in one row (2 GB); ``group_pages`` has no such limit.
    """
    items_df = range_bucket_hot_keys(df.select(key, _as_item(value)), key, "_item")
    regular_df, buckets_df = aggregate_by_bucket(
        items_df, [key], F.array_join(_sorted_items(), sep).alias("items")
    )
    merged_df = buckets_df.groupBy(key).agg(
        F.array_join(collect_in_order(PIECE, _as_item("items")), sep).alias("items")
    )
    return regular_df.unionByName(merged_df)


def group_pages(
    df: DataFrame, key: str, value: str, page_size: int, sep: str = ","
) -> DataFrame:
    """Paginate each key's values into ``[key, page_no, item_cnt, items]``. No task holds a hot key's full list."""
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, not {page_size}")
    items_df = range_bucket_hot_keys(
        df.select(key, _as_item(value)).filter(F.col("_item").isNotNull()), key, "_item"
    )
    regular_df, buckets_df = aggregate_by_bucket(
        items_df, [key], _sorted_items().alias("_all")
    )
    pages_df = _paginate_by_slice(regular_df, key, page_size).unionByName(
        _paginate_by_position(buckets_df, key, page_size)
    )
    return pages_df.select(
        key,
        (F.col("_index") + 1).cast("int").alias("page_no"),
        F.size("_page").alias("item_cnt"),
        F.array_join("_page", sep).alias("items"),
    )


def collect_in_order(order_col: str, value: Column) -> Column:
    """Collect a group's values into an array ordered by ``order_col``."""
    return F.sort_array(F.collect_list(F.struct(order_col, value.alias("piece"))))[
        "piece"
    ]


def _paginate_by_slice(lists_df: DataFrame, key: str, page_size: int) -> DataFrame:
    page_starts = F.posexplode(
        F.sequence(F.lit(1), F.size("_all"), F.lit(page_size))
    ).alias("_index", "_start")
    return lists_df.select("*", page_starts).select(
        key, "_index", F.slice("_all", "_start", page_size).alias("_page")
    )


def _paginate_by_position(buckets_df: DataFrame, key: str, page_size: int) -> DataFrame:
    # Safe to window and broadcast: there is one row per bucket, and the number of buckets is bounded.
    sizes_df = buckets_df.select(key, PIECE, F.size("_all").alias("_size"))
    bucket_offset = F.sum("_size").over(Window.partitionBy(key).orderBy(PIECE)) - F.col(
        "_size"
    )
    joined_df = null_safe_join(
        buckets_df,
        F.broadcast(sizes_df.select(key, PIECE, bucket_offset.alias("_before"))),
        [key, PIECE],
    )
    exploded_df = joined_df.select(
        key, "_before", F.posexplode("_all").alias("_place", "_item")
    )
    page_index = F.floor((F.col("_before") + F.col("_place")) / page_size).alias(
        "_index"
    )
    return exploded_df.groupBy(key, page_index).agg(_sorted_items().alias("_page"))


def _as_item(column: str) -> Column:
    return F.nullif(F.col(column), F.lit("")).alias("_item")


def _sorted_items() -> Column:
    return F.sort_array(F.collect_list("_item"))

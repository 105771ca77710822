"""Invert key-value pairs to list the keys that map to each value."""

from pyspark.sql import DataFrame

from linetally.operators.lists import group_concat, group_pages
from linetally.operators.ordering import sort_by_key
from linetally.sinks.text import write_delimited


def invert_pairs(pairs: DataFrame) -> DataFrame:
    """List each value's keys, sorted and comma-separated, as ``[value, keys]`` sorted by value."""
    return sort_by_key(
        group_concat(pairs, "value", "key").withColumnRenamed("items", "keys"), "value"
    )


def invert_pairs_paged(pairs: DataFrame, page_size: int = 1000) -> DataFrame:
    """Paginate each value's keys, as ``[value, page_no, key_cnt, keys]``, for lists too long for one line."""
    pages = group_pages(pairs, "value", "key", page_size)
    return pages.withColumnsRenamed({"item_cnt": "key_cnt", "items": "keys"}).orderBy(
        "value", "page_no"
    )


def write_lists(lists: DataFrame, output: str) -> None:
    """Write full or paginated lists to a new directory as ``value<TAB>keys`` lines."""
    write_delimited(lists.select("value", "keys"), output)

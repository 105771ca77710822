"""Readers that load a command's input paths into the DataFrame its job expects. Their docstrings are CLI help text."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from linetally.graph.links import build_links
from linetally.operators.logs import parse_hits
from linetally.operators.pairs import parse_pairs
from linetally.sources import tables, text
from linetally.sources.raw_files import unpack_lines
from linetally.sources.sequence_files import read_sequence_file


@dataclass(frozen=True)
class Input:
    """Paths to text files or, if ``is_table`` is set, to Parquet tables containing their lines."""

    spark: SparkSession
    paths: list[str]
    is_table: bool = False
    sep: str = ","

    def table(self, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*self.paths)

    def each(self, reader: Callable[..., DataFrame], *args: str) -> DataFrame:
        """Apply a single-path reader to each path and union the results."""
        return reduce(
            DataFrame.unionByName,
            [reader(self.spark, path, *args) for path in self.paths],
        )


Reader = Callable[[Input], DataFrame | text.TextFiles]


def lines(given: Input) -> DataFrame:
    """text files or folders"""
    return (
        given.table(tables.LINES_SCHEMA)
        if given.is_table
        else text.read_lines_with_source(given.spark, given.paths)
    )


def located_lines(given: Input) -> DataFrame:
    """text files or folders"""
    if given.is_table:
        return given.table(tables.LINES_SCHEMA)
    return text.read_lines_with_offsets(given.spark, given.paths).select(
        "source_file", "byte_offset", "line"
    )


def sourced_lines(given: Input) -> DataFrame:
    """text files or folders, including folders with one subfolder per source"""
    return (
        given.table(tables.LINES_SCHEMA)
        if given.is_table
        else text.read_lines_with_offsets(given.spark, given.paths)
    )


def unopened_files(given: Input) -> DataFrame | text.TextFiles:
    """text files or folders; only unprocessed files are read"""
    return (
        given.table(tables.LINES_SCHEMA)
        if given.is_table
        else text.TextFiles(given.spark, given.paths)
    )


def raw_files(given: Input) -> DataFrame:
    """files or folders, optionally compressed; table input needs file_name and content columns"""
    return (
        unpack_lines(given.table(tables.SCHEMAS["log_files"]))
        if given.is_table
        else lines(given)
    )


def numbered_raw_files(given: Input) -> DataFrame:
    """files or folders, optionally compressed; table input needs file_name and content columns"""
    return (
        raw_files(given)
        if given.is_table
        else text.read_lines_with_offsets(given.spark, given.paths).drop("byte_offset")
    )


def hits(given: Input) -> DataFrame:
    """files or folders of access logs"""
    return parse_hits(lines(given))


def pairs(given: Input) -> DataFrame:
    """files or folders of key,value lines"""
    return parse_pairs(lines(given), given.sep)


def located_pairs(given: Input) -> DataFrame:
    """files or folders of key,value lines"""
    return parse_pairs(located_lines(given), given.sep)


def links(given: Input) -> DataFrame:
    """files or folders of key,value lines"""
    return build_links(pairs(given))


def sequence_files(given: Input) -> DataFrame:
    """folders of SequenceFiles"""
    return given.each(read_sequence_file)


def arriving_lines(given: Input) -> DataFrame:
    """landing folders for text files"""
    return (
        given.each(tables.stream_parquet, tables.LINES_SCHEMA)
        if given.is_table
        else given.each(text.stream_lines)
    )


def arriving_pairs(given: Input) -> DataFrame:
    """landing folders for files of key,value lines"""
    return parse_pairs(arriving_lines(given))


def feed(given: Input) -> DataFrame:
    """landing folders for Parquet files with source_file, byte_offset, line and collected_at columns"""
    return given.each(tables.stream_parquet, tables.SCHEMAS["log_feed"])


def table(name: str) -> Reader:
    """Create a reader for a Parquet-only input table."""

    def read(given: Input) -> DataFrame:
        return given.table(tables.SCHEMAS[name])

    read.__doc__ = f"Parquet files or folders of {tables.SCHEMAS[name]}"
    return read


READERS_WITH_SEPARATOR = {pairs, located_pairs, links}

"""Incremental processing helpers: list a log's files and count hits in only the pending ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.counting import count_by_source_key
from linetally.operators.logs import parse_hits
from linetally.operators.skew import lookup_join
from linetally.sources.text import TextFiles
from linetally.storage.scratch import Measured

# Either a table of lines, with files identified by ``source_file``, or text files identified by their full paths.
LogSource = DataFrame | TextFiles


def list_file_names(log: LogSource) -> DataFrame:
    """Return ``[source_file]`` from a listing of the text files or from the table's distinct values of that column."""
    return (
        log.names()
        if isinstance(log, TextFiles)
        else log.select("source_file").distinct()
    )


def count_hits_in_files(log: LogSource, files: Measured) -> DataFrame:
    """Count hits in the given files, as ``[source_file, ip, cnt]``.

    For text sources, only those files are opened. Tables are prefiltered by file name range.
    """
    if not files.rows:
        return files.df.sparkSession.createDataFrame(
            [], "source_file string, ip string, cnt bigint"
        ).limit(0)
    if isinstance(log, TextFiles):
        return count_by_source_key(parse_hits(log.lines_of(files.df)), "ip")
    in_range = F.col("source_file").between(
        *files.df.agg(F.min("source_file"), F.max("source_file")).first()
    )
    return lookup_join(
        count_by_source_key(parse_hits(log.filter(in_range)), "ip"),
        files,
        ["source_file"],
        "left_semi",
    )

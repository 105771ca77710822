"""Write delimited text without a header or quoting. Reading part files in numeric order preserves row order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.session import overridden
from linetally.storage import paths

# Static overwrite replaces the entire output, including partitions that receive no rows in this write.
OVERWRITE_OPTIONS = {"mode": "overwrite", "partitionOverwriteMode": "static"}
_CREATE_OPTIONS = {"mode": "errorifexists"}

# File creation dominates the cost with many small sources, so even a few kilobytes justify a separate task.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write one line per row to a new directory and add a ``_SUCCESS`` marker on completion."""
    paths.require_absent(df.sparkSession, path)
    _format_lines(df, sep).write.save(path, "text", **_CREATE_OPTIONS)
    paths.set_success_marker(df.sparkSession, path, success_marker=True)


def write_per_source(
    df: DataFrame, path: str, by: str = "source", sep: str = ","
) -> None:
    """Write one ``<by>=<value>`` partition per non-empty source to a new directory, sorted by the other columns."""
    paths.require_absent(df.sparkSession, path)
    _save_per_source(df, path, by, sep, _CREATE_OPTIONS)
    paths.set_success_marker(df.sparkSession, path, success_marker=True)


def replace_output(
    df: DataFrame,
    path: str,
    sep: str = ",",
    by: str | None = None,
    success_marker: bool = False,
) -> None:
    """Overwrite any complete or partial output at ``path`` with delimited text, optionally partitioned on ``by``."""
    paths.require_replaceable(df.sparkSession, path)
    if by:
        _save_per_source(df, path, by, sep, OVERWRITE_OPTIONS)
    else:
        _format_lines(df, sep).write.save(path, "text", **OVERWRITE_OPTIONS)
    paths.set_success_marker(df.sparkSession, path, success_marker)


def _format_lines(df: DataFrame, sep: str, *partition_cols: str) -> DataFrame:
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in df.columns
        if name not in partition_cols
    ]
    return df.select(*partition_cols, F.concat_ws(sep, *fields).alias("line"))


def _save_per_source(
    df: DataFrame, path: str, by: str, sep: str, options: dict
) -> None:
    """Write partitioned text. A range sort splits large sources across tasks, while most small ones get one file."""
    sorted_df = df.orderBy(by, *[name for name in df.columns if name != by])
    with overridden(df.sparkSession, _SMALL_PARTITION_CONF):
        _format_lines(sorted_df, sep, by).write.save(
            path, "text", partitionBy=by, **options
        )

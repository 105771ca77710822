"""Read small text files stored in a table with one ``[file_name, content]`` row per file."""

import gzip

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.fields import file_stem, is_hidden_file

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def unpack_lines(files: DataFrame) -> DataFrame:
    """Split files into ``[source_file, source, line_no, line]`` rows, matching the text directory readers' rules."""
    name, text = F.col("file_name"), F.col("text")
    without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    with_lf_endings = F.replace(
        F.replace(without_bom, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    decoded_files = files.where(~is_hidden_file(name)).select(
        name.alias("source_file"),
        file_stem(name).alias("source"),
        F.make_valid_utf8(_decompress_content().cast("string")).alias("text"),
    )
    # Text after the final line terminator counts as a line only if it is non-empty.
    return (
        decoded_files.withColumn("pieces", F.split(with_lf_endings, "\n"))
        .withColumn("piece_cnt", F.size("pieces"))
        .select(
            "source_file",
            "source",
            "piece_cnt",
            F.posexplode_outer("pieces").alias("index", "line"),
        )
        .withColumn("line_no", (F.col("index") + 1).cast("bigint"))
        .where((F.col("line_no") < F.col("piece_cnt")) | (F.col("line") != ""))
        .select("source_file", "source", "line_no", "line")
    )


def _decompress_content() -> Column:
    """Decompress ``.gz`` files with a UDF, as Spark has no gzip function. Other content is not sent to Python."""

    @F.pandas_udf("binary")
    def gunzip(compressed: pd.Series) -> pd.Series:
        return compressed.map(gzip.decompress, na_action="ignore")

    content = F.col("content")
    return F.coalesce(
        gunzip(F.when(F.col("file_name").endswith(".gz"), content)), content
    )

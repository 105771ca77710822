"""Readers for UTF-8 text files and directories.

Input readers search directories recursively, skip names that start with ``_`` or ``.``, decompress files, strip a
leading byte-order mark, replace invalid bytes with U+FFFD, and split lines on LF, CR LF or CR. Readers for
published counts return exactly what was written.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.fields import file_stem, is_hidden_file
from linetally.operators.pairs import parse_pairs
from linetally.operators.rows import OnMalformed
from linetally.operators.saved_counts import parse_counts
from linetally.operators.skew import lookup_join
from linetally.session import set_defaults
from linetally.storage.paths import join, find_last_match
from linetally.storage.scratch import measure

Paths = str | Sequence[str]

# Maps bytes to characters one-to-one, so string length equals byte count even for invalid UTF-8.
_RAW_ENCODING = "ISO-8859-1"
_SPLIT_KEYS = ["_path", "_split_start"]
_BYTE_ORDER_MARK = "\ufeff"
_GLOB_CHARACTER = r"[\\*?\[\]{}]"


@dataclass(frozen=True)
class TextFiles:
    """The text files under the given paths, for jobs that filter the file listing before reading any data."""

    spark: SparkSession
    paths: Paths

    def names(self) -> DataFrame:
        """Return the full path of each non-empty file as ``[source_file]``."""
        listing = self.spark.read.format("binaryFile").load(
            _as_list(self.paths), recursiveFileLookup=True
        )
        return listing.select(F.col("path").alias("source_file")).distinct()

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """``[source_file, line]`` for one or more of the ``names``. Spark plans every scan from such a list of paths."""
        escaped_paths = files_df.select(
            F.regexp_replace("source_file", _GLOB_CHARACTER, r"\\$0")
        ).collect()
        return _scan(self.spark, [path for (path,) in escaped_paths]).select(
            F.col("_path").alias("source_file"), "line"
        )


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files as ``[line]``, including blank lines."""
    return _scan(spark, paths).select("line")


def read_lines_with_source(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each line with its file's base name and stem, as ``[source_file, source, line]``."""
    return _scan(spark, paths).select("source_file", "source", "line")


def read_lines_with_offsets(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each line with its position in the file, as ``[source_file, source, line_no, byte_offset, line]``.

    Offsets count decompressed bytes after any byte-order mark. Computing positions costs a second scan and a
    shuffle, so jobs that do not need them use ``read_lines_with_source``. For a part file in a ``source=<name>``
    partition directory, ``source`` is the partition value.
    """
    # Spark's reader does not report which line ending it stripped, so split on LF only and handle CR here.
    record = F.col("record")
    line_ending_bytes = F.when(
        F.col("_position") == F.col("before_cr_lf"), 2
    ).otherwise(1)
    lines = (
        _scan(spark, paths, lineSep="\n")
        .withColumns(
            {
                "_record_id": F.monotonically_increasing_id(),
                "record": _decode_raw_bytes(F.col("value")),
            }
        )
        .withColumn("texts", F.split(F.regexp_replace(record, r"\r\z", ""), "\r"))
        .withColumn("before_cr_lf", F.when(record.endswith("\r"), F.size("texts") - 1))
        .select("*", F.posexplode_outer("texts").alias("_position", "text"))
        .select(
            *_SPLIT_KEYS,
            "_record_id",
            "_position",
            "source_file",
            F.lit(1).alias("line_no"),
            (F.length("text") + line_ending_bytes).alias("byte_offset"),
            F.make_valid_utf8(F.encode("text", _RAW_ENCODING).cast("string")).alias(
                "line"
            ),
        )
    )
    with_offsets = _compute_prefix_sums(
        lines,
        ["line_no", "byte_offset"],
        within=["_path"],
        order=["_record_id", "_position"],
    )
    return with_offsets.select(
        "source_file",
        F.coalesce(
            _parse_source_partition(F.col("_path")), file_stem(F.col("source_file"))
        ).alias("source"),
        (F.col("line_no") + 1).alias("line_no"),
        "byte_offset",
        "line",
    )


def read_ordered_output(spark: SparkSession, folder: str) -> DataFrame:
    """Read sorted output as ``[line_no, line]``, numbered consecutively from 1 across its part files."""
    lines = _scan(spark, folder).select(
        *_SPLIT_KEYS,
        F.monotonically_increasing_id().alias("_record_id"),
        F.lit(1).alias("line_no"),
        "line",
    )
    numbered = _compute_prefix_sums(lines, ["line_no"], within=[], order=["_record_id"])
    return numbered.select((F.col("line_no") + 1).alias("line_no"), "line")


def read_key_values(spark: SparkSession, paths: Paths, sep: str = ",") -> DataFrame:
    """Read ``[key, value]`` pairs by splitting each line on its first separator."""
    return parse_pairs(read_lines(spark, paths), sep)


def read_counts(
    spark: SparkSession,
    paths: Paths,
    sep: str = ",",
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Read ``[key, cnt]`` from saved count files."""
    return parse_counts(read_lines(spark, paths), sep, on_malformed)


def read_published_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``[key, cnt]`` recursively from a directory written by the text sinks. Fails on malformed lines."""
    return parse_counts(
        _restore_leading_bom(
            spark.read.schema("line string").text(folder, recursiveFileLookup=True)
        )
    )


def read_per_source_counts(
    spark: SparkSession, folder: str, by: str = "source"
) -> DataFrame:
    """Read ``[by, key, cnt]`` from ``write_per_source`` output. Partition values such as ``007`` stay strings."""
    schema = f"line string, {by} string"
    has_partitions = find_last_match(spark, join(folder, f"{by}=*")) is not None
    lines = (
        _restore_leading_bom(spark.read.schema(schema).text(folder))
        if has_partitions
        else spark.createDataFrame([], schema)
    )
    return parse_counts(lines).select(by, "key", "cnt")


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """``[source_file, line]``, following the text files that land in a folder."""
    raw_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        folder, recursiveFileLookup=True
    )
    return _with_file_metadata(raw_df).select("source_file", "line")


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _scan(spark: SparkSession, paths: Paths, **options: str) -> DataFrame:
    return _with_file_metadata(
        spark.read.text(_as_list(paths), recursiveFileLookup=True, **options)
    )


def _restore_leading_bom(raw_df: DataFrame) -> DataFrame:
    """Restore a leading U+FEFF that Spark's reader stripped from a part file as a byte-order mark.

    The sinks terminate every line with LF, so an affected file is larger than its lines by exactly that character.
    """
    _pin_input_splits(raw_df.sparkSession)
    lines = raw_df.select(
        "*", "_metadata.file_path", "_metadata.file_block_start", "_metadata.file_size"
    )
    lines = lines.withColumn("_record_id", F.monotonically_increasing_id())
    first_lines = lines.groupBy("file_path").agg(
        F.min_by("_record_id", F.struct("file_block_start", "_record_id")).alias(
            "_record_id"
        ),
        (F.max("file_size") - F.sum(F.octet_length("line") + 1)).alias("_lost"),
    )
    is_uncompressed_part = F.col("file_path").rlike(r"/part-[^/]*\.txt\z")
    bom_stripped = first_lines.filter(
        is_uncompressed_part & (F.col("_lost") == len(_BYTE_ORDER_MARK.encode()))
    ).drop("file_path")
    line = F.when(F.col("_lost").isNull(), F.col("line")).otherwise(
        F.concat(F.lit(_BYTE_ORDER_MARK), "line")
    )
    return (
        lookup_join(lines, measure(bom_stripped), ["_record_id"], "left")
        .withColumn("line", line)
        .select(*raw_df.columns)
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text. Spark reports paths as URIs, where a plus sign is literal."""
    return F.when(
        text.contains("%"), F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)


def _parse_source_partition(path: Column) -> Column:
    """Extract the ``source`` partition value, which is escaped twice: as a directory name and then as a URI."""
    return _percent_decode(
        _percent_decode(
            F.nullif(
                F.regexp_extract(path, r"/source=([^/]*)/part-[^/]*\z", 1), F.lit("")
            )
        )
    )


def _pin_input_splits(spark: SparkSession) -> None:
    """Keep input splits identical across scans. By default they depend on the executor count, which can change."""
    set_defaults(
        spark,
        {"spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism},
    )


def _with_file_metadata(raw_df: DataFrame) -> DataFrame:
    encoded_name = F.col("_metadata.file_name")
    file_name = _percent_decode(encoded_name)
    return raw_df.filter(~is_hidden_file(encoded_name)).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        file_name.alias("source_file"),
        file_stem(file_name).alias("source"),
        F.make_valid_utf8("value").alias("line"),
        "value",
    )


def _decode_raw_bytes(text: Column) -> Column:
    return F.decode(text.cast("binary"), _RAW_ENCODING)


def _compute_prefix_sums(
    lines: DataFrame, sum_cols: list[str], within: list[str], order: list[str]
) -> DataFrame:
    """Replace each column in ``sum_cols`` with its exclusive prefix sum (the sum over all preceding lines).

    The running sum is limited to one input split regardless of file size, then offset by the preceding splits' totals.
    """
    _pin_input_splits(lines.sparkSession)
    # Sort by path length first so that part 100000 comes after part 99999.
    across_splits = Window.partitionBy(*within).orderBy(F.length("_path"), *_SPLIT_KEYS)
    within_split = (
        Window.partitionBy(*_SPLIT_KEYS)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    split_offsets = (
        lines.groupBy(*_SPLIT_KEYS)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *_SPLIT_KEYS,
            *[
                (F.sum(name).over(across_splits) - F.col(name)).alias(f"_base_{name}")
                for name in sum_cols
            ],
        )
    )
    return lines.join(split_offsets, _SPLIT_KEYS, "left").withColumns(
        {
            name: F.col(f"_base_{name}") + F.sum(name).over(within_split) - F.col(name)
            for name in sum_cols
        }
    )

"""Write counts as Hadoop SequenceFiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.sources.sequence_files import COUNT_CLASS, KEY_CLASS
from linetally.storage import paths

_OUTPUT_FORMAT = "org.apache.hadoop.mapred.SequenceFileOutputFormat"


def is_int32_count(count: Column) -> Column:
    """Check whether a count is non-null and fits in a signed 32-bit integer."""
    return count.isNotNull() & count.between(-(2**31), 2**31 - 1)


def write_sequence_file(counts: DataFrame, path: str) -> None:
    """Write one record per ``[key, count]`` row to a new directory. Fail if a count is null or overflows int32."""
    paths.require_absent(counts.sparkSession, path)
    key, count = (F.col(name) for name in counts.columns)
    range_error = F.raise_error(
        F.concat_ws(": ", F.lit("count does not fit 32 bits"), key)
    )
    records = counts.select(
        key, F.when(is_int32_count(count), count).otherwise(range_error)
    ).rdd.map(tuple)
    records.saveAsHadoopFile(path, _OUTPUT_FORMAT, KEY_CLASS, COUNT_CLASS)

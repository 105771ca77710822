"""Read Hadoop SequenceFiles with text keys and 32-bit counts."""

from pyspark.sql import DataFrame, SparkSession

KEY_CLASS = "org.apache.hadoop.io.Text"
COUNT_CLASS = "org.apache.hadoop.io.IntWritable"


def read_sequence_file(
    spark: SparkSession, path: str, schema: str = "key string, cnt bigint"
) -> DataFrame:
    """Read a SequenceFile as one row per record. Spark supports this format only through the RDD API."""
    records = spark.sparkContext.sequenceFile(path, KEY_CLASS, COUNT_CLASS)
    return spark.createDataFrame(records, schema, verifySchema=False)

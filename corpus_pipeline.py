"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.decontamination import mark_contamination
from linetally.llm.jaccard.join import drop_near_duplicates
from linetally.llm.pii.redaction import find_personal_data
from linetally.llm.quality import assess_quality
from linetally.llm.queries import pack_documents, piece_digests
from linetally.llm.support.tasks import settle
from linetally.llm.tables import read_benchmark, read_documents


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including documents with null or empty text."""
    return _restore_original_columns(
        assess_quality(_pack_original_columns(docs)).filter("kept"), F.col("clean_text")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping one row with the smallest ID per cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Null text is treated as uncontaminated."""
    flagged_df = mark_contamination(
        _pack_original_columns(docs), read_benchmark(spark, sf_dir)
    )
    return flagged_df.filter(~F.col("contaminated")).select("given.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped, and null text stays null."""
    return _restore_original_columns(
        find_personal_data(_pack_original_columns(docs)), F.col("redacted_text")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their IDs and sequence positions. Null text yields only the end token ID."""
    return piece_digests(pack_documents(docs))


STAGES = [
    ("quality_rules", clean_lines),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = settle(stage_fn(spark, docs, sf_dir))
    return docs


def _pack_original_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that columns added by an operator cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("given"))


def _restore_original_columns(docs: DataFrame, new_text: Column) -> DataFrame:
    """Unpack the original columns, replacing ``text`` and recomputing ``n_chars`` if present."""
    row = F.col("given").withField("text", new_text)
    original_schema = docs.schema["given"].dataType
    if "n_chars" in original_schema.names:
        row = row.withField(
            "n_chars", F.length(new_text).cast(original_schema["n_chars"].dataType)
        )
    return docs.select(row.alias("given")).select("given.*")

"""Queries that run each operator on a data directory's full tables with production settings.

Results are reported as metrics and checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.decontamination import mark_contamination
from linetally.llm.extraction.main_text import extract_main_text
from linetally.llm.jaccard.join import cluster_near_duplicates
from linetally.llm.language_model.kneser_ney import NgramModel
from linetally.llm.licenses.scan import scan_licenses
from linetally.llm.packing import pack_examples
from linetally.llm.pii.redaction import find_personal_data
from linetally.llm.quality import assess_quality
from linetally.llm.substrings.dedup import remove_duplicate_substrings
from linetally.llm.support.columns import split_on_whitespace
from linetally.llm.support.tokens import TOKEN_ID_DTYPE, get_tokenizer_path
from linetally.llm.tables import read_benchmark, read_documents, read_pages
from linetally.llm.token_files.dataset import read_token_files, write_token_files
from linetally.storage.scratch import create_scratch_path


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset, token count and checksum."""
    output_dir = create_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, sf_dir),
        output_dir,
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's keep/drop decision after line filtering, with the quality metrics behind it."""
    return assess_quality(read_documents(spark, sf_dir)).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ],
        *["n_navigation", "n_boilerplate", "n_punctuation", "lost_chars"],
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the benchmark items matched in each document."""
    return mark_contamination(
        read_documents(spark, sf_dir), read_benchmark(spark, sf_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document. The base metrics cover only licenses matched by name."""
    name_matches = F.filter("matches", lambda match: match["by_name"])
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        _array_size(name_matches).alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(name_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_pages(spark, sf_dir))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using Jaccard similarity >= 0.75 on five-word shingles."""
    return cluster_near_duplicates(read_documents(spark, sf_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words removed as duplicate substrings of 20 or more words, and checksum the rest."""
    checksum = F.sha2(
        F.array_join(split_on_whitespace(F.col("kept_text")), " "), 256
    ).alias("kept_sha256")
    return remove_duplicate_substrings(read_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", checksum
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the PII spans in each document. The counts and checksum cover only spans flagged as ``certain``."""
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter(certain_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_documents(spark, sf_dir)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on a 6/7 split. Null IDs go to the training set."""
    docs = read_documents(spark, sf_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = NgramModel.train(
        docs.filter(~held_out), create_scratch_path(spark, "model")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2048-token sequences."""
    return piece_digests(pack_documents(read_documents(spark, sf_dir))).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences using the production vocabulary and limits."""
    return pack_examples(docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1)


def piece_digests(chunks: DataFrame) -> DataFrame:
    """Return the packed chunks with a checksum of their token IDs."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "ids",
    )


def _array_size(array: Column) -> Column:
    return F.size(array).cast("bigint")

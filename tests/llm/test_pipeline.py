"""Test the pipeline stages end to end, and each job on empty input tables."""

from collections import Counter

import pytest

import corpus_pipeline
from linetally.llm import queries
from linetally.llm.tables import read_documents
from linetally.storage.scratch import stage
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_prose


def test_each_stage_transforms_documents_and_preserves_other_columns(spark, corpus_dir):
    docs_df, removed_ids = read_documents(spark, corpus_dir), {}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    columns, rows_before = docs_df.columns, docs_df.collect()
    for name, transform in filter_stages:
        docs_df = stage(transform(spark, docs_df, corpus_dir))
        rows_after = docs_df.collect()
        assert docs_df.columns == columns
        assert {
            row[column] for row in rows_after for column in CONFLICTING_COLUMNS
        } == {"as given"}
        removed_ids[name] = sorted(
            (
                Counter(row.doc_id for row in rows_before)
                - Counter(row.doc_id for row in rows_after)
            ).elements()
        )
        rows_before = rows_after
    assert removed_ids == {
        "quality_rules": [41, 50, 61, 62, 80, 81, 82, 83, 84],
        "jaccard_join": [8, 20, 21, 22],
        "decontamination": [30, 31],
        "pii": [],
    }
    texts = {row.doc_id: row.text for row in rows_before}
    assert (texts[1], texts[60]) == (generate_prose(1, 140), generate_prose(60, 100))
    assert texts[40].endswith(
        "Write 😀 to [EMAIL] or call [PHONE] from [IP] about card [CARD] now."
    )
    assert {
        segment.doc_id for segment in pack(spark, docs_df, corpus_dir).collect()
    } == texts.keys()


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_digests,
        queries.license_labels,
        queries.page_texts,
        queries.repeat_removal,
        queries.language_model_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

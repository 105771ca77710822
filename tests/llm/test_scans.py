"""Tests for the per-document operators: quality, licenses, text extraction and PII. All PII here is synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linetally.llm import queries
from linetally.llm.licenses.automaton import Template, words_in
from linetally.llm.pii.examples import generate_synthetic_examples
from linetally.llm.pii.model import fit_span_model
from linetally.llm.pii.redaction import find_personal_data
from linetally.llm.quality import assess_quality
from tests.helpers import assert_same_rows, get_final_plan, make_df, rows, sorted_rows
from tests.llm.corpus import (
    ARTICLE,
    DOCUMENTS,
    PAGE,
    PAGES,
    extract_normalized_words,
    generate_prose,
    sha256,
    split_on_whitespace,
    windows,
)


def test_quality_metrics_match_reference(spark, corpus_dir):
    def compute_metrics(doc_id, text):
        words = split_on_whitespace(text)
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        trigrams = windows(words, 3)
        counts = Counter(trigrams)
        num_repeated_words = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
        return (
            doc_id,
            len(words),
            len("".join(words)),
            num_symbols,
            len(lines) - len(set(lines)),
            num_repeated_words,
            failed,
        )

    actual = queries.quality_verdicts(spark, corpus_dir).collect()
    assert_same_rows(
        [tuple(row)[:7] for row in actual], [compute_metrics(*row) for row in DOCUMENTS]
    )
    assert all(row.kept != row.base_failed for row in actual)


def test_removes_low_quality_lines_and_rejects_heavily_filtered_documents(spark):
    body = generate_prose(1, 60)
    menu = "Home | Section 0 | Archive | Contact"
    texts = [
        (1, f"{menu}\n{body}\nWe use cookies.\n$$$ ### !!!"),
        (2, "\n".join([body, "x" * 400])),
    ]
    quality_df = assess_quality(make_df(spark, texts, "doc_id bigint, text string"))
    columns = [
        "doc_id",
        "clean_text",
        "n_navigation",
        "n_boilerplate",
        "n_punctuation",
        "base_failed",
        "kept",
    ]
    assert sorted_rows(quality_df.select(*columns)) == [
        (1, body, 1, 1, 1, False, True),
        (2, body, 0, 0, 1, False, False),
    ]


def test_detects_license_names_at_any_position(spark, corpus_dir):
    label_by_phrase = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }

    def summarize_license_mentions(doc_id, text):
        words = extract_normalized_words(text)
        mentions = {
            i: label_by_phrase[ngram]
            for size in (2, 3)
            for i, ngram in enumerate(windows(words, size))
            if ngram in label_by_phrase
        }
        position_bounds = min(mentions, default=None), max(mentions, default=None)
        return (
            doc_id,
            len(words),
            len(mentions),
            *position_bounds,
            ",".join(sorted(set(mentions.values()))),
        )

    actual = queries.license_labels(spark, corpus_dir).collect()
    assert_same_rows(
        [tuple(row)[:6] for row in actual],
        [summarize_license_mentions(*row) for row in DOCUMENTS],
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in actual
    )


@pytest.mark.parametrize(
    ("text", "accepted"),
    [
        ("Granted by Jo to ALL, free of charge.", True),
        ("granted by the Example Company to all\npersons free of charge", True),
        ("granted by to all free of charge", False),
        ("granted by one two three four to all free of charge", False),
        ("granted by Jo to some free of charge", False),
        ("granted by Jo to all free of", False),
    ],
)
def test_template_requires_exact_match_of_mandatory_text(text, accepted):
    markup = "granted by <<var;words=1-3>> to all <<beginOptional>>persons<<endOptional>> free of charge"
    assert (
        bool(list(Template("test", markup).find(words_in(text.encode())))) == accepted
    )


def test_extracts_article_including_short_block(spark, corpus_dir):
    article = "\n".join(ARTICLE)
    expected = [
        (page_id, url, *((article, len(article)) if html == PAGE else ("", 0)))
        for page_id, url, html in PAGES
    ]
    assert_same_rows(rows(queries.page_texts(spark, corpus_dir)), expected)


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_values = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(text)))
    ]
    return (
        14 <= len(luhn_values) <= 19
        and sum(value // 10 + value % 10 for value in luhn_values) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}


def test_rule_based_pii_matches_are_always_reported(spark, corpus_dir):
    texts = dict(DOCUMENTS)
    actual = queries.personal_data_spans(spark, corpus_dir).collect()
    assert len(actual) == len(DOCUMENTS)
    for row in actual:
        matches = sorted(
            (match.start(), rule_index, f"{pii_type}:{match.start()}:{match.end()}")
            for rule_index, (pii_type, (pattern, is_valid)) in enumerate(
                PII_RULES.items()
            )
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if is_valid(match[0])
        )
        expected_spans = [span for *_, span in matches]
        counts = [
            sum(span.startswith(pii_type) for span in expected_spans)
            for pii_type in PII_RULES
        ]
        assert tuple(row)[1:6] == (*counts, sha256(",".join(expected_spans)))
        assert set(expected_spans) <= set(row.spans.split(","))
    assert {row.doc_id for row in actual if row.spans} == {40, 41}


def test_span_model_is_accurate_on_held_out_texts(spark):
    examples_df = generate_synthetic_examples(spark, 8000)
    is_held_out = F.pmod(F.hash("text"), F.lit(4)) == 0
    predictions = find_personal_data(
        examples_df.where(is_held_out), fit_span_model(examples_df.where(~is_held_out))
    ).collect()
    predicted_spans = {
        (row.text, *span[:3]) for row in predictions for span in row.spans
    }
    expected_spans = {(row.text, *span) for row in predictions for span in row.personal}
    assert len(predicted_spans & expected_spans) >= 0.85 * max(
        len(predicted_spans), len(expected_spans)
    )


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.personal_data_spans]
)
def test_quality_and_pii_plans_have_no_python_udfs_or_shuffles(
    spark, corpus_dir, query
):
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_final_plan(query(spark, corpus_dir))
    )

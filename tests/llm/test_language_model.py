"""Compare the stored language model with an in-memory Kneser-Ney reference implementation."""

import math
import zlib
from collections import Counter

import pytest

from linetally.llm import queries
from tests.llm.corpus import DOCUMENTS, ascii_lower, split_on_whitespace, windows


def trigrams(text):
    return windows(
        ["start token"] * 2 + split_on_whitespace(ascii_lower(text)) + ["end token"], 3
    )


def discounts(counts):
    n = Counter(counts.values())
    if all(n[k] for k in (1, 2, 3, 4)):
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return [0, *estimates]
    return [0, 0.5, 1, 1.5]


def kneser_ney(counts):
    """Return a function that computes the smoothed probability of an n-gram's last word given its context."""
    is_unigram = len(next(iter(counts))) == 1
    lower_order_model = (
        (lambda _: 1 / (len(counts) + 1))
        if is_unigram
        else kneser_ney(Counter(ngram[1:] for ngram in counts))
    )
    discount = discounts(counts)
    totals = Counter()
    backoff_mass = Counter()
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discount[min(count, 3)]

    def probability(ngram):
        count = counts[ngram]
        context = ngram[:-1]
        lower_prob = lower_order_model(ngram[1:])
        return (
            (count - discount[min(count, 3)] + backoff_mass[context] * lower_prob)
            / totals[context]
            if totals[context]
            else lower_prob
        )

    return probability


def test_scores_match_reference_implementation(spark, corpus_dir, either_route):
    held_out_ids = {
        doc_id
        for doc_id, _ in DOCUMENTS
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_ngrams = [
        ngram
        for doc_id, text in DOCUMENTS
        if doc_id not in held_out_ids
        for ngram in trigrams(text)
    ]
    probability = kneser_ney(Counter(train_ngrams))
    word_counts = Counter(ngram[-1] for ngram in train_ngrams)
    texts = dict(DOCUMENTS)
    actual = queries.language_model_scores(spark, corpus_dir).collect()
    assert held_out_ids and len(actual) == len(DOCUMENTS)
    for row in actual:
        ngrams = trigrams(texts[row.doc_id])
        counts = [word_counts[ngram[-1]] for ngram in ngrams]
        assert tuple(row)[1:5] == (
            row.doc_id in held_out_ids,
            len(ngrams),
            sum(map(bool, counts)),
            len(train_ngrams),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((c + 1) / (len(train_ngrams) + len(word_counts) + 1))
                for c in counts
            )
        )
        assert row.score == pytest.approx(
            sum(math.log10(probability(ngram)) for ngram in ngrams), rel=1e-5
        )

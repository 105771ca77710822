"""Test near-duplicate clustering, substring deduplication and benchmark overlap against brute-force references."""

import random
import re
from itertools import combinations, pairwise

from linetally.llm import queries
from linetally.llm.jaccard.components import find_connected_components
from linetally.llm.jaccard.join import cluster_near_duplicates
from linetally.llm.substrings import dedup
from linetally.llm.support.tasks import settle
from linetally.session import overridden
from tests.helpers import assert_same_rows, make_df, rows
from tests.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    replace_words,
    ascii_lower,
    extract_normalized_words,
    generate_prose,
    sha256,
    split_on_whitespace,
    windows,
)


def classes_by_brute_force(documents):
    doc_words = [split_on_whitespace(ascii_lower(text)) for _, text in documents]
    shingle_sets = [
        set(windows(words, min(5, len(words)))) if words else set()
        for words in doc_words
    ]
    labels = [doc_id for doc_id, _ in documents]
    for a, b in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged_labels = {labels[a], labels[b]}
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return [
        (doc_id, len(shingles), label)
        for (doc_id, _), shingles, label in zip(documents, shingle_sets, labels)
    ]


def test_near_duplicate_clustering_is_transitive(spark, corpus_dir):
    actual = rows(queries.near_duplicate_classes(spark, corpus_dir))
    assert_same_rows(actual, classes_by_brute_force(DOCUMENTS))
    assert {doc_id: label for doc_id, _, label in actual if doc_id != label} == {
        20: 1,
        21: 2,
        22: 2,
        84: 83,
    }


def test_finds_all_matches_near_threshold_with_shared_passage(spark, as_if_huge):
    rng = random.Random(0)
    texts = ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    for seed in range(30):
        text = f"{generate_prose(999, 40)} {generate_prose(seed, rng.randrange(5, 80))}"
        texts += [
            replace_words(text, *rng.sample(range(100), rng.randrange(4)))
            for _ in range(5)
        ]
    documents = list(enumerate(texts))
    clustered_df = cluster_near_duplicates(
        make_df(spark, documents, "doc_id bigint, text string")
    )
    assert_same_rows(
        rows(clustered_df.select("doc_id", "n_shingles", "component_id")),
        classes_by_brute_force(documents),
    )


def test_long_chains_with_random_node_ids_form_one_component_each(spark):
    nodes = random.Random(0).sample(range(10_000), 3000)
    chains = [nodes[:2000], nodes[2000:]]
    edges_df = make_df(
        spark,
        [edge for chain in chains for edge in pairwise(chain)],
        "src bigint, dst bigint",
    )
    component_by_node = dict(rows(find_connected_components(edges_df)))
    assert all(
        len({component_by_node[node] for node in chain}) == 1
        and component_by_node[chain[0]] in chain
        for chain in chains
    )


def test_keeps_only_first_occurrence_of_duplicate_passage(
    spark, corpus_dir, either_route
):
    seen, expected = set(), {}
    for doc_id, text in dict(DOCUMENTS).items():
        words, removed_positions = split_on_whitespace(text), set()
        for start, window in enumerate(windows(words, 20)):
            if window in seen:
                removed_positions.update(range(start, start + 20))
            seen.add(window)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[doc_id] = (
            doc_id,
            len(words),
            len(removed_positions),
            sha256(deduped_text),
        )
    assert_same_rows(
        rows(queries.repeat_removal(spark, corpus_dir)),
        [expected[doc_id] for doc_id, _ in DOCUMENTS],
    )


def test_texts_without_duplicates_are_not_shuffled(spark, capsys):
    docs_df = make_df(
        spark,
        [(n, generate_prose(n % 195, 30)) for n in range(200)],
        "doc_id bigint, text string",
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped_df = dedup.remove_duplicate_substrings(docs_df)
        assert sorted((row.doc_id, row.n_removed) for row in deduped_df.collect()) == [
            (n, n // 195 * 30) for n in range(200)
        ]
        deduped_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=(\d+)", capsys.readouterr().out
    )
    assert max(map(int, shuffle_row_counts)) < 40
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        "removed_spans",
        "kept_text",
    ]


def test_automata_are_not_materialized_unless_broadcast(spark, as_if_huge, monkeypatch):
    materialized_dfs = []

    def settle_spy(df):
        materialized_dfs.append(settle(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(dedup, "settle", settle_spy)
    deduped_df = dedup.remove_duplicate_substrings(
        make_df(
            spark,
            [(1, generate_prose(1, 30)), (2, generate_prose(1, 30))],
            "doc_id bigint, text string",
        )
    )
    assert_same_rows(rows(deduped_df.select("doc_id", "n_removed")), [(1, 0), (2, 30)])
    assert (
        sum(table.count() for table in materialized_dfs if "automaton" in table.columns)
        == 0
    )


def test_deduplicates_passage_across_different_texts_with_same_id(spark):
    data = [
        (doc_id, f"{generate_prose(seed, 30)} {suffix}")
        for seed, doc_id in enumerate([7, None])
        for suffix in ("left", "right")
    ]
    deduped_df = dedup.remove_duplicate_substrings(
        make_df(spark, data, "doc_id bigint, text string")
    )
    assert_same_rows(
        rows(deduped_df.select("doc_id", "n_removed")),
        [(7, 0), (7, 30), (None, 0), (None, 30)],
    )


def test_finds_all_benchmark_ngram_matches(spark, corpus_dir, either_route):
    words_by_item = {
        str(item_id): extract_normalized_words(text)
        for item_id, text in BENCHMARK
        if extract_normalized_words(text)
    }

    def compute_overlap(doc_id, text):
        words = extract_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for item_id, item_words in words_by_item.items():
            size = min(10, len(item_words))
            item_ngrams = set(windows(item_words, size))
            for start, window in enumerate(windows(words, size)):
                if window in item_ngrams:
                    matched_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
        return (
            doc_id,
            len(words),
            len(matched_positions),
            len(matched_ids),
            sha256(",".join(sorted(matched_ids))),
            bool(matched_positions),
        )

    assert_same_rows(
        rows(queries.benchmark_overlap(spark, corpus_dir)),
        [compute_overlap(*row) for row in DOCUMENTS],
    )

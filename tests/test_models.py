"""Validate the models against reference calculations and held-out data."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from linetally.learning import (
    activity_clusters,
    forecast,
    link_suggestions,
    robots,
    themes,
    topic_classifier,
)
from linetally.queries import models
from linetally.queries.inputs import HITS, LINKS, WORDS, read_hits
from linetally.session import TASK_ROWS, overridden
from linetally.sources.tables import SCHEMAS, read_table
from linetally.storage.scratch import measure
from tests.conftest import LARGE_SCALE_CONF
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_lines_df,
    rows,
    run_sql,
    sorted_rows,
    to_tuples,
)

START = datetime(2016, 9, 24)


def make_hits_df(spark, hours_by_ip):
    hits = [
        (ip, START + timedelta(hours=hour))
        for ip, hours in hours_by_ip.items()
        for hour in hours
    ]
    return make_df(spark, hits, "ip string, ts timestamp_ntz")


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, odd_dir):
    if request.param == "sample":
        return f"{data_dir}/sf0.01"
    request.getfixturevalue("as_if_huge")
    return odd_dir


def test_ips_are_assigned_to_nearest_centroid(spark, folder):
    hours_by_ip = dict(
        to_tuples(
            run_sql(
                folder,
                f"SELECT ip, list(hour(ts)) FROM {HITS} GROUP BY ip HAVING count(*) >= 10",
            )
        )
    )
    ips, hit_counts, clusters, distances = zip(
        *sorted_rows(models.ip_activity_clusters(spark, folder))
    )
    assert list(zip(ips, hit_counts)) == sorted(
        (ip, len(hours)) for ip, hours in hours_by_ip.items()
    )
    assert set(clusters) == {0, 1, 2, 3}
    profiles = np.array(
        [
            np.bincount(hours_by_ip[ip], minlength=24) / len(hours_by_ip[ip])
            for ip in ips
        ]
    )
    centroids = np.array(
        [profiles[np.array(clusters) == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[np.arange(len(ips)), clusters])
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.98


@pytest.mark.parametrize("profiles", [1, 3, 4])
def test_one_cluster_per_profile_with_at_most_k_distinct_profiles(
    spark, tmp_path, profiles
):
    hours_by_ip = {f"common{n}": [0] * 10 for n in range(200)} | {
        f"rare{n}": [0] * 99 + [n] for n in range(1, profiles)
    }
    assignments = activity_clusters.cluster_addresses(
        make_hits_df(spark, hours_by_ip), str(tmp_path)
    ).collect()
    assert len({row.cluster for row in assignments}) == profiles
    assert max(row.distance for row in assignments) == pytest.approx(0)
    assert spark.read.parquet(str(tmp_path / "mean_profiles")).count() == profiles


def test_robot_classifier_meets_auc_threshold_on_held_out_ips(
    spark, data_dir, tmp_path
):
    hits_df = read_hits(spark, f"{data_dir}/sf0.1")
    labels_df = read_table(spark, f"{data_dir}/sf0.1", "ip_labels")
    scored_df = robots.train_robot_classifier(hits_df, labels_df, str(tmp_path))
    held_out = scored_df.filter("label_use = 'test'").join(labels_df, "ip").collect()
    assert {row.fold for row in held_out} == {0}
    robot_scores, human_scores = (
        np.array([row.robot_score for row in held_out if row.is_robot is label])
        for label in (True, False)
    )
    auc = (np.sign(robot_scores[:, None] - human_scores).mean() + 1) / 2
    assert auc >= 0.9
    reported_metrics = rows(spark.read.parquet(str(tmp_path / "quality")))
    assert reported_metrics == [
        (len(robot_scores), len(human_scores), pytest.approx(auc, abs=0.005))
    ]
    assert_same_rows(
        rows(robots.score_addresses(hits_df, str(tmp_path))),
        rows(scored_df.drop("label_use")),
    )


def test_held_out_labels_do_not_leak_into_scores(spark, odd_dir, tmp_path):
    flipped_labels_df = read_table(spark, odd_dir, "ip_labels").withColumn(
        "is_robot", F.expr("is_robot <> (fold = 0)")
    )
    scored_df = robots.train_robot_classifier(
        read_hits(spark, odd_dir), flipped_labels_df, str(tmp_path)
    )
    assert_same_rows(rows(scored_df), rows(models.robot_ip_classifier(spark, odd_dir)))


def test_single_class_training_set_produces_constant_score(spark, odd_dir, tmp_path):
    labels_df = make_df(
        spark,
        [("10.0.0.1", True, 1), ("", True, 2), ("no hits", False, 3)],
        SCHEMAS["ip_labels"],
    )
    scored_df = robots.train_robot_classifier(
        read_hits(spark, odd_dir), labels_df, str(tmp_path)
    )
    assert rows(scored_df.select("robot_score").distinct()) == [(pytest.approx(0.75),)]


def test_forecast_outperforms_per_ip_mean_baseline(spark, data_dir):
    hourly_hits = defaultdict(lambda: np.zeros(168))
    sql = f"""
        SELECT ip, datediff('hour', '2016-09-24', ts) AS h, count(*)
        FROM {HITS} WHERE h BETWEEN 0 AND 167 GROUP BY ALL"""
    for ip, hour, count in to_tuples(run_sql(f"{data_dir}/sf0.1", sql)):
        hourly_hits[ip][hour] = count
    high_traffic_ips = sorted(
        ip for ip in hourly_hits if hourly_hits[ip][:144].sum() >= 100
    )
    forecasts = sorted_rows(models.ip_traffic_forecast(spark, f"{data_dir}/sf0.1"))
    expected = [
        (ip, START + timedelta(hours=hour), hourly_hits[ip][hour])
        for ip in high_traffic_ips
        for hour in range(144, 168)
    ]
    assert [row[:3] for row in forecasts] == expected
    assert all(0 <= predicted < math.inf for *_, predicted in forecasts)
    squared_error = sum(
        (actual - predicted) ** 2 for _, _, actual, predicted in forecasts
    )
    assert squared_error <= 0.5 * sum(
        (actual - hourly_hits[ip][:144].mean()) ** 2 for ip, _, actual, _ in forecasts
    )


def test_forecast_preserves_seasonality_smooths_spikes_and_uses_only_training_window(
    spark,
):
    hours_by_ip = {
        "daily": [9 + 24 * day for day in range(6)] * 20 + [-1, 150, 170] * 50,
        "burst": [30] * 144,
    }
    forecasts = rows(
        forecast.forecast_next_day(
            make_hits_df(spark, hours_by_ip | {"quiet": [1] * 99 + [145]}), START
        )
    )
    predicted = {(ip, hour_start.hour): value for ip, hour_start, _, value in forecasts}
    expected_daily = {("daily", hour): 20 * (hour == 9) for hour in range(24)}
    assert predicted == pytest.approx(
        expected_daily | {("burst", hour): 1 for hour in range(24)}
    )


def test_topic_classifier_matches_naive_bayes_reference(spark, folder):
    file_word_counts = {
        name: Counter()
        for (name,) in to_tuples(
            run_sql(folder, "SELECT DISTINCT source_file FROM text_lines")
        )
    }
    for name, _, word in to_tuples(run_sql(folder, WORDS)):
        file_word_counts[name][word] += 1
    labels = to_tuples(run_sql(folder, "FROM text_labels WHERE topic IS NOT NULL"))
    train_labels = {name: topic for name, topic in labels if name in file_word_counts}
    topic_file_counts = Counter(train_labels.values())
    topic_word_counts = defaultdict(Counter)
    for name, topic in train_labels.items():
        topic_word_counts[topic].update(file_word_counts[name])
    vocabulary = set().union(*topic_word_counts.values())
    topic_word_totals = {
        topic: topic_word_counts[topic].total() for topic in topic_file_counts
    }

    def score(name, topic):
        return math.log(topic_file_counts[topic] / len(train_labels)) + sum(
            count
            * math.log(
                (topic_word_counts[topic][word] + 1)
                / (topic_word_totals[topic] + len(vocabulary))
            )
            for word, count in file_word_counts[name].items()
            if word in vocabulary
        )

    predicted_topics = {
        name: min(
            (-round(score(name, topic), 6), topic) for topic in topic_file_counts
        )[1]
        for name in file_word_counts
    }
    expected = [
        (name, topic, score(name, topic), name in train_labels)
        for name, topic in predicted_topics.items()
    ]
    assert_same_rows(rows(models.text_topic_classifier(spark, folder)), expected)


def test_saved_topic_model_classifies_new_texts(spark, tmp_path):
    labels_df = make_df(spark, [("1", "sea"), ("2", "land")], SCHEMAS["text_labels"])
    topic_classifier.train_topic_classifier(
        make_lines_df(spark, {"1": ["sail"], "2": ["hay"]}), labels_df, str(tmp_path)
    )
    predictions_df = topic_classifier.classify_texts(
        make_lines_df(spark, {"new": ["Sail on"], "tie": ["other"]}), str(tmp_path)
    )
    assert sorted_rows(predictions_df.drop("score")) == [
        ("new", "sea"),
        ("tie", "land"),
    ]


def test_empty_training_vocabulary_falls_back_to_class_priors(spark, tmp_path):
    labels_df = make_df(
        spark, [("1", "sea"), ("2", "sea"), ("3", "land")], SCHEMAS["text_labels"]
    )
    lines_df = make_lines_df(spark, {"1": [""], "2": [None], "3": ["!"], "4": ["hay"]})
    predictions_df = topic_classifier.train_topic_classifier(
        lines_df, labels_df, str(tmp_path)
    )
    assert_same_rows(
        rows(predictions_df),
        [(name, "sea", math.log(2 / 3), name != "4") for name in "1234"],
    )


def test_unsupervised_topic_model_recovers_labelled_topics(spark, data_dir):
    shares_by_file = defaultdict(dict)
    for name, theme, share, theme_words in rows(
        models.text_topic_model(spark, f"{data_dir}/sf0.01")
    ):
        shares_by_file[name][theme] = share
        assert len(theme_words) == 10
    assert all(
        min(shares.values()) >= 0 and sum(shares.values()) == pytest.approx(1)
        for shares in shares_by_file.values()
    )
    labels = to_tuples(
        run_sql(f"{data_dir}/sf0.01", "FROM text_labels WHERE topic IS NOT NULL")
    )
    label_counts_by_theme = defaultdict(Counter)
    for name, topic in labels:
        label_counts_by_theme[max(shares_by_file[name], key=shares_by_file[name].get)][
            topic
        ] += 1
    assert sum(
        max(counts.values()) for counts in label_counts_by_theme.values()
    ) >= 0.8 * len(labels)


def test_topic_model_covers_full_vocabulary(spark, tmp_path):
    texts = {
        "1": ["the sail boat"],
        "2": ["the sail mast"],
        "3": ["the hay barn"],
        "4": ["the hay cart"],
    }
    themes.discover_themes(make_lines_df(spark, texts), str(tmp_path), themes=2)
    weighted_words_df = (
        spark.read.parquet(str(tmp_path / themes.THEME_WORDS))
        .filter("weight > 0")
        .select("word")
    )
    assert {word for (word,) in rows(weighted_words_df)} == {
        "the",
        "sail",
        "boat",
        "mast",
        "hay",
        "barn",
        "cart",
    }


def test_factors_too_large_to_broadcast_are_shuffled_instead_of_matrix(
    spark, tmp_path, monkeypatch, capsys
):
    texts = {
        "1": ["the sail boat mast keel rope wind"],
        "2": ["the sail mast"],
        "3": ["the hay barn"],
        None: ["hay"],
    }

    def compute_shares(run_name):
        themes_df = themes.discover_themes(
            make_lines_df(spark, texts),
            str(tmp_path / run_name),
            themes=2,
            iterations=2,
        )
        return rows(themes_df.drop("theme_words"))

    def explain_and_measure(df, **metrics):
        df.explain("formatted")
        return measure(df, **metrics)

    expected = compute_shares("broadcast")
    monkeypatch.setattr(themes, "measure", explain_and_measure)
    with overridden(spark, LARGE_SCALE_CONF):
        assert_same_rows(compute_shares("shuffled"), expected)
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert any("theme0#" in columns for columns in exchange_inputs)
    assert not any("weight#" in columns for columns in exchange_inputs)


def test_files_without_informative_words_get_uniform_topic_distribution(spark, odd_dir):
    shares_df = (
        models.text_topic_model(spark, odd_dir)
        .filter("source_file = 'wordless'")
        .select("share")
    )
    assert rows(shares_df) == [(pytest.approx(1 / 6),)] * 6


def test_suggestions_outperform_popularity_baseline_on_held_out_links(spark, data_dir):
    links = sorted(to_tuples(run_sql(f"{data_dir}/sf0.1", LINKS)))
    held_out_links = set(random.Random(5).sample(links, len(links) // 10))
    train_links = [link for link in links if link not in held_out_links]
    suggestions_df = link_suggestions.suggest_links(
        make_df(spark, train_links, "src string, dst string")
    )
    suggested_links = set(to_tuples(suggestions_df.select("key", "value").toArrow()))
    popular_values = {
        value for value, _ in Counter(value for _, value in train_links).most_common(10)
    }
    assert len(suggested_links & held_out_links) >= 3 * sum(
        value in popular_values for _, value in held_out_links
    )


def test_suggestions_exclude_existing_links_and_are_ranked_by_score(
    spark, odd_dir, as_if_huge
):
    links = set(to_tuples(run_sql(odd_dir, LINKS)))
    suggestions_by_key = defaultdict(list)
    for key, rank, value, score, _ in sorted_rows(
        models.pair_link_suggestions(spark, odd_dir)
    ):
        assert key != value and (key, value) not in links and 0 <= score <= 1
        suggestions_by_key[key].append((rank, value, score))
    assert suggestions_by_key.keys() == {key for key, _ in links}
    for ranks, values, scores in (
        zip(*suggestions) for suggestions in suggestions_by_key.values()
    ):
        assert ranks == tuple(range(1, 11))
        assert len(set(values)) == 10
        assert list(scores) == sorted(scores, reverse=True)


def test_candidate_partitions_respect_task_row_limit_without_changing_suggestions(
    spark, monkeypatch
):
    pairs = {
        (f"n{n}", f"n{(n + step) % 600}")
        for n in range(600)
        for step in (1, 2, 1 + n % 37)
    }
    links_df = make_df(spark, sorted(pairs), "src string, dst string")
    original_new_links = link_suggestions._new_links
    partition_sizes = []

    def record_partition_sizes(candidates_df, existing_links_df):
        partition_sizes.extend(
            count
            for _, count in rows(candidates_df.groupBy(F.spark_partition_id()).count())
        )
        return original_new_links(candidates_df, existing_links_df)

    expected = sorted_rows(link_suggestions.suggest_links(links_df))
    monkeypatch.setattr(link_suggestions, "_new_links", record_partition_sizes)
    with overridden(spark, {TASK_ROWS: 1200}):
        assert sorted_rows(link_suggestions.suggest_links(links_df)) == expected
    assert sum(partition_sizes) > 10_000
    assert max(partition_sizes) <= 1200

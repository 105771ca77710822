"""Compare estimates with exact results, using inputs large enough for the sketches to be approximate."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linetally.queries import estimates
from linetally.queries.inputs import HITS, LINKS, WORDS
from linetally.sketches import distinct_ips, heavy_ips, word_counts
from tests.helpers import make_df, rows, run_sql, sorted_rows, to_tuples
from tests.test_graph import build_adjacency, reverse_edges


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, odd_dir):
    if request.param == "sample":
        return f"{data_dir}/sf0.1"
    request.getfixturevalue("as_if_huge")
    return odd_dir


def fraction_within_tolerance(estimated, exact, rel_tol, abs_tol):
    return sum(
        abs(estimated[key] - exact[key]) <= max(rel_tol * exact[key], abs_tol)
        for key in exact
    ) / len(exact)


def test_approx_distinct_ips_within_tolerance(spark, folder):
    sql = f"""
        SELECT scope, key, count(*), count(DISTINCT ip)
        FROM (SELECT unnest(['file', 'day', 'all']) AS scope, unnest([source_file, ts::DATE::VARCHAR, 'all']) AS key, ip
            FROM {HITS})
        GROUP BY ALL"""
    expected = sorted(to_tuples(run_sql(folder, sql)))
    actual = sorted_rows(estimates.approx_distinct_ips(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    estimated, exact = (
        {row[:2]: row[3] for row in result} for result in (actual, expected)
    )
    assert fraction_within_tolerance(estimated, exact, 0.03, 1) >= 0.95
    assert fraction_within_tolerance(estimated, exact, 0.10, 2) == 1


def test_saved_sketches_estimate_distinct_ips_for_subset_of_files(spark, tmp_path):
    hits_df = spark.range(300_000).select(
        F.concat(F.lit("f"), (F.col("id") % 3).cast("string")).alias("source_file"),
        F.floor(F.col("id") / 2).cast("string").alias("ip"),
        F.lit("2016-09-27").cast("timestamp_ntz").alias("ts"),
    )
    distinct_ips.publish_ip_summaries(hits_df, str(tmp_path))
    sketches_df = spark.read.parquet(str(tmp_path / "summaries"))
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())
    subset_estimate_df = distinct_ips.estimate_distinct_ips(
        sketches_df.filter("source_file < 'f2'")
    )
    assert rows(subset_estimate_df) == [(200_000, pytest.approx(150_000, rel=0.03))]


def assert_heavy_hitters(actual, exact):
    total = sum(exact.values())
    reported_ips = {ip for ip, _, _ in actual}
    assert {ip for ip in exact if exact[ip] >= 0.005 * total} <= reported_ips
    assert reported_ips <= {ip for ip in exact if exact[ip] >= 0.004 * total}
    assert all(
        abs(estimate - exact[ip]) <= 0.001 * total and reported_total == total
        for ip, estimate, reported_total in actual
    )


def test_approx_heavy_ips_within_tolerance(spark, folder):
    exact = dict(
        to_tuples(run_sql(folder, f"SELECT ip, count(*) FROM {HITS} GROUP BY ip"))
    )
    assert_heavy_hitters(rows(estimates.approx_heavy_ips(spark, folder)), exact)


def test_early_heavy_hitter_is_not_evicted_by_many_distinct_ips(spark, many_partitions):
    ips = (
        ["early"] * 2000
        + ["light"] * 1599
        + [f"once{n}" for n in range(394_401)]
        + ["late"] * 2000
    )
    hits_df = make_df(spark, [(ip,) for ip in ips], "ip string").coalesce(3)
    assert_heavy_hitters(rows(heavy_ips.heavy_ips(hits_df)), Counter(ips))


def test_empty_input_returns_no_heavy_hitters(spark):
    assert rows(heavy_ips.heavy_ips(make_df(spark, [], "ip string"))) == []


def test_approx_load_quantiles_within_rank_error(spark, folder):
    loads_by_day = defaultdict(list)
    sql = (
        f"SELECT ts::DATE, count(*) FROM {HITS} GROUP BY 1, hour(ts), ip ORDER BY 1, 2"
    )
    for day, load in to_tuples(run_sql(folder, sql)):
        loads_by_day[day].append(load)
    actual = sorted_rows(estimates.approx_ip_load_quantiles(spark, folder))
    assert [row[:3] for row in actual] == [
        (day, p, len(loads_by_day[day]))
        for day in loads_by_day
        for p in (500, 900, 990, 999)
    ]
    for day, permille, n, estimate in actual:
        ranks = [
            rank for rank, load in enumerate(loads_by_day[day], 1) if load == estimate
        ]
        assert min(abs(rank - n * permille / 1000) for rank in ranks) <= 0.0005 * n + 1


def test_approx_word_counts_within_tolerance(spark, folder):
    exact = dict(
        to_tuples(run_sql(folder, f"SELECT word, count(*) FROM {WORDS} GROUP BY word"))
    )
    total = sum(exact.values())
    actual = rows(estimates.approx_word_counts(spark, folder))
    assert sorted(word for word, _, _ in actual) == sorted(exact)
    assert all(
        exact[word] <= estimate <= reported_total == total
        for word, estimate, reported_total in actual
    )
    assert (
        fraction_within_tolerance(
            {word: estimate for word, estimate, _ in actual}, exact, 0, 0.00001 * total
        )
        >= 0.99
    )


def test_merged_word_sketches_match_sketch_of_union(spark):
    left_df, right_df = (
        make_df(spark, records, "word string, cnt bigint")
        for records in ([("a", 2), ("b", 1)], [("a", 5)])
    )
    merged_df = word_counts.merge_sketches(
        word_counts.build_word_sketch(left_df), word_counts.build_word_sketch(right_df)
    )
    assert sorted_rows(merged_df) == sorted_rows(
        word_counts.build_word_sketch(left_df.union(right_df))
    )
    query_words_df = make_df(spark, [("a",), ("unseen",)], "word string")
    assert sorted_rows(word_counts.estimate_word_counts(query_words_df, merged_df)) == [
        ("a", 7, 8),
        ("unseen", 0, 8),
    ]


def test_approx_indirect_referrers_within_tolerance(spark, folder):
    links = to_tuples(run_sql(folder, LINKS))
    referrers = build_adjacency(reverse_edges(links))

    def count_referrers_within_three_hops(node):
        visited = {node}
        for _ in range(3):
            visited = visited.union(
                *[referrers[visited_node] for visited_node in visited]
            )
        return len(visited) - 1

    actual = rows(estimates.approx_indirect_referrers(spark, folder))
    assert sorted(node for node, _, _ in actual) == sorted(
        {node for link in links for node in link}
    )
    assert all(
        len(referrers[node]) == in_degree <= estimate
        for node, in_degree, estimate in actual
    )
    assert all(estimate == 0 for _, in_degree, estimate in actual if in_degree == 0)
    estimated = {node: estimate for node, in_degree, estimate in actual if in_degree}
    exact = {node: count_referrers_within_three_hops(node) for node in estimated}
    assert fraction_within_tolerance(estimated, exact, 0.1, 1) >= 0.95
    assert fraction_within_tolerance(estimated, exact, 0.3, 3) == 1

"""Tests for reports, using small synthetic inputs and hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

from linetally.graph.degrees import node_degrees
from linetally.graph.triangles import node_triangles
from linetally.operators.logs import parse_hits
from linetally.queries import words
from linetally.reports import log_quality, traffic, visitors, vocabulary
from tests.helpers import assert_same_rows, get_final_plan, make_df, make_lines_df, rows

SECONDS_PER_DAY = 86_400
FIRST, SECOND, FOURTH = (date(2016, 9, day) for day in (24, 25, 27))


def at(seconds):
    return datetime(2016, 9, 24) + timedelta(seconds=seconds)


def hits(spark, seconds_by_ip, source_file="f"):
    records = [
        (source_file, ip, at(second))
        for ip, seconds in seconds_by_ip.items()
        for second in seconds
    ]
    return make_df(spark, records, "source_file string, ip string, ts timestamp_ntz")


def assert_report_rows(report, *expected):
    assert_same_rows(rows(report), expected)


def test_tokenizer_comparison_counts_tokens_per_tokenizer(spark):
    report = vocabulary.tokenizer_comparison(
        make_lines_df(spark, {"1": ["Red  red,\tx", None]})
    )
    assert_report_rows(
        report,
        ("", 1, 0, 0),
        ("Red", 1, 1, 0),
        ("red", 0, 0, 2),
        ("red,", 0, 1, 0),
        ("red,\tx", 1, 0, 0),
        ("x", 0, 1, 1),
    )


def test_tokenizer_comparison_scans_input_once(spark, odd_dir):
    assert (
        get_final_plan(words.tokenizer_comparison(spark, odd_dir)).count("FileScan")
        == 1
    )


def test_distinctive_words_ignores_files_without_tokens(spark):
    assert_report_rows(
        vocabulary.distinctive_words(
            make_lines_df(spark, {"1": ["a A b"], "2": ["b c"], "3": ["!"]})
        ),
        ("1", 1, "a", 2, 1, 2 * math.log(2)),
        ("1", 2, "b", 1, 2, 0.0),
        ("2", 1, "c", 1, 1, math.log(2)),
        ("2", 2, "b", 1, 2, 0.0),
    )


def test_bigrams_do_not_span_lines(spark):
    report = vocabulary.bigram_counts(make_lines_df(spark, {"1": ["a b a c", "a b"]}))
    assert_report_rows(
        report, ("a", "b", 2, 2 / 3), ("a", "c", 1, 1 / 3), ("b", "a", 1, 1.0)
    )


def test_cooccurrence_counts_words_at_most_four_positions_apart(spark):
    assert_report_rows(
        vocabulary.word_cooccurrence(make_lines_df(spark, {"1": ["a x x x b c"] * 5})),
        ("a", "b", 5, 1.1),
        ("b", "c", 5, 1.1),
        ("a", "x", 15, 11 / 6),
        ("b", "x", 15, 22 / 15),
        ("c", "x", 15, 11 / 6),
    )


def test_frequency_spectrum(spark):
    assert_report_rows(
        vocabulary.word_frequency_spectrum(make_lines_df(spark, {"1": ["a a a b c"]})),
        (3, 1, 1, 0.6),
        (1, 2, 3, 1.0),
    )


def test_log_quality_report_counts_issues_per_file(spark):
    later_line = "a,/,2016-09-24 00:00:09"
    earlier_line = "a,/,2016-9-24 0:0:1"
    report = log_quality.log_quality_report(
        make_lines_df(
            spark,
            {
                "1": [later_line, later_line, "a,/,oops", earlier_line, None],
                "2": ["a,/,"],
            },
        )
    )
    assert_report_rows(
        report,
        ("1", 5, 3, 1, 1, 1, 1, at(1), at(9)),
        ("2", 1, 0, 1, 0, 0, 0, None, None),
    )


def test_lines_with_different_zero_padding_are_distinct(spark):
    padded = "a,/,2016-09-24 00:00:01"
    unpadded = "a,/,2016-9-24 0:0:1"
    log_df = make_lines_df(spark, {"1": [padded, unpadded, unpadded], "2": [padded]})
    assert_report_rows(
        log_quality.distinct_line_totals(parse_hits(log_df)), ("a", 4, 2, 1)
    )


def test_top_ips_keeps_ties_at_dense_rank_ten(spark):
    counts = {f"ip{count}": count for count in range(1, 12)} | {"tied": 2}
    report = traffic.top_ips_per_source(
        hits(spark, {ip: [0] * count for ip, count in counts.items()})
    )
    lowest_ranked_df = report.filter("cnt <= 3").select(
        "ip", "cnt", "count_level", "share"
    )
    assert_report_rows(
        lowest_ranked_df,
        ("ip3", 3, 9, 3 / 68),
        ("ip2", 2, 10, 2 / 68),
        ("tied", 2, 10, 2 / 68),
    )


def test_daily_movement_uses_previous_rank_outside_top_n_but_not_across_date_gaps(
    spark,
):
    report = traffic.top_ips_daily_movement(
        hits(spark, {"a": [0, 1], "b": [2, SECONDS_PER_DAY, 3 * SECONDS_PER_DAY]}),
        levels=1,
    )
    assert_report_rows(
        report,
        (FIRST, "a", 2, 1, 0, None),
        (SECOND, "b", 1, 1, 1, 2),
        (FOURTH, "b", 1, 1, 0, None),
    )
    assert "Window" not in get_final_plan(report)


def test_subnet_rollup_breaks_ties_in_byte_order(spark):
    report = traffic.subnet_rollup(
        hits(spark, {"10.0.0.2": [0], "10.0.0.10": [0], "10.0.0.01": [0, 1]})
    )
    networks = ["10.0.0.0/24", "10.0.0.0/16", "10.0.0.0/8", "0.0.0.0/0"]
    assert_report_rows(
        report,
        *[(network, 2, 2, "10.0.0.10", 1) for network in networks],
        ("other", 2, 1, "10.0.0.01", 2),
    )


def test_concentration_with_even_ip_count_and_top_ip_at_exactly_half_of_hits(spark):
    report = traffic.traffic_concentration(
        hits(spark, {"a": [0] * 6, "b": [0] * 3, "c": [0] * 2, "d": [0]})
    )
    assert_report_rows(report, (FIRST, 12, 4, 1, 2.5, 16 / 48))


def test_source_lists(spark):
    hits_df = hits(spark, {"a": [5, SECONDS_PER_DAY]}, "web2").union(
        hits(spark, {"a": [1]}, "web10")
    )
    assert_report_rows(
        visitors.ip_source_lists(hits_df),
        ("a", 3, at(1), at(SECONDS_PER_DAY), 2, ["web10", "web2"]),
    )


def test_session_splits_only_when_gap_exceeds_1800_seconds(spark):
    report = visitors.ip_sessions(hits(spark, {"a": [-900, 900, 2701]}))
    assert_report_rows(
        report, ("a", 1, at(-900), at(900), 2), ("a", 2, at(2701), at(2701), 1)
    )


def test_peak_rate_window_crosses_hour_boundary_and_is_end_exclusive(spark):
    report = visitors.ip_peak_rate(hits(spark, {"a": [3570, 3629], "b": [3570, 3630]}))
    assert_report_rows(report, ("a", 2, 2, at(3570)), ("b", 2, 1, at(3570)))


def test_retention_omits_days_without_returning_ips(spark):
    report = visitors.ip_retention(
        hits(
            spark,
            {
                "a": [0, 3 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY],
                "b": [0],
                "c": [SECONDS_PER_DAY],
            },
        )
    )
    assert_report_rows(
        report, (FIRST, 0, 2, 2, 1.0), (FIRST, 3, 1, 2, 0.5), (SECOND, 0, 1, 1, 1.0)
    )


def test_degrees_and_triangle_counts_for_triangle_with_leaf_node(spark):
    edges_df = make_df(
        spark, map(tuple, ["ab", "ba", "bc", "ac", "cd"]), "src string, dst string"
    )
    assert_report_rows(
        node_degrees(edges_df),
        ("a", 2, 1, 1, 2),
        ("b", 2, 1, 1, 2),
        ("c", 1, 2, 0, 1),
        ("d", 0, 1, 0, 2),
    )
    assert_report_rows(
        node_triangles(edges_df),
        ("a", 2, 1, 1.0),
        ("b", 2, 1, 1.0),
        ("c", 3, 1, 1 / 3),
        ("d", 1, 0, 0.0),
    )

"""Tests for parsing tokens, timestamps, hits, saved counts and key-value pairs. The malformed lines are synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linetally.functions import clock, fields, networks, tokens
from linetally.operators import counting, logs, pairs, saved_counts, words
from linetally.session import overridden
from tests.helpers import make_df, rows, sorted_rows


def evaluate(spark, expression, texts):
    """Apply a column function to each input string and return a dict of input to result."""
    return dict(
        rows(make_text_df(spark, *texts).select("line", expression(F.col("line"))))
    )


def make_text_df(spark, *texts):
    return make_df(spark, [(text,) for text in texts], "line string")


EXPRESSION_CASES = {
    tokens.space_tokens: {
        "red blue red": ["red", "blue", "red"],
        " red  blue ": ["", "red", "", "blue"],
        "": [""],
        "   ": [],
        "Red\tblue,\t ": ["Red\tblue,\t"],
        None: None,
    },
    tokens.whitespace_tokens: {
        " red  blue ": ["red", "blue"],
        "": [],
        "Red\tblue,\fa\rb\nc": ["Red", "blue,", "a", "b", "c"],
        "a\vb\N{NO-BREAK SPACE}c": ["a\vb\N{NO-BREAK SPACE}c"],
        None: None,
    },
    tokens.normalized_words: {
        "Café it's X_1": ["caf", "it", "s", "x_1"],
        "İt": ["i", "t"],
        "林": [],
        None: None,
    },
    tokens.normalized_line: {
        "A😀b": "a b",
        "\N{KELVIN SIGN}İ": "ki ",
        " a-\tb ": " a  b ",
        "": "",
        None: None,
    },
    fields.file_stem: {"a.log": "a", "a.b.log": "a.b", "a": "a", "a.": "a", ".a": ""},
    fields.is_short_log_line: {
        "a,b": True,
        "a,b,": True,
        "a,b,,": True,
        "": True,
        None: True,
        "a,b,,x": False,
    },
    networks.networks_of: {
        "10.20.0.255": ["10.20.0.0/24", "10.20.0.0/16", "10.0.0.0/8", "0.0.0.0/0"],
        **dict.fromkeys(
            ["10.0.0.256", "10.0.0.01", "10.0.0", "10.0.0.1 ", "::1", ""], ["other"]
        ),
    },
}


@pytest.mark.parametrize(
    "expression", EXPRESSION_CASES, ids=lambda expression: expression.__name__
)
def test_expression(spark, expression):
    assert (
        evaluate(spark, expression, EXPRESSION_CASES[expression])
        == EXPRESSION_CASES[expression]
    )


# Input string -> expected timestamp from the (strict 24-hour, lenient legacy) parsers.
TIMESTAMP_CASES = {
    "2016-9-27 12:10:27": ("2016-09-27 12:10:27", "2016-09-27 00:10:27"),
    "2016-09-27 16:12:12": ("2016-09-27 16:12:12", "2016-09-27 16:12:12"),
    "2016-12-12 0:1:2": ("2016-12-12 00:01:02", "2016-12-12 00:01:02"),
    "2016-03-13 02:30:00": ("2016-03-13 02:30:00", "2016-03-13 02:30:00"),
    "2016-09-31 01:00:00": (None, "2016-10-01 01:00:00"),
    "2016-09-27 24:00:00": (None, "2016-09-28 00:00:00"),
    "2016-09-27 11:59:60": (None, "2016-09-27 12:00:00"),
    "2016-00-00 00:00:00": (None, "2015-11-30 00:00:00"),
    "2016-09-27 12:00:00.250": (None, "2016-09-27 00:00:00"),
    " \t2016-09-27   13:00:00 +0800": (None, "2016-09-27 13:00:00"),
    **dict.fromkeys(
        [
            "2016-09-27 13:00:00000",
            "2016-09-27T13:00:00",
            "2016-09-27",
            "oops",
            "",
            None,
        ],
        (None, None),
    ),
}


@pytest.mark.parametrize("lenient", [False, True])
def test_parse_time(spark, lenient):
    expected = {
        text: parsed[lenient] and datetime.fromisoformat(parsed[lenient])
        for text, parsed in TIMESTAMP_CASES.items()
    }
    assert (
        evaluate(spark, lambda text: clock.parse_time(text, lenient), TIMESTAMP_CASES)
        == expected
    )


def test_strict_time_matches_datetime_validation(spark):
    def datetime_or_none(components):
        try:
            return datetime(*components)
        except ValueError:
            return None

    days = [
        (year, month, day, 0, 0, 0)
        for year in (2015, 2016)
        for month in range(14)
        for day in range(33)
    ]
    times = [
        (2016, 1, 1, *time)
        for n in range(62)
        for time in [(n, 0, 0), (0, n, 0), (0, 0, n)]
    ]
    formats = ["{}-{}-{} {}:{}:{}", "{}-{:02}-{:02} {:02}:{:02}:{:02}"]
    expected = {
        fmt.format(*components): datetime_or_none(components)
        for fmt in formats
        for components in days + times
    }
    assert evaluate(spark, clock.strict_time, expected) == expected


def test_time_bucket_start_rounds_down(spark):
    def bucket_start(text):
        return clock.time_bucket_start(
            clock.time_bucket_index(clock.strict_time(text), 300), 300
        )

    assert evaluate(
        spark, bucket_start, ["1969-12-31 23:59:59", "2016-03-13 02:05:00"]
    ) == {
        "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 55),
        "2016-03-13 02:05:00": datetime(2016, 3, 13, 2, 5),
    }


def test_normalize_text_matches_normalized_tokenizer_and_is_idempotent(spark):
    text_df = make_text_df(spark, "Café it's X_1", "İt\N{KELVIN SIGN} 😀a\vb", "", None)
    normalized_df = words.normalize_text(text_df)
    assert rows(words.tokenize_whitespace(normalized_df)) == rows(
        words.tokenize_normalized(text_df)
    )
    assert rows(words.normalize_text(normalized_df)) == rows(normalized_df)


@pytest.mark.parametrize("language", ["en", "tr", "lt"])
def test_normalize_text_uses_locale_independent_unicode_lowercasing(spark, language):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag(language))
    try:
        (normalized,) = words.normalize_text(make_text_df(spark, all_chars)).first()
    finally:
        locale.setDefault(original_locale)
    assert normalized.split(" ") == re.split("[^a-z0-9_]", all_chars.lower())


@pytest.mark.parametrize("short", ["a,b", "a,b,", "", None])
def test_short_log_line_is_dropped_or_fails_the_job(spark, short):
    log_df = make_text_df(spark, "10.0.0.1,u,2016-09-27 13:00:00", short)
    assert rows(logs.parse_access_log(log_df).select("ip", "ts_raw")) == [
        ("10.0.0.1", "2016-09-27 13:00:00")
    ]
    with pytest.raises(PySparkException, match="under three fields"):
        logs.parse_hits_between(
            log_df, "2016-09-27 00:00:00", "2016-09-27 23:00:00", on_malformed="fail"
        ).count()


def test_invalid_timestamp_is_dropped_even_in_fail_mode(spark):
    assert (
        logs.parse_hits(
            make_text_df(spark, "a,b,,x", "a,b,oops"), on_malformed="fail"
        ).count()
        == 0
    )


def test_rejects_unknown_on_malformed_policy(spark):
    with pytest.raises(ValueError, match="on_malformed"):
        logs.parse_access_log(make_text_df(spark, "a"), on_malformed="ignore")


@pytest.mark.parametrize(
    "bound", ["2016-09-27", "2016-09-31 00:00:00", "now", "", None]
)
def test_rejects_invalid_time_bound(spark, bound):
    with pytest.raises(ValueError, match="unreadable time bound"):
        logs.parse_hits_between(make_text_df(spark, "a"), "2016-09-27 00:00:00", bound)


def test_short_range_across_month_boundary_keeps_padded_and_unpadded_dates(spark):
    in_range = [
        "2016-09-30 23:00:00",
        "2016-10-1 0:0:0",
        "2016-10-01 12:00:00",
        "2016-10-2 1:00:00",
    ]
    out_of_range = ["2016-09-30 22:59:59", "2016-10-02 01:00:01", "2016-11-01 00:00:00"]
    log_df = make_text_df(spark, *[f"{ts},,{ts}" for ts in in_range + out_of_range])
    assert [
        hit.ip
        for hit in logs.parse_hits_between(log_df, in_range[0], in_range[-1]).collect()
    ] == in_range


def test_classify_counts_parses_value_or_reports_rejection_reason(spark):
    expected = {
        "a,3,extra": ("a", 3, "ok"),
        ",+007": ("", 7, "ok"),
        "a,-9223372036854775808": ("a", -(2**63), "ok"),
        "a,9223372036854775808": ("a", None, "too_large"),
        "a, 3": ("a", None, "not_integer"),
        "a,3.0": ("a", None, "not_integer"),
        "a,,3": ("a", None, "missing"),
        "a": ("a", None, "missing"),
        None: (None, None, "missing"),
    }
    classified_df = saved_counts.classify_counts(make_text_df(spark, *expected))
    assert {
        row.line: (row.key, row.cnt, row.status) for row in classified_df.collect()
    } == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_merge_counts_raises_only_when_final_total_overflows_int64(spark, ansi):
    def merge(*counts):
        return rows(
            counting.merge_counts(
                make_df(spark, [("k", n) for n in counts], "key string, cnt bigint"),
                "key",
            )
        )

    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert merge(2**63 - 1, 5, -6) == [("k", 2**63 - 2)]
        with pytest.raises(PySparkException, match="beyond 64 bits"):
            merge(2**63 - 1, 1)


@pytest.mark.parametrize("sep", [",", "|", ".", "\t", "\\E", "::", "→"])
def test_separator_is_treated_as_literal(spark, sep):
    parsed_df = pairs.parse_pairs(
        make_text_df(spark, f"é{sep}1{sep}x", "alone", f"{sep}2", "", None), sep
    )
    assert rows(parsed_df) == [("é", f"1{sep}x"), ("alone", ""), ("", "2"), ("", "")]
    assert rows(pairs.swap_pairs(parsed_df)) == [
        (value, key) for key, value in rows(parsed_df)
    ]
    assert sorted_rows(
        saved_counts.parse_counts(make_text_df(spark, f"é{sep}1{sep}x"), sep)
    ) == [("é", 1)]

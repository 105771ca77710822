"""End-to-end tests of the file-based jobs, run through the CLI. All log lines are synthetic."""

import gzip
from datetime import date

import pyarrow.parquet as pq
import pytest

from linetally.cli.commands import COMMANDS
from linetally.cli.main import main
from linetally.plans import access_counts, running_totals
from linetally.plans.word_index import look_up
from linetally.sources.tables import SCHEMAS
from linetally.sources.text import read_per_source_counts
from linetally.storage.store import Store
from tests.helpers import (
    make_arrow_table,
    sorted_rows,
    write_files,
    read_output_lines,
    read_output_per_source,
)

TEXT = {
    "a.txt": ["red blue red", " red  blue ", "", "   "],
    "b.txt": ["Red\tblue,", "café it's x_1"],
    ".swap": ["red"],
}
LOGS = {
    "a.log": [
        "10.0.0.1,u,2016-09-27 13:00:00",
        "10.0.0.1,u,2016-9-27 16:10:27",
        "10.0.0.2,u,2016-09-27 16:10:28",
        "10.0.0.2,u,2016-09-27 12:10:27",
        "10.0.0.3,u,2016-09-27 09:00:00",
        "10.0.0.4,u,2016-09-27 12:05:00",
        "10.0.0.5,u,oops",
    ],
    "web_1.log": [
        "10.0.0.1,u,2016-09-27 14:00:00,extra",
        "10.0.0.2,,2016-09-27 15:00:00",
        "short,line",
    ],
    "c.log": ["10.0.0.9,u,2016-09-28 13:00:00"],
    "_hidden": ["10.0.0.1,u,2016-09-27 13:00:00"],
}
SAVED_COUNT_FILES = {
    "a.out-m-00000": ["a,3", "c, 3", "b,+2"],
    "a.out-m-00001": ["a,4,extra", "f,3000000000"],
    "007.out": ["b,-1"],
}
BEGIN = "2016-9-27 12:10:27"
END = "2016-9-27 16:10:27"
RANGE_ARGS = ["--begin", BEGIN, "--end", END]

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, tmp_path, out):
    """Run a command on an input directory containing the given files and return its exit code."""
    return lambda command, files, *options: main(
        [command, write_files(tmp_path / "in", files), str(out), *options]
    )


@pytest.fixture
def stored(spark, out):
    return lambda name, *columns: sorted_rows(
        spark.read.parquet(str(out / name)).select(*columns or "*")
    )


@pytest.mark.parametrize(
    ("command", "files", "expected"),
    [
        (
            "word-count-space",
            TEXT,
            [
                "\t3",
                "Red\tblue,\t1",
                "blue\t2",
                "café\t1",
                "it's\t1",
                "red\t3",
                "x_1\t1",
            ],
        ),
        (
            "word-count-whitespace",
            TEXT,
            ["Red\t1", "blue\t2", "blue,\t1", "café\t1", "it's\t1", "red\t3", "x_1\t1"],
        ),
        (
            "word-frequency-ranked",
            TEXT,
            ["4\tred", "3\tblue", "1\tcaf", "1\tit", "1\ts", "1\tx_1"],
        ),
        (
            "invert-pairs",
            {"links": ["p1,c1", "p2,c1", "p1,c1", "p3,c2,x", "p4", ",c1", "p10,c1"]},
            ["\tp4", "c1\tp1,p1,p10,p2", "c2,x\tp3"],
        ),
    ],
)
def test_single_output_is_sorted_has_success_marker_and_is_not_overwritten(
    run, out, command, files, expected
):
    assert run(command, files) == 0
    assert (out / "_SUCCESS").exists()
    assert run(command, {"more": ["x,y"]}) == 1
    assert read_output_lines(out) == expected


@pytest.mark.parametrize("command", ["word-count-whitespace", "word-frequency-ranked"])
def test_failed_word_count_leaves_no_partial_output(run, out, command):
    assert run(command, {**TEXT, "damaged.gz": b"not gzip"}) == 1
    assert not out.exists()


def test_inverted_index_supports_lookups_and_is_overwritten_on_rerun(spark, run, out):
    assert run("inverted-word-index", TEXT) == 0
    postings_df = look_up(spark, str(out), "red")
    assert sorted_rows(postings_df) == [
        ("red", "a.txt", 3, [0, 13], 2),
        ("red", "b.txt", 1, [0], 2),
    ]
    assert run("inverted-word-index", {"a.txt": ["green"]}) == 0
    assert sorted_rows(look_up(spark, str(out), "red")) == [("red", "b.txt", 1, [0], 1)]


def test_pages_are_written_in_order(run, out, as_if_huge):
    links = [f"k{n:02d}|hub" for n in range(23)] + ["x|a", "y|a", "z|a", "|b"]
    assert (
        run("invert-pairs-paged", {"links": links}, "--page-size", "2", "--sep", "|")
        == 0
    )
    hub_pages = [f"hub\tk{n:02d},k{n + 1:02d}" for n in range(0, 22, 2)] + ["hub\tk22"]
    assert read_output_lines(out) == ["a\tx,y", "a\tz", *hub_pages]


def test_access_totals_writes_both_stages_and_overwrites_them_on_rerun(run, out):
    assert (
        run(
            "access-totals",
            LOGS,
            "--begin",
            "2016-01-01 00:00:00",
            "--end",
            "2017-01-01 00:00:00",
        )
        == 0
    )
    write_files(out, {"notes.txt": ["not made by the job"]})
    assert (
        run(
            "access-totals",
            {**LOGS, "a.csv": ["10.0.0.1,u,2016-09-27 13:00:00"]},
            *RANGE_ARGS,
        )
        == 0
    )
    assert read_output_per_source(out / "per_source") == {
        "a": ["10.0.0.1,1", "10.0.0.1,2", "10.0.0.2,1"],
        "web_1": ["10.0.0.1,1", "10.0.0.2,1"],
    }
    assert read_output_lines(out / "totals") == ["10.0.0.1,4", "10.0.0.2,2"]
    assert not list(out.rglob("_SUCCESS"))
    assert (out / "notes.txt").exists()


def test_second_stage_runs_standalone_and_fails_on_malformed_count(run, out, capsys):
    assert run("access-counts-per-source", LOGS, *RANGE_ARGS) == 0
    assert main(["access-totals-from-sources", str(out)]) == 0
    write_files(out / "per_source" / "source=z", {"part-0": ["10.0.0.1,many"]})
    assert main(["access-totals-from-sources", str(out)]) == 1
    assert "malformed saved count: 10.0.0.1,many" in capsys.readouterr().err
    assert read_output_lines(out / "totals") == ["10.0.0.1,3", "10.0.0.2,2"]


def test_legacy_time_parsing_starts_range_just_after_midnight(run, out):
    assert run("access-totals-compat", LOGS) == 0
    assert read_output_lines(out / "totals") == [
        "10.0.0.1,3",
        "10.0.0.2,2",
        "10.0.0.3,1",
    ]


@pytest.mark.parametrize(
    ("command", "options", "lowest"),
    [("top-ips", RANGE_ARGS, 4), ("top-ips-compat", [], 3)],
)
def test_top_ips_includes_ties(run, out, command, options, lowest):
    counts = {f"k{n}": n for n in range(1, 14)} | {"t13": 13, "t3": 3}
    log_lines = [
        f"{ip},u,2016-09-27 13:00:00"
        for ip, count in counts.items()
        for _ in range(count)
    ]
    assert run(command, {"a.log": log_lines}, *options) == 0
    ranked_counts = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    assert read_output_lines(out / "top") == [
        f"{ip},{count}" for ip, count in ranked_counts if count >= lowest
    ]
    assert read_output_lines(out / "totals") == [
        f"{ip},{count}" for ip, count in sorted(counts.items())
    ]
    assert not list(out.rglob("_SUCCESS"))


def test_unparseable_range_bound_writes_no_output(run, out):
    assert (
        run("top-ips", LOGS, "--begin", "yesterday", "--end", "2016-09-27 16:10:27")
        == 1
    )
    assert not out.exists()


@pytest.mark.parametrize(
    ("command", "options"), [("top-ips", RANGE_ARGS), ("load-access-log", [])]
)
def test_strict_mode_fails_on_missing_fields_and_preserves_existing_output(
    run, out, capsys, command, options
):
    assert run(command, LOGS, *options) == 0
    paths_before = sorted(out.rglob("*"))
    assert run(command, LOGS, *options, "--on-malformed", "fail") == 1
    assert "under three fields: short,line" in capsys.readouterr().err
    assert sorted(out.rglob("*")) == paths_before


def test_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    totals_dir = write_files(tmp_path / "totals", {"part-0": ["a,1"]})
    assert main(["merge-saved-counts", totals_dir, str(tmp_path)]) == 1
    assert main(["merge-saved-counts", totals_dir, f"{totals_dir}/merged"]) == 1
    assert read_output_lines(tmp_path / "totals") == ["a,1"]


def test_counts_hits_in_landing_directory(run, out, stored):
    log_line = b"10.0.0.1,u,2016-09-27 13:00:00\r\n"
    assert (
        run(
            "access-counts-from-files",
            {"a b.log.gz": gzip.compress(log_line * 2), "b": log_line, "_c": log_line},
        )
        == 0
    )
    assert stored("per_file") == [("a b.log.gz", "10.0.0.1", 2), ("b", "10.0.0.1", 1)]
    assert read_output_lines(out / "totals") == ["10.0.0.1,3"]
    assert not list(out.rglob("_SUCCESS"))


def test_writes_counts_per_range_and_reports_unparseable_ranges(
    run, out, stored, tmp_path
):
    ranges = [
        (1, BEGIN, END),
        (2, "2016-09-28 13:00:00", "2016-09-28 13:00:00"),
        (3, END, BEGIN),
        (4, "now", None),
    ]
    pq.write_table(
        make_arrow_table(ranges, SCHEMAS["time_ranges"]), tmp_path / "ranges.parquet"
    )
    assert (
        run(
            "access-counts-per-range",
            LOGS,
            "--ranges",
            str(tmp_path / "ranges.parquet"),
        )
        == 0
    )
    assert read_output_per_source(out / "per_range") == {
        "1": ["10.0.0.1,3", "10.0.0.2,2"],
        "2": ["10.0.0.9,1"],
    }
    assert stored("unreadable_ranges") == [(4, "now", None)]


def test_load_access_log_partitions_by_day_and_quarantines_malformed_lines(run, stored):
    assert run("load-access-log", LOGS) == 0
    assert (
        run("load-access-log", {**LOGS, "c.log": ["10.0.0.9,u,2016-09-29 13:00:00"]})
        == 0
    )
    assert stored("loaded/area=accepted", "day") == [(date(2016, 9, 27),)] * 8 + [
        (date(2016, 9, 29),)
    ]
    assert stored(
        "loaded/area=quarantine", "source_file", "byte_offset", "status", "line"
    ) == [
        ("a.log", 185, "bad_time", "10.0.0.5,u,oops"),
        ("web_1.log", 67, "short", "short,line"),
    ]


def test_extract_time_range_merges_logs_in_timestamp_order(run, out):
    assert run("extract-time-range", LOGS, *RANGE_ARGS) == 0
    a_lines = LOGS["a.log"]
    web_lines = LOGS["web_1.log"]
    assert read_output_lines(out) == [
        a_lines[3],
        a_lines[0],
        web_lines[0],
        web_lines[1],
        a_lines[1],
    ]


def test_saved_counts_are_merged_and_malformed_lines_quarantined(run, out, stored):
    assert run("merge-saved-counts", SAVED_COUNT_FILES, "--on-malformed", "fail") == 1
    assert not out.exists()
    assert run("merge-saved-counts", SAVED_COUNT_FILES) == 0
    assert read_output_lines(out / "totals") == ["a,7", "b,1", "f,3000000000"]
    assert stored("quarantine") == [("a.out-m-00000", 4, "not_integer", "c, 3")]


def test_saved_counts_are_ranked(run, out):
    assert run("top-saved-counts", SAVED_COUNT_FILES, "--levels", "2") == 0
    assert read_output_lines(out / "top") == ["f,3000000000", "a,7"]


def test_saved_counts_are_validated(run, stored):
    assert run("validate-saved-counts", SAVED_COUNT_FILES) == 0
    assert stored("validated/area=accepted", "cnt") == [
        (-1,),
        (2,),
        (3,),
        (4,),
        (3_000_000_000,),
    ]
    assert stored("validated/area=quarantine", "byte_offset", "status", "line") == [
        (4, "not_integer", "c, 3")
    ]


def test_saved_counts_are_compacted(run, out, stored):
    assert run("compact-saved-counts", SAVED_COUNT_FILES) == 0
    assert read_output_per_source(out / "per_source") == {
        "a": ["a,7", "b,2", "f,3000000000"],
        "007": ["b,-1"],
    }
    assert stored("quarantine", "line") == [("c, 3",)]


def test_saved_counts_are_exported_as_sequence_files(spark, run, out, stored, tmp_path):
    assert run("counts-sequence-file", SAVED_COUNT_FILES) == 0
    assert stored("quarantine", "status", "line") == [
        ("beyond_32_bits", "f,3000000000"),
        ("not_integer", "c, 3"),
    ]
    assert (
        main(["total-sequence-files", str(out / "records"), str(out / "totals")]) == 0
    )
    assert stored("totals") == [("a", 2, 7), ("b", 2, 1)]


def test_imported_lines_can_be_used_as_report_input(run, spark, out, tmp_path):
    assert run("import-lines", LOGS) == 0
    report_dir = str(tmp_path / "report")
    assert (
        main(
            [
                "hourly-traffic",
                str(out),
                report_dir,
                "--tables",
                "--start",
                "2016-09-27T12:00",
                "--hours",
                "2",
            ]
        )
        == 0
    )
    assert [row[1:] for row in sorted_rows(spark.read.parquet(report_dir))] == [
        (2, 2, 2, 3),
        (1, 1, 1, 4),
    ]


@pytest.mark.parametrize("command", COMMANDS)
def test_command_prints_help_and_requires_path_arguments(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "OUTPUT" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="2"):
        main([command])


@pytest.mark.parametrize("command", ["upsert-ip-totals", "access-totals-resumable"])
def test_processed_files_are_tracked_by_path_and_not_reread(
    spark, run, out, tmp_path, command
):
    gzipped_log = gzip.compress(b"a,u,2016-09-27 13:00:00\n")
    day1_dir = tmp_path / "in/d1"
    day2_dir = tmp_path / "in/d[2] {%20}+é"
    write_files(day1_dir, {"access.gz": gzipped_log})
    assert run(command, {}) == 0
    # Truncate the processed file so that reading it again would fail.
    write_files(day1_dir, {"access.gz": gzipped_log[:15]})
    write_files(day2_dir, {"access.gz": gzipped_log})
    assert run(command, {}) == run(command, {}) == 0
    if command == "upsert-ip-totals":
        assert sorted_rows(Store(spark, str(out)).read(running_totals.TOTALS)) == [
            ("a", 2)
        ]
    else:
        assert read_output_lines(out / "totals") == ["a,2,2"]


def test_published_counts_preserve_leading_bom_in_ip(spark, run, out):
    log_line = "1.1.1.1,u,2016-09-27 13:00:00"
    logs = {
        "a.log": ["header", f"\ufeff{log_line}", f"\ufeff\ufeff{log_line}"],
        "b.log": [log_line],
    }
    assert run("access-counts-per-source", logs, *RANGE_ARGS) == 0
    expected = [
        ("b", "1.1.1.1", 1),
        ("a", "\ufeff1.1.1.1", 1),
        ("a", "\ufeff\ufeff1.1.1.1", 1),
    ]
    assert sorted_rows(
        read_per_source_counts(spark, str(out / "per_source"))
    ) == sorted(expected)
    assert sorted_rows(access_counts.publish_totals_of_sources(spark, str(out))) == [
        row[1:] for row in expected
    ]


def test_compaction_preserves_source_partitions(run, out, tmp_path):
    log_lines = ["1.1.1.1,u,2016-09-27 13:00:00"]
    assert (
        run(
            "access-counts-per-source",
            {"a.log": log_lines, "b +%41=é.log": log_lines * 2},
            *RANGE_ARGS,
        )
        == 0
    )
    assert (
        main(
            ["compact-saved-counts", str(out / "per_source"), str(tmp_path / "compact")]
        )
        == 0
    )
    assert read_output_per_source(
        tmp_path / "compact" / "per_source"
    ) == read_output_per_source(out / "per_source")

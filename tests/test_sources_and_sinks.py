"""Tests for file sources and sinks. The corrupt files are synthetic."""

import gzip
import re
from collections import Counter
from datetime import datetime

import pytest

from linetally.queries.access_counts import access_counts_from_files
from linetally.queries.log_lines import read_lines_with_source
from linetally.session import overridden
from linetally.sinks.sequence_files import write_sequence_file
from linetally.sinks.tables import replace_table
from linetally.sinks.text import replace_output, write_delimited, write_per_source
from linetally.sources import text
from linetally.sources.raw_files import unpack_lines
from linetally.sources.sequence_files import read_sequence_file
from linetally.sources.synthetic import generate_ip_log
from linetally.sources.tables import SCHEMAS
from tests.helpers import (
    make_df,
    rows,
    run_sql,
    sorted_rows,
    to_tuples,
    write_files,
    read_output_lines,
    read_output_per_source,
)
from tests.odd_tables import make_raw_files

COUNTS_SCHEMA = "key string, cnt bigint"
SOURCE_COUNTS_SCHEMA = "source string, key string, cnt bigint"


def get_lines_with_positions(files):
    """Yield the expected ``(source_file, source, line_no, byte_offset, line)`` for each line of each non-hidden file."""
    for name, content in files.items():
        if name[0] in "_.":
            continue
        data = (
            gzip.decompress(content) if name.endswith(".gz") else content
        ).removeprefix(b"\xef\xbb\xbf")
        offset = 0
        for line_no, line in enumerate(data.splitlines(keepends=True), 1):
            yield name, name.rsplit(".", 1)[0], line_no, offset, line.rstrip(
                b"\r\n"
            ).decode(errors="replace")
            offset += len(line)


def is_valid_hit(line):
    ts_match = re.match(
        r"[^,]*,[^,]*,(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)(?:,|$)", line
    )
    try:
        return bool(ts_match and datetime(*map(int, ts_match.groups())))
    except ValueError:
        return False


@pytest.fixture(params=["sample", "odd"])
def landing(request, data_dir, odd_dir):
    """Return a data directory and the expected lines of the raw files in its ``log_files`` table."""
    input_dir = odd_dir if request.param == "odd" else f"{data_dir}/sf0.01"
    return input_dir, list(
        get_lines_with_positions(dict(to_tuples(run_sql(input_dir, "FROM log_files"))))
    )


def test_raw_files_are_split_into_numbered_lines(spark, landing):
    input_dir, lines = landing
    assert sorted_rows(read_lines_with_source(spark, input_dir)) == sorted(
        (*line[:3], line[4]) for line in lines
    )


def test_access_counts_from_raw_files(spark, landing):
    input_dir, lines = landing
    hits = [
        (name, line.split(",")[0]) for name, *_, line in lines if is_valid_hit(line)
    ]
    totals = Counter(ip for _, ip in hits)
    expected = sorted(
        (name, ip, count, totals[ip]) for (name, ip), count in Counter(hits).items()
    )
    assert sorted_rows(access_counts_from_files(spark, input_dir)) == expected


def test_directory_readers_match_raw_file_parsing(spark, tmp_path):
    input_dir = write_files(tmp_path, make_raw_files())
    expected = sorted(get_lines_with_positions(make_raw_files()))
    assert sorted_rows(text.read_lines_with_offsets(spark, input_dir)) == expected
    assert sorted_rows(text.read_lines_with_source(spark, input_dir)) == sorted(
        (*row[:2], row[4]) for row in expected
    )
    assert sorted_rows(text.read_lines(spark, input_dir)) == sorted(
        row[4:] for row in expected
    )


def test_line_numbers_and_offsets_are_correct_across_input_splits(spark, tmp_path):
    line_endings = [b"\n", b"\r\n", b"\r", b"\n\n"]
    content = b"".join(
        "é".encode() * (n % 40) + b"x" + line_endings[n % 4] for n in range(400)
    )
    files = {
        "long.log": b"\xef\xbb\xbf" + content,
        "wide.log": b"a\n" + b"w" * 5000 + b"\nb",
    }
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        actual = sorted_rows(
            text.read_lines_with_offsets(spark, write_files(tmp_path, files))
        )
    assert actual == sorted(get_lines_with_positions(files))


def test_reads_multiple_paths_and_nested_directories(spark, tmp_path):
    write_files(tmp_path / "a" / "day=1", {"one": ["k,1"]})
    write_files(tmp_path / "a" / "_temporary", {"half-written": ["k,100"]})
    write_files(tmp_path / "b", {"two": ["k,2,x"], "unlisted": ["k,3"]})
    paths = [str(tmp_path / "a"), str(tmp_path / "b" / "two")]
    assert sorted_rows(text.read_counts(spark, paths)) == [("k", 1), ("k", 2)]
    assert sorted_rows(text.read_key_values(spark, paths)) == [("k", "1"), ("k", "2,x")]


def test_truncated_gzip_file_raises(spark, tmp_path):
    corrupt_files = {"cut.log.gz": gzip.compress(bytes(range(256)) * 50)[:-40]}
    with pytest.raises(Exception, match="ended before"):
        unpack_lines(
            make_df(spark, corrupt_files.items(), SCHEMAS["log_files"])
        ).collect()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        text.read_lines(spark, write_files(tmp_path, corrupt_files)).collect()


def test_delimited_output_is_unquoted_has_success_marker_and_is_not_overwritten(
    spark, tmp_path
):
    counts_df = make_df(spark, [(' "a", ', 1), ("", 2), (None, 3)], COUNTS_SCHEMA)
    output = tmp_path / "out"
    write_delimited(counts_df, str(output))
    assert (output / "_SUCCESS").exists()
    with pytest.raises(FileExistsError):
        write_delimited(counts_df.limit(0), str(output))
    assert read_output_lines(output) == [' "a", \t1', "\t2", "\t3"]


def test_large_source_is_split_across_part_files_in_key_order(
    spark, tmp_path, many_partitions
):
    keys = [f"10.0.0.{n}" for n in range(300)] + ["10.0.0.1 ", "😀", "ｚ", ""]
    data = [("hot", key, 1) for key in keys] + [("007", "b", 2), ("x y+é%41", "a", 3)]
    write_per_source(make_df(spark, data, SOURCE_COUNTS_SCHEMA), str(tmp_path / "out"))
    hot_partition_dir = tmp_path / "out" / "source=hot"
    assert len(list(hot_partition_dir.glob("part-*"))) > 1
    assert read_output_lines(hot_partition_dir) == [
        f"{key},1" for key in sorted(keys, key=str.encode)
    ]
    assert sorted_rows(
        text.read_per_source_counts(spark, str(tmp_path / "out"))
    ) == sorted(data)


def test_replace_output_leaves_no_stale_files_or_success_marker(spark, tmp_path):
    output = tmp_path / "out"
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        replace_output(
            make_df(spark, [("a", "k", 1), ("b", "k", 2)], SOURCE_COUNTS_SCHEMA),
            str(output),
            by="source",
        )
        write_files(
            output / "_temporary" / "0" / "task_0" / "source=c",
            {"part-0": ["left by a stopped run,1"]},
        )
        replace_output(
            make_df(spark, [("b", "k", 3)], SOURCE_COUNTS_SCHEMA),
            str(output),
            by="source",
        )
    assert [child.name for child in output.iterdir()] == ["source=b"]
    assert read_output_per_source(output) == {"b": ["k,3"]}

    replace_output(make_df(spark, [], SOURCE_COUNTS_SCHEMA), str(output), by="source")
    assert list(output.iterdir()) == []
    assert rows(text.read_per_source_counts(spark, str(output))) == []


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_replace_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    write_files(tmp_path, {"part-0": ["a,1"], "notes.txt": ["keep me"]})
    for replace in (replace_output, replace_table):
        with pytest.raises(FileExistsError, match="will not replace"):
            replace(make_df(spark, [("b", 2)], COUNTS_SCHEMA), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me\n"


@pytest.mark.parametrize(
    "records", [[("", 2**31 - 1), ("a", 1), ("a", 1), ("é😀", -(2**31))], []]
)
def test_sequence_file_round_trip(spark, tmp_path, records):
    output = tmp_path / "out"
    write_sequence_file(make_df(spark, records, COUNTS_SCHEMA), str(output))
    assert sorted_rows(read_sequence_file(spark, str(output))) == records
    for part_file in output.glob("part-*"):
        assert re.match(
            rb"SEQ..org.apache.hadoop.io.Text.org.apache.hadoop.io.IntWritable",
            part_file.read_bytes(),
        )


def test_sequence_file_rejects_int32_overflow(spark, tmp_path):
    with pytest.raises(Exception, match="does not fit 32 bits"):
        write_sequence_file(
            make_df(spark, [("a", 1), ("b", 2**31)], COUNTS_SCHEMA),
            str(tmp_path / "out"),
        )


def test_generated_log_has_distinct_ips_and_12_hour_timestamps(spark):
    log_rows = rows(
        generate_ip_log(spark, 1000, start=datetime(2016, 9, 27, 12, 59, 59))
    )
    assert len({ip for ip, _ in log_rows}) == 1000
    assert (log_rows[0], log_rows[-1]) == (
        ("192.168.0.1", "20160927125959"),
        ("192.168.0.1000", "20160927010000"),
    )

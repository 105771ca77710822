"""Tests for the state store and the incremental jobs that use it. All log lines are synthetic."""

from datetime import datetime

import pytest

from linetally.plans import resumable, running_totals, uploads
from linetally.sources.tables import SCHEMAS
from linetally.sources.text import read_lines_with_source
from linetally.storage import store as store_module
from linetally.storage.store import Change, Store, Table
from tests.helpers import (
    make_df,
    make_line_rows,
    make_lines_df,
    sorted_rows,
    stop_before_commit,
    write_files,
    read_output_lines,
)

STOCK = Table("stock", "key string, cnt bigint", key=("key",))


def hits(*ips):
    return [f"{ip},/,2016-09-27 13:00:00" for ip in ips]


def stored(spark, store_dir, table):
    return sorted_rows(Store(spark, str(store_dir)).read(table))


def test_store_applies_upserts_and_deletes(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert stored(spark, tmp_path, STOCK) == []
    initial_df = make_df(spark, [("a", 1), ("b", 2), ("c", 3)], STOCK.schema)
    store.commit(Change(STOCK, initial_df))
    store.commit(
        Change(
            STOCK,
            make_df(spark, [("b", 20), ("d", 4)], STOCK.schema),
            removals=initial_df.filter("key < 'c'"),
        )
    )
    assert stored(spark, tmp_path, STOCK) == [("b", 20), ("c", 3), ("d", 4)]


def test_store_compacts_layers_and_deletes_only_those_it_wrote(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLD_AT", 2)
    Store(spark, str(tmp_path)).commit(
        Change(STOCK, make_df(spark, [("old", 0), ("k0", 0)], STOCK.schema))
    )
    store = Store(spark, str(tmp_path))
    for n in range(1, 7):
        deletes_df = make_df(spark, [(f"k{n - 1}", 0)], STOCK.schema)
        store.commit(
            Change(
                STOCK,
                make_df(spark, [(f"k{n}", n), ("last", n)], STOCK.schema),
                removals=deletes_df,
            )
        )
        assert stored(spark, tmp_path, STOCK) == [(f"k{n}", n), ("last", n), ("old", 0)]
    # Version 0 belongs to another run, 4 was only just compacted, and 3, 5 and 6 form the current snapshot.
    assert sorted(
        int(layer.name.partition("-")[0]) for layer in (tmp_path / "stock").iterdir()
    ) == [0, 3, 4, 5, 6]


def test_store_rejects_concurrent_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit(Change(STOCK, make_df(spark, [("a", 1)], STOCK.schema)))
    with pytest.raises(FileExistsError):
        second_writer.commit(Change(STOCK, make_df(spark, [("a", 2)], STOCK.schema)))
    assert stored(spark, tmp_path, STOCK) == [("a", 1)]


def test_running_totals_count_each_file_exactly_once_across_reruns_and_failures(
    spark, tmp_path
):
    def upsert(files):
        saved_counts_df = make_lines_df(spark, {"saved": ["a,10", "b,5", "bad"]})
        return sorted_rows(
            running_totals.upsert_ip_totals(
                make_lines_df(spark, files), str(tmp_path), saved_counts_df
            )
        )

    monday_logs = {"monday.log": hits("a", "c")}
    assert upsert(monday_logs) == [
        ("a", 10, 1, 11, "updated"),
        ("b", 5, 0, 5, "unchanged"),
        ("c", None, 1, 1, "inserted"),
    ]
    assert {action for *_, action in upsert(monday_logs)} == {"unchanged"}

    all_logs = {**monday_logs, "tuesday.log": hits("c", "d")}
    with stop_before_commit(0):
        upsert(all_logs)
    assert stored(spark, tmp_path, running_totals.TOTALS) == [
        ("a", 11),
        ("b", 5),
        ("c", 1),
    ]
    upsert(all_logs)
    assert stored(spark, tmp_path, running_totals.TOTALS) == [
        ("a", 11),
        ("b", 5),
        ("c", 2),
        ("d", 1),
    ]


def test_newer_uploads_replace_files_and_stale_uploads_are_ignored(spark, tmp_path):
    def upload(day, files):
        rows = [(*row, datetime(2016, 10, day)) for row in make_line_rows(files)]
        original_df = make_lines_df(
            spark,
            {"x.log": hits("a", "a", "b"), "y.log": hits("a", "c"), "z.log": hits("a")},
        )
        refreshed_df = uploads.refresh_uploaded_files(
            make_df(spark, rows, SCHEMAS["log_uploads"]), str(tmp_path), original_df
        )
        return sorted_rows(refreshed_df)

    corrected_logs = {"x.log": hits("a", "d"), "y.log": ["# emptied"]}
    with stop_before_commit(1):
        upload(2, corrected_logs)
    assert stored(spark, tmp_path, uploads.TOTALS) == [("a", 4), ("b", 1), ("c", 1)]

    uploaded_at = datetime(2016, 10, 2)
    expected = [
        ("x.log", "a", 1, uploaded_at, 2),
        ("x.log", "d", 1, uploaded_at, 1),
        ("z.log", "a", 1, None, 2),
    ]
    assert upload(2, corrected_logs) == expected
    assert upload(2, corrected_logs) == expected
    assert upload(1, {"y.log": hits("c")}) == expected
    assert stored(spark, tmp_path, uploads.TOTALS) == [("a", 2), ("d", 1)]


def test_resumed_count_skips_processed_files_and_ignores_uncommitted_writes(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    files = {f"{name}.log": hits("all", name, name) for name in "acegik"}

    def run_count(**options):
        lines_df = read_lines_with_source(spark, write_files(tmp_path / "logs", files))
        return resumable.count_in_groups(lines_df, str(output_dir), **options)

    with stop_before_commit(1):
        run_count(groups=3)
    assert stored(spark, output_dir / "progress", resumable.DONE_FILES) == [
        ("a.log",),
        ("c.log",),
    ]

    files |= {
        "c.log": hits("would show if this file were counted again"),
        "b.log": hits("all"),
    }
    assert run_count(groups=2, stop_after=1) is None
    assert not (output_dir / "totals").exists()

    assert sorted_rows(run_count(groups=1)) == sorted(
        [("all", 7, 7)] + [(name, 2, 1) for name in "acegik"]
    )
    assert read_output_lines(output_dir / "totals")[:2] == ["a,2,1", "all,7,7"]

"""Tests for recovery from executor loss and cleanup of the shared checkpoint directory."""

import os
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

import linetally
from linetally.queries import graph, log_lines, pairs
from linetally.queries.inputs import LINKS
from linetally.storage.scratch import checkpoint, cleaned_up, get_checkpoint_dir, stage
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    run_sql,
    to_tuples,
    write_files,
    read_output_lines,
)
from tests.test_graph import plain_core


@pytest.fixture
def losing_executors(spark, monkeypatch, as_if_huge, many_partitions):
    """Simulate the loss of all executors by dropping cached blocks and shuffle outputs after every checkpoint."""
    df_class = type(spark.range(0))
    spark_env = spark._jsc.sc().env()
    original_checkpoint = df_class.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_executor_loss)


def test_row_numbering_survives_executor_loss(spark, odd_dir, losing_executors):
    assert_matches_sql(
        log_lines.extract_time_range(spark, odd_dir),
        odd_dir,
        log_lines.EXTRACT_TIME_RANGE_SQL,
    )
    assert_matches_sql(
        pairs.invert_pairs_paged(spark, odd_dir), odd_dir, pairs.INVERT_PAIRS_PAGED_SQL
    )


def test_iterative_graph_query_survives_executor_loss(spark, odd_dir, losing_executors):
    assert_same_rows(
        rows(graph.pair_dense_core(spark, odd_dir)),
        plain_core(to_tuples(run_sql(odd_dir, LINKS))),
    )


def test_cluster_requires_checkpoint_dir():
    mock_attrs = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(Mock(**mock_attrs, **{"sparkContext.master": "yarn"}))


def test_completed_application_removes_only_its_own_scratch_files(tmp_path):
    checkpoint_dir = write_files(tmp_path / "shared", {"from-another-job": b""})
    logs_dir = write_files(
        tmp_path / "logs", {"a.log": ["10.0.0.1,/,2016-09-27 13:00:00"]}
    )
    subprocess.run(
        [
            sys.executable,
            "-m",
            "linetally",
            "top-ips-compat",
            logs_dir,
            str(tmp_path / "out"),
        ],
        cwd=Path(linetally.__file__).parents[1],
        env={
            **os.environ,
            "PYSPARK_SUBMIT_ARGS": f"--conf spark.checkpoint.dir={checkpoint_dir} pyspark-shell",
        },
        check=True,
        timeout=300,
    )
    assert read_output_lines(tmp_path / "out" / "top") == ["10.0.0.1,1"]
    assert len(list(Path(checkpoint_dir).iterdir())) == 2
    assert [
        path.name for path in Path(checkpoint_dir).rglob("*") if path.is_file()
    ] == ["from-another-job"]


def test_failed_job_removes_only_its_own_scratch_files(spark):
    previously_staged_df = stage(spark.range(3))
    with pytest.raises(InterruptedError), cleaned_up(spark):
        staged_df = stage(spark.range(5))
        scratch_uris = [
            *staged_df.inputFiles(),
            checkpoint(staged_df)._jdf.logicalPlan().rdd().getCheckpointFile().get(),
        ]
        assert all(Path(urlparse(uri).path).exists() for uri in scratch_uris)
        raise InterruptedError("stopped by the test")
    assert not any(Path(urlparse(uri).path).exists() for uri in scratch_uris)
    assert previously_staged_df.count() == 3

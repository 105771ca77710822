"""Tests that skew handling spreads hot keys across tasks without changing results, and that plans avoid extra scans and shuffles."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linetally.graph.routes import routes_along
from linetally.operators import lists, ordering, ranking, skew
from linetally.plans import access_counts, word_counts, word_index
from linetally.queries import log_lines, traffic, words
from linetally.queries.inputs import read_pairs
from linetally.session import BROADCAST_BYTES, TASK_ROWS, overridden
from linetally.sources.tables import read_table
from linetally.storage.scratch import measure
from tests.helpers import assert_same_rows, get_final_plan, make_df, rows, sorted_rows

KEY_ITEM_SCHEMA = "key string, item string"
SKEWED_ROWS = [
    ("hot" if n % 3 == 0 else None if n % 50 == 1 else f"k{n // 4}", f"i{n}")
    for n in range(3000)
]


def largest_partition_share(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.usefixtures("as_if_huge", "many_partitions")
class TestHotKeys:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_null_safe_join(self, spark, how):
        lookup_df = make_df(
            spark,
            [("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("absent", 5)],
            "key string, n int",
        )
        left_df = make_df(spark, SKEWED_ROWS, KEY_ITEM_SCHEMA)
        expected_df = left_df.join(
            lookup_df, left_df.key.eqNullSafe(lookup_df.key), how
        ).drop(lookup_df.key)
        assert_same_rows(
            rows(skew.salted_join(left_df, lookup_df, ["key"], how)), rows(expected_df)
        )

    def test_salted_join_spreads_hot_key_across_partitions(self, spark):
        left_df = make_df(spark, SKEWED_ROWS, KEY_ITEM_SCHEMA)
        assert (
            largest_partition_share(
                skew.salted_join(left_df, left_df.groupBy("key").count(), ["key"])
            )
            < 0.2
        )

    def test_group_totals_spread_hot_key_across_partitions(self, spark):
        totals_df = skew.with_group_totals(
            make_df(spark, SKEWED_ROWS, KEY_ITEM_SCHEMA), ["key"], size=F.count("*")
        )
        group_sizes = Counter(key for key, _ in SKEWED_ROWS)
        assert_same_rows(
            rows(totals_df),
            [(key, item, group_sizes[key]) for key, item in SKEWED_ROWS],
        )
        assert largest_partition_share(totals_df) < 0.2

    def test_keys_beyond_max_hot_keys_fall_back_to_default_path(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
        data = [(f"k{n % 5}", f"i{n}") for n in range(100)]
        totals_df = skew.with_group_totals(
            make_df(spark, data, KEY_ITEM_SCHEMA), ["key"], size=F.count("*")
        )
        assert sorted_rows(totals_df) == sorted((*row, 20) for row in data)

    def test_top_count_levels_keeps_all_ties_without_partition_skew(self, spark):
        counts_df = make_df(
            spark,
            [("day", f"k{n}", 1) for n in range(2000)],
            "day string, key string, cnt bigint",
        )
        top_df = ranking.top_count_levels(counts_df, 1, by=["day"])
        assert top_df.count() == 2000
        assert largest_partition_share(top_df) < 0.2

    def test_hot_key_lists_are_complete_and_sorted(self, spark):
        items = (
            [f"i{n}" for n in range(500)] + ["same"] * 500 + [""] * 400 + ["😀", "ｚ"]
        )
        random.Random(1).shuffle(items)
        df = make_df(
            spark,
            [("hot", item) for item in items] + [("blank", "")] * 9 + [("cold", "x")],
            KEY_ITEM_SCHEMA,
        )
        sorted_items = sorted(filter(None, items), key=str.encode)
        concatenated = sorted_rows(lists.group_concat(df, "key", "item"))
        assert concatenated == [
            ("blank", ""),
            ("cold", "x"),
            ("hot", ",".join(sorted_items)),
        ]

        pages = [
            sorted_items[start : start + 70]
            for start in range(0, len(sorted_items), 70)
        ]
        expected = [
            ("hot", page_no, len(page), ",".join(page))
            for page_no, page in enumerate(pages, 1)
        ]
        assert sorted_rows(lists.group_pages(df, "key", "item", 70)) == [
            ("cold", 1, 1, "x"),
            *expected,
        ]

    def test_hot_key_is_split_into_ascending_range_buckets(self, spark):
        bucketed_rows = rows(
            skew.range_bucket_hot_keys(
                make_df(spark, SKEWED_ROWS, KEY_ITEM_SCHEMA), "key", "item"
            )
        )
        buckets = [
            bucket
            for _, bucket in sorted(
                (item, bucket) for key, item, bucket in bucketed_rows if key == "hot"
            )
        ]
        assert buckets == sorted(buckets)
        assert max(Counter(buckets).values()) < len(buckets) / 10
        assert {
            bucket for key, _, bucket in bucketed_rows if key not in ("hot", None)
        } == {None}

    def test_list_aggregations_scan_input_once_after_computing_buckets(
        self, spark, data_dir
    ):
        pairs_df = read_pairs(spark, f"{data_dir}/sf0.001")
        postings_df = word_index.build_postings(
            read_table(spark, f"{data_dir}/sf0.001", "text_lines")
        )
        for df in (
            lists.group_concat(pairs_df, "value", "key"),
            lists.group_pages(pairs_df, "value", "key", 7),
            postings_df,
        ):
            plan = get_final_plan(df)
            assert len(re.findall(r"ReadSchema: struct<.*line:", plan)) == 1, plan
            assert "ReusedExchange" in plan

    def test_hub_messages_cover_all_edges_and_span_partitions(self, spark):
        edges = [(src, dst) for src, dst in SKEWED_ROWS if src]
        edges_df = make_df(spark, edges, "src string, dst string")
        with routes_along(edges_df) as routes:
            messages_df = routes.send(
                edges_df.select(F.col("src").alias("node")).distinct(), size=0
            )
            assert sorted_rows(messages_df) == sorted(edges)
            assert largest_partition_share(messages_df) < 0.3
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"

    def test_rows_are_numbered_without_gaps_across_partitions(self, spark):
        numbered_df = ordering.add_row_numbers(
            make_df(spark, SKEWED_ROWS, KEY_ITEM_SCHEMA).drop("key"),
            "place",
            F.desc("item"),
        )
        items = sorted((item for _, item in SKEWED_ROWS), reverse=True)
        assert rows(numbered_df) == [
            (item, row_number) for row_number, item in enumerate(items, 1)
        ]
        assert largest_partition_share(numbered_df) < 0.2


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark):
    lookup = measure(make_df(spark, [("hot", "x" * 1000)], "key string, text string"))
    left_df = make_df(spark, SKEWED_ROWS, KEY_ITEM_SCHEMA)
    for threshold, strategy in [
        (lookup.bytes, "BroadcastHashJoin"),
        (1000, "SortMergeJoin"),
    ]:
        with overridden(
            spark,
            {BROADCAST_BYTES: threshold, "spark.sql.autoBroadcastJoinThreshold": -1},
        ):
            assert strategy in get_final_plan(
                skew.lookup_join(left_df, lookup, ["key"])
            )


def test_iteration_without_hubs_shuffles_only_messages(spark, as_if_huge):
    ring_df = make_df(
        spark, [(n, (n + 1) % 100) for n in range(100)], "src bigint, dst bigint"
    )
    with routes_along(ring_df) as routes:
        state = measure(
            ring_df.groupBy(F.col("dst").alias("node")).agg(
                F.count("*").alias("weight")
            )
        )
        plan = get_final_plan(
            routes.send(state.df, state.bytes).groupBy("node").sum("weight")
        )
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_partition_count_scales_with_edge_count(spark):
    ring_df = make_df(
        spark, [(n, (n + 1) % 5000) for n in range(5000)], "src bigint, dst bigint"
    )
    with overridden(spark, {TASK_ROWS: 250}), routes_along(ring_df) as routes:
        assert largest_partition_share(routes.edges) < 0.07


def top_ips_plan(spark, folder):
    return access_counts.top_ips(
        read_table(spark, folder, "access_log"), *access_counts.STANDARD_RANGE
    )


def word_count_plan(spark, folder):
    return word_counts.word_count_whitespace(read_table(spark, folder, "text_lines"))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (top_ips_plan, "line"),
        (word_count_plan, "line"),
        (words.word_frequency_spectrum, "line"),
        (traffic.top_ips_per_source, "source_file,line"),
        (traffic.top_ips_daily_movement, "line"),
        (traffic.hourly_traffic, "line"),
        (traffic.ip_sessions, "line"),
        (traffic.ip_peak_rate, "line"),
        (log_lines.access_totals_distinct_lines, "source_file,line"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_plan_has_single_column_pruned_scan_and_no_python_udfs(
    spark, data_dir, as_if_huge, query, columns
):
    plan = get_final_plan(query(spark, f"{data_dir}/sf0.001"))
    assert [
        schema.replace(":string", "")
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == [columns]
    assert "partial_count" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)

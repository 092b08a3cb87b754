"""Test that skew-aware operators match native Spark results and spread hot keys across tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    spark_partition_id,
)

from tests.support import (
    assert_rows,
    make_literal_df,
    get_query_plan,
    collect_sorted_rows,
)
from tillstar.operators.dedupe import first_per_key, last_per_key, min_row_per_key
from tillstar.operators.ordered import percentile, rank_histogram, add_window_columns
from tillstar.operators.skew import HotKeyDetector, find_hot_keys, lookup
from tillstar.operators.subtotals import distinct_subtotals


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 and the null key each account for a third of the rows."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 100 + 1 END AS key"
    return spark.range(0, 3000, 1, 4).selectExpr("id", key_expr, "id * 7 % 11 AS value")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_matches_native_join(spark, skewed, any_size, how, nulls_match):
    lookup_df = make_literal_df(
        spark, [(0, "a"), (0, "b"), (5, "c"), (None, "d")], "key int, t string"
    )
    join_condition = expr("key <=> twin" if nulls_match else "key = twin")
    expected_df = skewed.join(lookup_df.toDF("twin", "t"), join_condition, how).drop(
        "twin"
    )
    assert collect_sorted_rows(
        lookup(skewed, lookup_df, ["key"], how, nulls_match=nulls_match)
    ) == collect_sorted_rows(expected_df)


def test_lookup_broadcasts_only_small_tables(spark, skewed):
    assert "Broadcast" in get_query_plan(
        lookup(skewed, spark.range(10).toDF("key"), ["key"])
    )
    assert "Broadcast" not in get_query_plan(
        lookup(skewed, spark.range(10**9).toDF("key"), ["key"])
    )


def test_hot_key_detector_supports_multiple_key_sets(skewed, as_if_large):
    key_sets = (["key"], ["id"], ["key", "value"])
    detector = HotKeyDetector(skewed, *key_sets)
    assert [len(find_hot_keys(detector, keys)) for keys in key_sets] == [2, 0, 0]
    assert find_hot_keys(detector, ["key"]) == find_hot_keys(skewed, ["key"])


def test_lookup_distributes_hot_keys_across_tasks(spark, skewed, as_if_large):
    assert list(find_hot_keys(skewed, ["key"]).values()) == [8 / 3] * 2
    joined_df = lookup(
        skewed, spark.range(200).selectExpr("id AS key", "id AS t"), ["key"]
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows_per_task = collect_sorted_rows(
            joined_df.groupBy(spark_partition_id().alias("task")).count(), "count"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(rows_per_task)[0] < 1000


@pytest.mark.parametrize("by", [["key"], []])
def test_add_window_columns_matches_native_window(skewed, any_size, by):
    value_col = col("value")
    actual_df = add_window_columns(
        skewed,
        by,
        ["id"],
        running={"a": value_col},
        totals={"b": value_col},
        previous={"c": value_col},
    )
    partition_clause = f"PARTITION BY {', '.join(by or ['0'])}"
    expected_df = skewed.selectExpr(
        "*",
        f"sum(value) OVER ({partition_clause} ORDER BY id)",
        f"sum(value) OVER ({partition_clause})",
        f"lag(value) OVER ({partition_clause} ORDER BY id)",
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_histogram_percentiles_are_exact(skewed, any_size):
    values_by_key = {}
    for key, value in collect_sorted_rows(skewed, "key", "value"):
        values_by_key.setdefault(key, []).append(value)
    histogram_df = skewed.groupBy("key", "value").agg(count("*").alias("weight"))
    percentiles = [0, 50, 99, 100]
    actual_df = (
        rank_histogram(histogram_df, ["key"])
        .groupBy("key")
        .agg(*map(percentile, percentiles))
    )
    assert_rows(
        actual_df,
        [
            (key, *np.percentile(values, percentiles))
            for key, values in values_by_key.items()
        ],
    )


def test_distinct_subtotals_match_native_cube(skewed):
    df = skewed.selectExpr("key", "nullif(value % 3, 0) AS a", "id % 2 AS b", "id")
    actual_df = distinct_subtotals(
        df, ["a", "b"], range(4), "key", "keys", {"total": col("id")}
    )
    expected_df = df.cube("a", "b").agg(
        grouping_id(), count_distinct("key"), F.sum("id")
    )
    assert collect_sorted_rows(
        actual_df, "a", "b", "rollup_mask", "keys", "total"
    ) == collect_sorted_rows(expected_df)


def test_deduplication_is_deterministic(spark):
    rows = [(None, 2, "b"), (None, 1, "z"), (None, 3, None)]
    df = make_literal_df(spark, rows, "k int, n int, t string")
    assert collect_sorted_rows(first_per_key(df, ["k"], "n")) == [(None, 1, "z")]
    assert collect_sorted_rows(last_per_key(df, ["k"], "n")) == [(None, 3, None)]
    assert collect_sorted_rows(min_row_per_key(df.select("k", "t", "n"), ["k"])) == [
        (None, None, 3)
    ]


def test_partial_deduplication_runs_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_query_plan(
        min_row_per_key(skewed, ["key"])
    )

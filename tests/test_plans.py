"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from tests.support import data_dir, get_query_plan
from tillstar.operators.merge import filter_to_batch_ranges
from tillstar.plans.cleaning import clean, select_columns_through
from tillstar.plans.mart import build_mart
from tillstar.registry import all_jobs
from tillstar.reports.extracts import flatten_star
from tillstar.sources.inputs import read_input, read_stored

STAR_TABLES = ["orders", "customers", "products", "locations", "dates"]


@pytest.fixture
def folder():
    return data_dir("sf0.001")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.M))


def test_cleaning_shuffles_once_and_uses_no_python_udfs(spark, folder):
    plan = get_query_plan(clean(read_input(spark, folder, "raw_sales")))
    assert count_shuffles(plan) == 1
    assert "Python" not in plan


def test_mart_prunes_customer_columns(spark, folder):
    raw_df = select_columns_through(
        read_input(spark, folder, "raw_sales"), "payment_method"
    )
    assert "cust_id" not in get_query_plan(build_mart(clean(raw_df)))


@pytest.mark.parametrize(
    "name, count",
    [
        ("typed_projection", 0),
        ("dedupe_exact", 1),
        ("report_status_by_payment", 1),
        ("approx_heavy_keys", 2),
        ("raw_column_profile", 2),
    ],
)
def test_single_table_jobs_scan_once(spark, folder, name, count):
    plan = get_query_plan(all_jobs()[name](spark, folder))
    assert (plan.count("ReadSchema"), count_shuffles(plan)) == (1, count)


def test_dashboard_uses_predicate_pushdown_and_column_pruning(spark, folder):
    plan = get_query_plan(all_jobs()["report_filtered"](spark, folder))
    assert re.search(r"PushedFilters: .*In\(payment_method, \[card,wallet\]\)", plan)
    assert "unit_price" not in plan


def test_batch_key_range_is_pushed_down_to_scan(spark, folder):
    batch_df = spark.range(5, 9).toDF("order_id")
    filtered_df = filter_to_batch_ranges(
        read_input(spark, folder, "stored_orders"), batch_df, "order_id"
    )
    assert (
        "GreaterThanOrEqual(order_id,5),LessThanOrEqual(order_id,8)"
        in get_query_plan(filtered_df)
    )


def test_outlier_id_does_not_widen_batch_key_range(spark, folder):
    batch_df = (
        spark.range(1_000_000, 1_000_100).union(spark.range(7, 8)).toDF("order_id")
    )
    target_df = spark.range(2_000_000).toDF("order_id")
    assert filter_to_batch_ranges(target_df, batch_df, "order_id").count() == 101


def test_geography_scans_each_table_once(spark, folder, as_if_large):
    assert (
        get_query_plan(all_jobs()["report_geography"](spark, folder)).count(
            "ReadSchema"
        )
        == 3
    )


def test_small_dimensions_use_broadcast_joins(spark, folder):
    plan = get_query_plan(flatten_star(*read_stored(spark, folder, *STAR_TABLES)))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 4


def test_large_dimensions_are_never_broadcast(spark, folder, as_if_large):
    assert "Broadcast" not in get_query_plan(
        flatten_star(*read_stored(spark, folder, *STAR_TABLES))
    )

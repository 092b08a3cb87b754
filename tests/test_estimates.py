"""Tests for approximate counts and sampling, validated against exact results."""

import math

import pytest

from tests.support import assert_rows, data_dir, connect_duckdb, collect_sorted_rows
from tillstar.quality.profile import approx_heavy_keys, find_heavy_hitters
from tillstar.reports.extracts import draw_orders, write_order_sample
from tillstar.sources.inputs import read_input

ORDERS_SQL = """SELECT order_id, date_trunc('month', min(order_date))::DATE AS month, count(*) AS lines,
            sum(total_amount) FROM stored_orders GROUP BY 1"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.1")


def assert_counts_close(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that estimated counts are close to the exact ones. Rows are ``(*key, count)``."""
    exact_counts = {row[:-1]: row[-1] for row in exact}
    assert len(estimated) == len(exact_counts)
    for *key, estimate in estimated:
        assert estimate == pytest.approx(exact_counts[tuple(key)], rel=0.05, abs=2)


def test_approx_heavy_keys_includes_frequent_and_excludes_rare_keys(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT name, cell, count(*), sum(count(*)) OVER (PARTITION BY name)
           FROM (UNPIVOT raw_sales ON cust_id, item_id, zip INTO NAME name VALUE cell)
           GROUP BY name, cell"""
    )
    approx = {
        row[:2]: row[2] for row in collect_sorted_rows(approx_heavy_keys(spark, folder))
    }
    for column, key, count, total in exact.fetchall():
        if (column, key) in approx:
            assert (
                count >= 0.004 * total
                and abs(approx.pop((column, key)) - count) <= 0.001 * total
            )
        else:
            assert count < 0.005 * total
    assert not approx


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_sql = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 260 = 1 THEN 'light' ELSE string(id) END"
    raw_df = spark.range(400_000).selectExpr(f"{key_sql} AS x")
    [(_, value, count)] = collect_sorted_rows(find_heavy_hitters(raw_df, ["x"]))
    assert (value, count) == ("heavy", pytest.approx(2000, abs=400))


def test_samples_ten_percent_of_orders_per_month_with_all_their_lines(
    spark, folder, tmp_path
):
    orders = connect_duckdb(folder).sql(ORDERS_SQL).fetchall()
    sample = write_order_sample(
        read_input(spark, folder, "stored_orders"), str(tmp_path)
    ).toArrow()
    sampled_ids = set(sample["order_id"].to_pylist())
    assert_rows(
        sample.drop("weight"), [order for order in orders if order[0] in sampled_ids]
    )
    assert spark.read.parquet(str(tmp_path)).count() == sum(
        sample["line_count"].to_pylist()
    )
    weights = collect_sorted_rows(sample, "order_month", "weight")
    for month in {order[1] for order in orders}:
        stratum_size = sum(order[1] == month for order in orders)
        quota = math.ceil(stratum_size / 10)
        assert [weight for m, weight in weights if m == month] == [
            stratum_size / quota
        ] * quota


def test_sample_is_unbiased_and_deterministic_per_seed(spark):
    input_dir = data_dir("sf0.1")
    facts = read_input(spark, input_dir, "stored_orders")
    sample = collect_sorted_rows(draw_orders(facts), "order_id", "line_count")
    assert sample == collect_sorted_rows(
        draw_orders(facts.repartition(5)), "order_id", "line_count"
    )
    assert sample != collect_sorted_rows(
        draw_orders(facts, seed=1), "order_id", "line_count"
    )
    [(single_line_rate,)] = (
        connect_duckdb(input_dir)
        .sql(f"SELECT avg((lines = 1)::INT) FROM ({ORDERS_SQL})")
        .fetchall()
    )
    assert sum(line_count == 1 for _, line_count in sample) / len(
        sample
    ) == pytest.approx(single_line_rate, abs=0.03)

"""Tests for the published star schema: table contents, per-load changes and crash recovery."""

import re
from collections import Counter
from datetime import date, timedelta

import pytest

from tests.support import (
    assert_rows,
    day,
    moment,
    get_query_plan,
    collect_sorted_rows,
    run_with_crashes,
    replay_star_loads,
    write_tables,
    written_plans,
)
from tillstar.operators import skew
from tillstar.plans.star import load_step
from tillstar.plans.warehouse import (
    PublishedStar,
    warehouse_apply_changes,
    warehouse_publish_star,
)
from tillstar.sources.inputs import STORED_TABLES, read_input
from tillstar.sources.sinks import Warehouse, scratch_database
from tillstar.sources.star_tables import STAR_LAYOUTS

STORED = {
    "stored_products": [
        {"item_id": 1, "sku": "old", "category": "Toys", "valid_from": moment(1)},
        {"item_id": 2, "sku": "idle", "category": "Books", "valid_from": moment(1)},
    ],
    "stored_locations": [
        {"zip": "1", "region": "West"},
        {"zip": "2", "region": "North"},
    ],
    "stored_orders": [{"month": "Jul-2020", "total_amount": 1.5}] * 2
    + [{"month": "Jun-2020"}],
}
BASE_ROW = {
    "item_id": 1,
    "sku": "new",
    "category": "Toys",
    "month": "Jul-2020",
    "loaded_at": moment(2),
}
LOAD_ROWS = [
    BASE_ROW | {"zip": "1", "region": "East", "order_date": day(1), "customer_id": 7},
    BASE_ROW | {"zip": "2", "region": "North"},
]
EXPECTED_CHANGES = [
    (moment(2), "dim_customers", None, 1, 0, 1),
    (moment(2), "dim_products", "Toys", 2, 1, 2),
    (moment(2), "dim_location", "East", 1, 0, 1),
    (moment(2), "dim_location", "West", 0, 1, 0),
    (moment(2), "dim_date", "July", 1, 0, 1),
    (moment(2), "fact_orders", "Jul-2020", 2, 0, 4),
]


def get_data_files(spark, table: str, condition: str = "true") -> set[str]:
    query = f"SELECT DISTINCT input_file_name() FROM {table} WHERE {condition}"
    return {path for (path,) in spark.sql(query).collect()}


def test_publish_overwrites_tables_with_stored_rows(spark, tmp_path, awkward_dir):
    for data_dir in (awkward_dir, write_tables(tmp_path, **STORED)):
        totals_df = warehouse_publish_star(spark, data_dir)
        for input_name, table_name in STORED_TABLES.items():
            published_df = spark.sql(f"SELECT * FROM normalized_sales.{table_name}")
            assert_rows(
                published_df,
                collect_sorted_rows(read_input(spark, data_dir, input_name)),
            )
    assert collect_sorted_rows(totals_df.filter("table_name != 'dim_location'")) == [
        ("dim_products", "Books", 1, 1, None),
        ("dim_products", "Toys", 1, 1, None),
        ("fact_orders", "Jul-2020", 2, 1, 3.0),
        ("fact_orders", "Jun-2020", 1, 1, 0.0),
    ]


@pytest.mark.parametrize(
    "warehouse", [Warehouse(), Warehouse("orc", {"compression": "zlib"})]
)
def test_incremental_load_writes_only_changed_data(spark, tmp_path, warehouse):
    database = scratch_database(spark)
    fact_table, product_table = (
        f"{database}.{name}_{warehouse.format}"
        for name in ("fact_orders", "dim_products")
    )
    warehouse_publish_star(
        spark, write_tables(tmp_path / "stored", **STORED), database, warehouse
    )
    old_fact_files = get_data_files(spark, fact_table)
    books_files = get_data_files(spark, product_table, "category = 'Books'")

    feed_dir = write_tables(tmp_path / "feed", cleaned_feed=LOAD_ROWS)
    for _ in range(2):
        assert_rows(
            warehouse_apply_changes(spark, feed_dir, database, warehouse),
            EXPECTED_CHANGES,
        )
    assert old_fact_files < get_data_files(
        spark, fact_table
    ) and books_files < get_data_files(spark, product_table)
    suffix = f"{warehouse.options.get('compression', '')}.{warehouse.format}"
    assert all(path.endswith(suffix) for path in get_data_files(spark, fact_table))
    july_df = spark.table(f"{database}.fact_orders").filter("month = 'Jul-2020'")
    assert re.search(r"PartitionFilters: \[.*= Jul-2020\)", get_query_plan(july_df))
    assert july_df.count() == 4


def test_backlog_scans_feed_and_fact_table_only_once(spark, tmp_path):
    feed = LOAD_ROWS + [BASE_ROW | {"loaded_at": moment(3), "sku": "newer"}]
    with written_plans() as plans:
        warehouse_apply_changes(
            spark, write_tables(tmp_path, cleaned_feed=feed, **STORED)
        )

    def count_scans(path: str) -> int:
        return len(re.findall(rf"FileScan .*Location: .*{path}", "\n".join(plans)))

    assert count_scans("/cleaned_feed.parquet") == 1
    assert count_scans("/fact_orders/data/") == 1
    # Four scans per load: change detection, the rewrite, and both sides of the before/after diff.
    assert count_scans("/dim_products/data/") == 2 * 4


def test_edge_case_change_counts_are_exact_and_hot_keys_are_detected_once(
    spark, tmp_path, as_if_large, monkeypatch
):
    def make_product_version(item_id: int | None, sku: str, **overrides) -> dict:
        return {
            "item_id": item_id,
            "sku": sku,
            "category": "Toys",
            "valid_from": moment(1),
        } | overrides

    first_ts = moment(2)
    second_ts = moment(2) + timedelta(microseconds=1)
    products = [
        *[make_product_version(1, "twice")] * 2,
        make_product_version(2, "begins with the load", valid_from=first_ts),
        make_product_version(3, "ended with the load", valid_to=second_ts),
        make_product_version(4, "has no start", valid_from=None, category=""),
        make_product_version(None, "has no key"),
    ]
    months = [None, "", "x" * 300]
    feed = [
        BASE_ROW | {"item_id": n, "month": month} for n, month in enumerate(months)
    ] * 2 + [
        BASE_ROW
        | {
            "loaded_at": second_ts,
            "item_id": item_id,
            "category": category,
            "month": month,
        }
        for item_id, category, month in zip([1, 4, None], [None, "", "Toys"], months)
    ]
    orders = [{"month": month} for month in months[1:]]
    data_dir = write_tables(
        tmp_path, cleaned_feed=feed, stored_products=products, stored_orders=orders
    )
    calls = []
    original_find_hot_keys = skew.find_hot_keys
    monkeypatch.setattr(
        skew,
        "find_hot_keys",
        lambda *args: calls.append(args) or original_find_hot_keys(*args),
    )
    database = scratch_database(spark)
    changes_df = warehouse_apply_changes(spark, data_dir, database)
    assert len({id(df) for df, keys in calls if keys == ["item_id"]}) == 1

    expected = []
    for name, table in PublishedStar(spark, database).star.tables.items():
        snapshots = [
            table.read_before(load_step(loaded_at))
            for loaded_at in (first_ts, second_ts)
        ] + [table.read()]
        snapshots = [Counter(df.collect()) for df in snapshots]
        for loaded_at, old, new in zip((first_ts, second_ts), snapshots, snapshots[1:]):
            added, removed, totals = (
                Counter(row[table.partition_by] for row in row_counts.elements())
                for row_counts in (new - old, old - new, new)
            )
            expected += [
                (loaded_at, name, v, added[v], removed[v], totals[v])
                for v in added | removed
            ]
    assert (second_ts, "fact_orders", months[2], 1, 0, 4) in expected
    assert_rows(changes_df, expected)


def test_reapplies_loads_discarded_by_republishing(spark, tmp_path):
    database = scratch_database(spark)
    data_dir = write_tables(tmp_path, cleaned_feed=LOAD_ROWS, **STORED)
    warehouse_apply_changes(spark, data_dir, database)
    warehouse_publish_star(spark, data_dir, database)
    assert spark.table(f"{database}.fact_orders").count() == 3
    assert_rows(warehouse_apply_changes(spark, data_dir, database), EXPECTED_CHANGES)
    assert spark.table(f"{database}.fact_orders").count() == 5


def test_changes_match_full_diff_after_crash_recovery(spark, awkward_dir):
    database, results = scratch_database(spark), []
    assert run_with_crashes(
        lambda: results.append(warehouse_apply_changes(spark, awkward_dir, database))
    )
    expected, final_tables = [], {}
    for loaded_at, name, before, after in replay_star_loads(awkward_dir):
        final_tables[name] = after
        old, new = (
            Counter(
                (row[STAR_LAYOUTS[name].partition_by], repr(row))
                for row in table.to_pylist()
            )
            for table in (before.select(after.column_names), after)
        )
        added, removed, totals = (
            Counter(partition for partition, _ in row_counts.elements())
            for row_counts in (new - old, old - new, new)
        )
        for partition in added | removed:
            partition_str = (
                partition.isoformat() if isinstance(partition, date) else partition
            )
            expected.append(
                (
                    loaded_at,
                    name,
                    partition_str,
                    added[partition],
                    removed[partition],
                    totals[partition],
                )
            )
    assert_rows(results[0], expected)
    for name, table in final_tables.items():
        assert_rows(spark.table(f"{database}.{name}"), collect_sorted_rows(table))

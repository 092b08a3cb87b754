"""Test star schema loads: backlog processing, crash recovery and idempotency."""

import re
from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    data_dir,
    day,
    make_input_df,
    moment,
    get_query_plan,
    collect_sorted_rows,
    run_with_crashes,
    replay_star_loads,
    write_tables,
)
from tillstar.functions.dates import timestamp_ntz_literal
from tillstar.plans.fact_loads import compact, compact_fact, load_fact_orders
from tillstar.plans.incremental import apply_pending_loads, star_incremental_load
from tillstar.plans.sales_job import sales_job_merge
from tillstar.plans.star import Star, star_full_refresh, bootstrap_star
from tillstar.registry import all_jobs
from tillstar.sources.inputs import STORED_TABLES, read_input
from tillstar.sources.sinks import Warehouse, scratch_database


def assert_matches_sequential_loads(star: Star, input_dir: str) -> None:
    """Assert that the tables and ledger match running each table's load SQL once per load."""
    expected_ledger, expected_tables = [], {}
    for loaded_at, name, _, rows in replay_star_loads(input_dir):
        open_version_count = (
            rows["valid_to"].null_count if "valid_to" in rows.column_names else None
        )
        expected_ledger.append((loaded_at, name, len(rows), open_version_count))
        expected_tables[name] = rows
    assert_rows(star.ledger.read(), expected_ledger)
    for name, table in star.tables.items():
        assert_rows(table.read(), collect_sorted_rows(expected_tables[name]))


def test_single_pass_backlog_matches_sequential_loads_and_is_idempotent(
    spark, tmp_path
):
    input_dir = data_dir("sf0.001")
    star_incremental_load(spark, input_dir, str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    star_incremental_load(spark, input_dir, str(tmp_path))
    assert set(tmp_path.rglob("*")) == files_before
    assert_matches_sequential_loads(Star(spark, str(tmp_path)), input_dir)


def test_recovers_from_crashes_between_table_writes_when_new_load_arrives(
    spark, awkward_dir
):
    star = bootstrap_star(spark, awkward_dir)
    feed_df = read_input(spark, awkward_dir, "cleaned_feed")
    initial_feeds = iter([feed_df.filter("year(loaded_at) = 2020")])
    assert (
        run_with_crashes(
            lambda: apply_pending_loads(
                Star(spark, star.path), next(initial_feeds, feed_df)
            )
        )
        >= 3
    )
    assert_matches_sequential_loads(star, awkward_dir)


def test_rejects_out_of_order_load(spark, tmp_path):
    star = Star(spark, str(tmp_path))
    feed_df = make_input_df(
        spark, "cleaned_feed", *({"loaded_at": moment(day)} for day in (1, 2, 3))
    )
    assert apply_pending_loads(
        star, feed_df.filter("row_id > 0"), loads_per_pass=1
    ) == [moment(2), moment(3)]
    with pytest.raises(ValueError, match="newer loaded_at"):
        apply_pending_loads(star, feed_df)
    assert star.facts.read().count() == 2


def test_applies_only_newer_loads_after_full_refresh(spark, tmp_path):
    star = Star(spark, str(tmp_path / "star"))
    feed_df = make_input_df(
        spark, "cleaned_feed", *({"loaded_at": moment(day)} for day in (1, 2, 3))
    )
    feed_df.filter("row_id < 2").write.parquet(str(tmp_path / "cleaned_feed.parquet"))
    star_full_refresh(spark, str(tmp_path), star.path)
    assert apply_pending_loads(star, feed_df) == [moment(3)]
    assert star.facts.read().count() == 3


def test_rebuild_discards_existing_rows(spark, tmp_path):
    star = Star(spark, str(tmp_path))
    for key in (1, 2):
        row = {
            "customer_id": key,
            "item_id": key,
            "zip": str(key),
            "order_date": day(key),
        }
        star.rebuild(
            make_input_df(spark, "cleaned_feed", row),
            timestamp_ntz_literal(moment(key)),
        )
    assert [table.read().count() for table in star.tables.values()] == [1] * 5
    assert collect_sorted_rows(star.products.read()) == [(2, "", "", moment(2), None)]


def test_fact_table_is_not_written_if_dimension_write_fails(
    spark, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    star = Star(spark, str(tmp_path))
    monkeypatch.setattr(star.dates, "restart", raise_disk_full)
    with pytest.raises(OSError):
        star.rebuild(
            make_input_df(spark, "cleaned_feed", {}), timestamp_ntz_literal(moment(1))
        )
    assert star.facts.is_new()


def test_loads_are_reapplied_after_full_refresh_but_not_after_compaction(
    spark, tmp_path
):
    feed_rows = [{"loaded_at": moment(day), "order_id": day} for day in (1, 2, 3, 3)]
    all_loads_dir = write_tables(tmp_path / "all", cleaned_feed=feed_rows)
    star = Star(spark, str(tmp_path / "star"))
    star_incremental_load(spark, all_loads_dir, star.path)
    star_full_refresh(
        spark, write_tables(tmp_path / "first", cleaned_feed=feed_rows[:1]), star.path
    )
    row_counts_df = star_incremental_load(spark, all_loads_dir, star.path)
    assert collect_sorted_rows(row_counts_df, "loaded_at", "table_name") == [
        (moment(day), name) for day in (2, 3) for name in sorted(star.tables)
    ]
    assert collect_sorted_rows(star.facts.read(), "order_id") == [
        (1,),
        (2,),
        (3,),
        (3,),
    ]
    compact_fact(spark, all_loads_dir, output_dir=star.path)
    star_incremental_load(spark, all_loads_dir, star.path)
    assert collect_sorted_rows(star.facts.read(), "order_id") == [(1,), (2,), (3,)]


def test_fact_row_count_increments_from_ledger_unless_another_job_wrote(
    spark, tmp_path
):
    star = Star(spark, str(tmp_path))
    feed_df = make_input_df(
        spark, "cleaned_feed", *({"loaded_at": moment(day)} for day in (1, 1, 2, 3))
    )
    apply_pending_loads(star, feed_df.filter("row_id < 2"))
    compact(star.facts.read(), star.facts)
    apply_pending_loads(star, feed_df.filter("row_id < 3"))
    for path in tmp_path.glob("fact_orders/**/*.parquet"):
        path.write_text("unreadable on purpose")
    apply_pending_loads(star, feed_df)
    row_counts_df = star.sizes_per_load().filter("table_name = 'fact_orders'")
    assert [
        count
        for _, count in collect_sorted_rows(row_counts_df, "loaded_at", "row_count")
    ] == [2, 2, 3]


def test_sales_job_merge_is_idempotent(spark, tmp_path):
    first_run_rows = collect_sorted_rows(
        sales_job_merge(spark, data_dir("sf0.001"), str(tmp_path))
    )
    assert_rows(
        sales_job_merge(spark, data_dir("sf0.001"), str(tmp_path)), first_run_rows
    )


@pytest.mark.parametrize(
    "name, column",
    [
        ("load_dim_customers", "email"),
        ("scd2_customers_full_snapshot", "email"),
        ("load_dim_products", "sku"),
        ("scd2_products_replay", "sku"),
    ],
)
def test_scd2_loads_keep_history_and_clean_up_staging(spark, tmp_path, name, column):
    def write_feed(load_day: int) -> str:
        changed_row = {"customer_id": 1, "item_id": 1, column: str(load_day)}
        unchanged_row = {
            "customer_id": 2,
            "item_id": 2,
            "customer_since": day(1),
            "category": "other",
        }
        rows = [
            row | {"loaded_at": moment(load_day)}
            for row in (changed_row, unchanged_row)
        ]
        return write_tables(tmp_path / str(load_day), cleaned_feed=rows)

    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    load_job = all_jobs()[name]
    staged_before = set(scratch_dir.glob("*/stage-*")) | set(
        scratch_dir.glob("*/temporary-*")
    )
    initial_df = load_job(spark, write_feed(1), str(tmp_path / "star"))
    for _ in range(2):
        updated_df = load_job(spark, write_feed(2), str(tmp_path / "star"))
    assert collect_sorted_rows(updated_df, column, "valid_from", "valid_to") == [
        ("", moment(1), None),
        ("1", moment(1), moment(2)),
        ("2", moment(2), None),
    ]
    assert len(set(initial_df.inputFiles()) & set(updated_df.inputFiles())) == 1
    assert (
        set(scratch_dir.glob("*/stage-*")) | set(scratch_dir.glob("*/temporary-*"))
        == staged_before
    )


def test_compaction_preserves_loaded_rows(spark, tmp_path):
    loaded_df = load_fact_orders(spark, data_dir("sf0.001"), str(tmp_path))
    compact_fact(spark, data_dir("sf0.001"), output_dir=str(tmp_path))
    assert_rows(
        Star(spark, str(tmp_path)).facts.read(),
        collect_sorted_rows(loaded_df.distinct()),
    )


def test_published_star_reflects_merge_and_prunes_month_partitions(spark, awkward_dir):
    star = bootstrap_star(spark, awkward_dir)
    database = scratch_database(spark)
    star.publish(Warehouse(), database)
    star.merge(read_input(spark, awkward_dir, "cleaned_feed"))
    star.publish(Warehouse(), database)
    for name, table in star.tables.items():
        assert_rows(
            spark.table(f"{database}.{name}"), collect_sorted_rows(table.read())
        )
    july_df = spark.table(f"{database}.fact_orders").filter("month = 'Jul-2020'")
    assert re.search(r"PartitionFilters: \[.*= Jul-2020\)", get_query_plan(july_df))

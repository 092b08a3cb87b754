"""Test the cleaning rules and the data mart on synthetic rows."""

import re
from datetime import date, datetime

from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_input_df,
    get_query_plan,
    collect_sorted_rows,
    write_tables,
)
from tillstar.plans.cleaning import (
    CleaningCounts,
    clean,
    clean_sales_filter_first,
    validate_and_clean,
    cast_and_flag_failures,
    select_columns_through,
    publish_cleaned,
)
from tillstar.plans.mart import (
    build_mart,
    aggregate_mart,
    mart_table,
    monthly_mart,
    refresh_months,
)
from tillstar.quality.profile import with_inferred_types
from tillstar.registry import expected_sql
from tillstar.schema import CLEANED_SCHEMA
from tillstar.sources.inputs import read_input
from tillstar.sources.sinks import scratch_database

CLEANING_OUTCOME_ROWS = [
    {"order_id": "1"},
    {"order_id": "1"},
    {"order_id": "1", "status": "later"},
    {"order_id": "2", "price": None},
    {"order_id": "3", "qty_ordered": "  "},
    {"order_id": "4-1"},
    {"order_id": "5", "total": "15.000002"},
    {"order_id": "6", "total": "15.0000004"},
]


def test_higher_tolerance_accepts_more_totals(spark):
    raw_df = make_input_df(spark, "raw_sales", *CLEANING_OUTCOME_ROWS)
    assert collect_sorted_rows(clean(raw_df, tolerance=0.01), "order_id") == [
        (1,),
        (5,),
        (6,),
    ]


def test_infers_narrowest_type_for_each_raw_column(spark):
    first = {"year": " 2020 ", "ref_num": "1", "age": "1", "zip": "1"}
    second = {"year": " ", "ref_num": "3000000000", "age": ".5", "zip": "NaN"}
    typed_df = with_inferred_types(
        make_input_df(spark, "raw_sales", first, second).select(*first)
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
    ]
    assert collect_sorted_rows(typed_df) == [
        (None, 3000000000, 0.5, "NaN"),
        (2020, 1, 1.0, "1"),
    ]


def test_clean_casts_derives_and_normalizes_columns(spark):
    raw_df = make_input_df(
        spark,
        "raw_sales",
        {"order_id": "12.7", "state": " qa ", "zip": "01234", "cust_id": "guest"},
        {"order_id": "13", "order_date": "2/30/2021", "price": "0"},
    )
    cleaned_df = clean(raw_df)
    assert cleaned_df.dtypes == spark.createDataFrame([], CLEANED_SCHEMA).dtypes
    columns = ["order_id", "order_date", "free_products", "state", "zip", "customer_id"]
    assert collect_sorted_rows(cleaned_df, *columns) == [
        (12, date(2020, 10, 1), 1.0, "QA", "01234", None),
        (13, None, None, "", "", None),
    ]


def test_invalid_duplicate_replaces_valid_row_unless_validation_runs_first(spark):
    raw_df = make_input_df(spark, "raw_sales", {"price": None}, {})
    assert clean(raw_df).isEmpty()
    assert collect_sorted_rows(validate_and_clean(raw_df), "unit_price") == [(10.0,)]


def get_shuffle_keys(df) -> list[list[str]]:
    shuffles = re.findall(r"hashpartitioning\((.*?)\)", get_query_plan(df))
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_order_lines_are_shuffled_once_by_order_id(spark, tmp_path):
    cleaned_df = clean_sales_filter_first(
        spark, write_tables(tmp_path, raw_sales=CLEANING_OUTCOME_ROWS)
    )
    assert get_shuffle_keys(cleaned_df) == [["order_id"]]
    assert re.search(
        r"Exchange\nInput .*user_name#\d+, item_id#", get_query_plan(cleaned_df)
    )
    assert collect_sorted_rows(cleaned_df, "order_id") == [(1,), (6,)]


def test_skewed_order_is_shuffled_by_item_and_edge_cases_deduplicate_correctly(
    spark, tmp_path, as_if_large
):
    keys = [(order, "7") for order in ("12", "12.0", " 12", "", None)] + [
        ("12", None),
        ("12", ""),
    ]
    keys += [("3", str(item % 20)) for item in range(60)]
    variants = [
        {"sku": "", "zip": None},
        {"sku": None, "zip": "2"},
        {"sku": None, "price": None},
    ]
    rows = [
        {"order_id": order, "item_id": item} | variant
        for order, item in keys
        for variant in variants
    ]
    folder = write_tables(tmp_path, raw_sales=rows)
    cleaned_df = clean_sales_filter_first(spark, folder)
    assert get_shuffle_keys(cleaned_df) == [["order_id"], ["order_id", "item_id"]]
    assert "row_number(), 1, Partial" in get_query_plan(cleaned_df)
    assert collect_sorted_rows(cleaned_df, "zip") == [("2",)] * 23
    assert_matches_sql(cleaned_df, expected_sql(clean_sales_filter_first), folder)


def test_flags_cast_failures_but_not_blank_values(spark):
    raw_df = make_input_df(
        spark,
        "raw_sales",
        {"price": "9,99", "age": "two", "year": " ", "cust_id": None},
    )
    assert collect_sorted_rows(cast_and_flag_failures(raw_df), "failed_columns") == [
        ("age,unit_price",)
    ]


def test_deduplication_is_independent_of_row_order_and_trailing_columns(
    spark, awkward_dir
):
    raw_df = read_input(spark, awkward_dir, "raw_sales")
    expected = clean(raw_df).toArrow()
    assert_rows(clean(raw_df.repartition(7)), collect_sorted_rows(expected))
    pruned_df = clean(select_columns_through(raw_df, "category"))
    assert_rows(pruned_df, collect_sorted_rows(expected, *pruned_df.columns))


def test_publish_overwrites_folder_and_table_and_reports_counts(spark, tmp_path):
    folder = str(tmp_path / "cleaned")
    table = f"{scratch_database(spark)}.cleaned"
    publish_cleaned(
        make_input_df(spark, "raw_sales", {"order_id": "99"}), folder, table
    )
    _, counts = publish_cleaned(
        make_input_df(spark, "raw_sales", *CLEANING_OUTCOME_ROWS), folder, table
    )
    assert counts == CleaningCounts(
        null_order_ids=1, rows_with_order_id=3, cleaned_rows=2
    )
    assert collect_sorted_rows(spark.read.parquet(folder)) == collect_sorted_rows(
        spark.table(table)
    )
    assert collect_sorted_rows(spark.table(table), "order_id") == [(1,), (6,)]


def test_mart_groups_by_order_month_and_counts_distinct_orders(spark):
    line = {"order_date": date(2020, 7, 9), "month": "Jan-1999", "total_amount": 0.0025}
    feed_df = make_input_df(
        spark,
        "cleaned_feed",
        line | {"quantity": 1.0},
        line | {"quantity": 1.01},
        {"order_id": 2},
    )
    assert collect_sorted_rows(build_mart(feed_df)) == [
        ("", "", None, 1, 0.0, None, None),
        ("", "", datetime(2020, 7, 1), 1, 0.01, 1.01, None),
    ]


def test_cleaned_view_order_counts_match_mart(spark, awkward_dir):
    mart_df = monthly_mart(spark, awkward_dir)
    sql_df = spark.sql(
        """SELECT category, payment_method, count(DISTINCT order_id) FROM cleaned_sales
           GROUP BY category, payment_method, trunc(order_date, 'month')"""
    )
    assert collect_sorted_rows(sql_df) == collect_sorted_rows(
        mart_df, "category", "payment_method", "orders_count"
    )


def test_mart_refresh_rewrites_only_affected_month_partitions(spark, tmp_path):
    june = {"order_date": date(2020, 6, 9)}
    july = {"order_date": date(2020, 7, 9)}
    feed_df = make_input_df(
        spark, "cleaned_feed", june, july, july, july | {"order_id": 2}
    )
    mart = mart_table(spark, str(tmp_path))
    mart.overwrite(aggregate_mart(feed_df.filter("row_id < 2")))
    june_files = mart.read([date(2020, 6, 1)]).inputFiles()
    assert refresh_months(mart, feed_df, feed_df.filter("row_id >= 2")) == {
        date(2020, 7, 1)
    }
    assert set(june_files) < set(mart.read().inputFiles())
    assert collect_sorted_rows(mart.read(), "orders_count") == [(1,), (2,)]

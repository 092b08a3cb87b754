"""Test reports and quality checks on small synthetic datasets against hand-computed results."""

import math
from datetime import date

import pytest

from tests.support import assert_rows, day, make_input_df, moment, collect_sorted_rows
from tillstar.models.discounts import fit_discount_response
from tillstar.models.identity import cluster_linked_accounts
from tillstar.quality import bridge, feed
from tillstar.reports import dashboard
from tillstar.reports import products as by_product

JUNE, JULY, AUGUST = (day(1, month) for month in (6, 7, 8))


@pytest.fixture
def table(spark):
    """Return a factory for input DataFrames, given space-separated column names and row tuples."""

    def build_df(name: str, columns: str, *rows: tuple):
        return make_input_df(
            spark, name, *(dict(zip(columns.split(), row)) for row in rows)
        )

    return build_df


@pytest.fixture
def facts(table):
    """Order 1 spans two categories, order 2 has a duplicate line, order 4 has only an amount."""
    return table(
        "stored_orders",
        "order_id order_date customer_id item_id payment_method status total_amount",
        (1, day(30, 6), 1, 1, "card", "complete", 10.0),
        (1, day(30, 6), 1, 2, "card", "canceled", 20.0),
        (2, day(1), 1, 1, "Card", "refunded", 15.0),
        (2, day(1), 1, 1, "Card", "refunded", 15.0),
        (3, day(1), 2, 3, "card", "Complete", 30.0),
        (4, None, None, None, "", "", 10.0),
    )


@pytest.fixture
def products(table):
    """Item 1 has two open SCD2 versions; item 3 has one open and one closed version."""
    return table(
        "stored_products",
        "item_id sku category valid_from valid_to",
        (1, "old", "Books", moment(1, 1), None),
        (1, "a", "Toys", moment(1, 2), None),
        (2, "b", "", moment(1, 1), None),
        (3, "c", "Toys", moment(1, 1), None),
        (3, "gone", "Books", moment(1, 2), moment(1, 3)),
    )


@pytest.fixture
def customers(table):
    """Customer 1 changes zip at midnight on July 1; customer 3 has no orders and an unknown zip."""
    return table(
        "stored_customers",
        "customer_id full_name gender age zip customer_since valid_from valid_to",
        (1, "A", "F", 19.0, "2", day(9, 6), moment(1, 6), moment(1)),
        (1, "A", "F", 29.9, "1", day(9, 6), moment(1), None),
        (2, "B", "", 120.0, "2", day(31), moment(1, hour=1), None),
        (3, "C", "M", 40.0, "9", day(30, 6), moment(2, 6), None),
    )


@pytest.fixture
def locations(table):
    return table(
        "stored_locations", "zip region state", ("1", "West", "CA"), ("2", "West", "OR")
    )


def test_monthly_trend(facts, table):
    prior_year_df = table(
        "stored_orders", "order_id order_date total_amount", (9, date(2019, 7, 31), 5)
    )
    assert_rows(
        dashboard.monthly_trend(facts.union(prior_year_df)),
        [
            (date(2019, 7, 1), 5, 1, 0, 0, 5, None, None),
            (JUNE, 30, 1, 1, 1, 30, None, None),
            (JULY, 60, 2, 2, 1, 30, 30, 5),
        ],
    )


def test_filters_match_exact_strings_and_current_categories(facts, products):
    trend_df = dashboard.filtered_trend(facts, products, ["Toys", "Books"], ["card"])
    assert_rows(trend_df, [(JUNE, 1, 1, 10), (JULY, 1, 1, 30)])


def test_sales_cube_counts_distinct_orders_per_level_and_keeps_null_groups(
    facts, products
):
    cube_df = dashboard.sales_cube(facts, products)
    assert_rows(
        cube_df.filter("rollup_mask IN (3, 6, 7)"),
        [
            (3, "Toys", None, None, 4, 3, 70),
            (3, "", None, None, 1, 1, 20),
            (3, None, None, None, 1, 1, 10),
            (6, None, None, JUNE, 2, 1, 30),
            (6, None, None, JULY, 3, 2, 60),
            (6, None, None, None, 1, 1, 10),
            (7, None, None, None, 6, 4, 100),
        ],
    )
    assert cube_df.count() == 5 + 4 + 4 + 3 + 4 + 3 + 3 + 1


def test_demographics(facts, customers):
    assert_rows(
        dashboard.demographics(facts, customers),
        [
            ("F", 20, 1, 2, 60, 0.6),
            ("", None, 1, 1, 30, 0.3),
            (None, None, 0, 1, 10, 0.1),
        ],
    )


def test_geography_counts_multi_state_order_once(facts, customers, locations, table):
    other_state_df = table(
        "stored_orders", "order_id customer_id total_amount", (1, 2, 5.0)
    )
    assert_rows(
        dashboard.geography(facts.union(other_state_df), customers, locations),
        [
            ("state", "West", "CA", 1, 2, 60),
            ("state", "West", "OR", 1, 2, 35),
            ("state", None, None, 0, 1, 10),
            ("region", "West", None, 2, 3, 95),
            ("region", None, None, 0, 1, 10),
            ("total", None, None, 2, 4, 105),
        ],
    )


def test_calendar_sales_groups_unmatched_dates_with_null_dates(facts, table):
    columns = "date year quarter day_of_week is_weekend"
    dates_df = table("stored_dates", columns, (day(1), 2020, "Q3", "Wednesday", False))
    assert_rows(
        dashboard.calendar_sales(facts, dates_df),
        [
            (2020, "Q3", "Wednesday", False, 1, 2, 60, 60),
            (None, None, None, None, 1, 2, 40, 40),
        ],
    )


def test_status_split(facts):
    assert_rows(
        dashboard.status_split(facts),
        [
            (JUNE, "card", 2, 10, 20, 0, 0, 0.5),
            (JULY, "Card", 2, 0, 0, 30, 0, 0),
            (JULY, "card", 1, 0, 0, 0, 30, 0),
            (None, "", 1, 0, 0, 0, 10, 0),
        ],
    )


def test_discount_bands_round_up_and_gifts_exclude_floating_point_noise(
    table, products
):
    lines_df = table(
        "stored_orders",
        "item_id discount_percent discount_amount total_amount free_products unit_price",
        (1, 0.0, 0.0, 9.0, 1e-6, 3.0),
        (1, 0.1, 1.0, 8.0, 2.0, 3.0),
        (1, 10.0, 2.0, 7.0, 1.0, None),
        (9, 100.5, 4.0, 6.0, math.inf, 3.0),
    )
    assert_rows(
        dashboard.discounts_and_gifts(lines_df, products),
        [
            ("Toys", 0, 1, 0, 9, 0, 0, 0),
            ("Toys", 10, 2, 3, 15, 2, 3, 6),
            (None, None, 1, 4, 6, 0, 0, 0),
        ],
    )


def test_tied_products_rank_by_id(facts, products):
    assert_rows(
        by_product.top_products(facts, products, top=1),
        [
            (JUNE, "Toys", 1, 1, "a", 10, 1),
            (JUNE, "", 1, 2, "b", 20, 1),
            (JULY, "Toys", 1, 1, "a", 30, 1),
        ],
    )


def test_abc_class_thresholds_are_inclusive(table):
    sales = [(1, 0.8), (2, 0.15), (4, 0.025), (3, 0.025), (5, 0.0), (None, 7.0)]
    assert_rows(
        by_product.abc_classes(table("stored_orders", "item_id total_amount", *sales)),
        [
            (1, 0.8, 1, 0.8, "A"),
            (2, 0.15, 2, 0.95, "B"),
            (3, 0.025, 3, 0.975, "C"),
            (4, 0.025, 4, 1, "C"),
        ],
    )


def test_price_periods_use_most_frequent_price_and_lowest_on_ties(table):
    sales = [
        (1, 5.0),
        (1, 5.0),
        (1, 2.0),
        (4, 5.0),
        (4, 9.0),
        (5, 0.0),
        (6, 7.0),
        (8, 5.0),
    ]
    lines = ((1, day(day_of_month), price) for day_of_month, price in sales)
    assert_rows(
        by_product.price_periods(
            table("stored_orders", "item_id order_date unit_price", *lines)
        ),
        [
            (1, day(1), day(4), 2, 5, None),
            (1, day(6), day(6), 1, 7, 5),
            (1, day(8), day(8), 1, 5, 7),
        ],
    )


def test_running_revenue_uses_seven_day_window_and_resets_ytd(table, products):
    sales = [(date(2019, 12, 31), 5.0), (day(7, 1), 1.0)]
    revenue_df = by_product.running_revenue(
        table("stored_orders", "order_date total_amount", *sales), products
    )
    zero_sales_rows = [
        (None, day(day_of_month, 1), 0, 5, 0) for day_of_month in range(1, 7)
    ]
    assert_rows(
        revenue_df,
        [(None, sales[0][0], 5, 5, 5), *zero_sales_rows, (None, day(7, 1), 1, 1, 1)],
    )


def test_attribute_conflicts(table):
    rows = [
        (1, "b"),
        (1, "B"),
        (1, "B"),
        (1, "b"),
        (1, ""),
        (2, "x"),
        (None, "y"),
        (None, "z"),
    ]
    conflicts_df = feed.find_attribute_conflicts(
        table("cleaned_feed", "item_id sku", *rows)
    )
    assert_rows(conflicts_df, [("dim_products", "1", "sku", 3, 5, "B", "")])


def test_redelivery_requires_later_load_and_thirty_day_delay_is_not_late(table):
    feed_df = table(
        "cleaned_feed",
        "order_id order_date loaded_at total_amount",
        (1, day(1), moment(31, hour=23), 1.0),
        (1, day(1), moment(31, hour=23), 1.0),
        (1, day(1), moment(1, 8), 1.0),
        (2, None, moment(1, 8), 4.0),
    )
    assert_rows(
        feed.arrival_delays(feed_df),
        [
            (moment(31, hour=23), JULY, 2, 2, 0, 0, 30),
            (moment(1, 8), JULY, 1, 1, 1, 1, 31),
            (moment(1, 8), None, 1, 4, 0, 0, None),
        ],
    )


def test_line_is_unchanged_if_any_stored_row_matches_latest_feed_row(table):
    columns = "order_id total_amount"
    feed_df = table("cleaned_feed", columns, (1, 9.0), (1, 2.0), (2, 0.3), (3, 5.0))
    stored_df = table("stored_orders", columns, (1, 2.0), (1, 3.0), (2, 0.1), (4, 1.0))
    assert_rows(
        feed.diff_against_facts(feed_df, stored_df),
        [
            (1, None, 2, "unchanged", -3),
            (2, None, 1, "changed", 0.2),
            (3, None, 0, "new", 5),
        ],
    )


def test_discount_regression_requires_two_distinct_rates(table, products):
    sales = [
        (1, 0, 1),
        (1, 0, 3),
        (3, 100, 6),
        (3, 100, 8),
        (1, 101, 9),
        (1, 50, 0),
        (2, 5, 1),
    ]
    lines_df = table("stored_orders", "item_id discount_percent quantity", *sales)
    fitted_df = fit_discount_response(lines_df, products)
    assert_rows(fitted_df, [("Toys", 4, 2, 0.05, 1), ("", 1, None, None, None)])


def test_account_linking_uses_all_versions_and_ignores_placeholders(table):
    accounts_df = table(
        "stored_customers",
        "customer_id email phone social_security_number",
        (1, "A@example.com", "", ""),
        (2, "a@example.com", "", ""),
        (2, "", "555-0100", ""),
        (3, "", "555-0100", ""),
        (4, "", "000-000-0000", "555-0100"),
        (5, " a@example.com", "000-000-0000", ""),
    )
    assert_rows(
        cluster_linked_accounts(accounts_df),
        zip(range(1, 6), [1, 1, 1, 4, 5], [3, 3, 3, 1, 1]),
    )


def test_revenue_bridge_reassigns_lines_to_latest_item_category(table):
    lines_df = table(
        "cleaned_feed",
        "item_id order_date category total_amount",
        (1, day(30, 6), "toys", 0.1),
        (1, day(30, 6), "toys", 0.2),
        (2, day(30, 6), "Toys", 5.0),
        (None, day(1), "", 7.0),
        (1, None, "Toys", -2.0),
    )
    assert collect_sorted_rows(bridge.revenue_bridge(lines_df)) == [
        (None, "Toys", -2.0, 0, 0.0, 0, 0.0, -2.0),
        (JUNE, "Toys", 5.0, 0, 0.0, 2, 0.3, 5.3),
        (JUNE, "toys", 0.3, 2, 0.3, 0, 0.0, 0.0),
        (JULY, None, 0.0, 0, 0.0, 1, 7.0, 7.0),
        (JULY, "", 7.0, 1, 7.0, 0, 0.0, 0.0),
    ]

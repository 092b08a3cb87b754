"""Dashboard aggregates, computed from the fact table for exact distinct counts at each level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tillstar.functions.dates import order_month
from tillstar.operators.skew import lookup
from tillstar.operators.subtotals import distinct_subtotals
from tillstar.operators.versions import current_versions
from tillstar.registry import job
from tillstar.reports.joins import (
    with_calendar,
    with_customer,
    with_place,
    with_product,
)
from tillstar.reports.measures import customers_count, line_count, orders_count, revenue
from tillstar.sources.inputs import read_input, read_stored
from tillstar.sources.scratch import checkpoint

# Default dashboard filters.
DEFAULT_CATEGORIES = ("Phones & Gadgets", "Audio/Video", "Café Supplies")
DEFAULT_PAYMENT_METHODS = ("card", "wallet")

# Statuses that get their own revenue column.
REPORTED_STATUSES = ("complete", "canceled", "refunded")

# Free quantities at or below this threshold are rounding errors, not gifts.
GIFT_THRESHOLD = 1e-6


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Compute monthly revenue, orders and customers, with prior-month and prior-year revenue."""
    dated_facts = facts.filter("order_date IS NOT NULL")
    sales = dated_facts.groupBy(order_month()).agg(revenue(), orders_count())
    customer_counts = (
        dated_facts.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.expr("collect_set(trunc(order_date, 'month')) AS months"))
        .selectExpr(
            "explode(months) AS order_month", "array_min(months) AS first_month"
        )
        .groupBy("order_month")
        .agg(
            F.expr("count(*) AS buyers"),
            F.expr("count_if(order_month = first_month) AS new"),
        )
    )
    # Copy each month's row forward by 1 and 12 months to populate the lagged revenue columns.
    return (
        sales.join(customer_counts, "order_month", "left")
        .selectExpr("*", "explode(array(0, 1, 12)) AS lag")
        .groupBy(F.expr("add_months(order_month, lag) AS order_month"))
        .agg(
            F.expr("max(if(lag = 0, revenue, NULL)) AS revenue"),
            F.expr("max(if(lag = 0, orders_count, NULL)) AS orders_count"),
            F.expr("max(if(lag = 0, coalesce(buyers, 0), NULL)) AS customers_count"),
            F.expr("max(if(lag = 0, coalesce(new, 0), NULL)) AS new_customers"),
            F.expr("max(if(lag = 0, revenue / orders_count, NULL)) AS avg_order_value"),
            F.expr("max(if(lag = 1, revenue, NULL)) AS previous_month_revenue"),
            F.expr("max(if(lag = 12, revenue, NULL)) AS previous_year_revenue"),
        )
        .filter("orders_count IS NOT NULL")
    )


def filtered_trend(
    facts: DataFrame,
    products: DataFrame,
    categories: Sequence[str],
    payment_methods: Sequence[str],
) -> DataFrame:
    """Compute monthly lines, orders and revenue for the given categories and payment methods."""
    current_products = current_versions(products, "item_id", ["category"])
    items = current_products.filter(col("category").isin(list(categories))).select(
        "item_id"
    )
    lines = facts.filter(col("payment_method").isin(list(payment_methods))).select(
        "order_id", "item_id", order_month(), "total_amount"
    )
    filtered_lines = lookup(lines, items, ["item_id"], "semi")
    return filtered_lines.groupBy("order_month").agg(
        line_count(), orders_count(), revenue()
    )


def sales_cube(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate all eight grouping sets of category (mask 4), payment method (2) and month (1)."""
    lines = facts.select(
        "order_id", "item_id", "payment_method", order_month(), "total_amount"
    )
    dimensions = ["category", "payment_method", "order_month"]
    cube = distinct_subtotals(
        with_product(lines, products, "category"),
        dimensions,
        masks=range(8),
        entity="order_id",
        count_name="orders_count",
        sums={"line_count": lit(1), "revenue": col("total_amount")},
    )
    return cube.select(
        "rollup_mask", *dimensions, "line_count", "orders_count", "revenue"
    )


def demographics(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers, orders and revenue by gender and ten-year age band.

    Ages outside [0, 120) get a null band.
    """
    lines = facts.select("order_id", "customer_id", "total_amount")
    age_band = F.expr(
        "if(age >= 0 AND age < 120, int(age) - int(age) % 10, NULL) AS age_band"
    )
    segments = checkpoint(
        with_customer(lines, customers, "gender", "age")
        .groupBy("gender", age_band)
        .agg(customers_count(), orders_count(), revenue())
    )
    total_revenue = segments.agg(F.sum("revenue")).scalar()
    return segments.withColumn("revenue_share", try_divide("revenue", total_revenue))


def geography(
    facts: DataFrame, customers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Roll up customers, orders and revenue by state, by region and overall.

    Location comes from each customer's current zip. The fact table is aggregated by customer and
    order before the joins. Each row is then unpivoted into an order row and a customer row, so
    one pass computes both distinct counts.
    """
    geo_cols = ["region", "state"]
    levels = {0: "state", 1: "region", 3: "total"}
    orders = facts.groupBy("customer_id", "order_id").agg(revenue())
    with_zips = with_customer(orders, customers, "zip", keys_from=facts)
    with_locations = with_place(with_zips, locations, *geo_cols)
    unpivot_expr = "stack(2, true, order_id, revenue, false, customer_id, NULL) AS (is_order, id, revenue)"
    counts = distinct_subtotals(
        with_locations.selectExpr(*geo_cols, unpivot_expr),
        ["is_order", *geo_cols],
        masks=list(levels),
        entity="id",
        count_name="ids",
        sums={"revenue": col("revenue")},
    )
    default_total_row = facts.sparkSession.sql("SELECT 3 AS rollup_mask, 0 AS ids")
    level = coalesce(
        *(when(col("rollup_mask") == m, name) for m, name in levels.items())
    )
    return (
        counts.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy(level.alias("geo_level"), *geo_cols)
        .agg(
            F.expr("sum(if(is_order, 0, ids)) AS customers_count"),
            F.expr("sum(if(is_order, ids, 0)) AS orders_count"),
            F.expr("sum(revenue) AS revenue"),
        )
    )


def calendar_sales(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute selling days, orders and revenue by date dimension year, quarter and weekday."""
    calendar_cols = ["year", "quarter", "day_of_week", "is_weekend"]
    lines = facts.select("order_id", "order_date", "total_amount")
    return (
        with_calendar(lines, dates, *calendar_cols)
        .groupBy(*calendar_cols)
        .agg(
            F.expr("count(DISTINCT order_date) AS selling_days"),
            orders_count(),
            revenue(),
        )
        .selectExpr("*", "try_divide(revenue, selling_days) AS revenue_per_day")
    )


def status_split(facts: DataFrame) -> DataFrame:
    """Compute revenue by status and the line cancellation rate per month and payment method."""
    conditions = {status: f"status = '{status}'" for status in REPORTED_STATUSES}
    conditions["other"] = f"status NOT IN {REPORTED_STATUSES}"
    return facts.groupBy(order_month(), "payment_method").agg(
        line_count(),
        *(
            F.expr(f"sum(if({condition}, total_amount, 0)) AS {name}_revenue")
            for name, condition in conditions.items()
        ),
        F.expr("count_if(status = 'canceled') / count(*) AS cancel_rate"),
    )


def discounts_and_gifts(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Sum discount and free unit costs by category and discount rate, rounded up in 10% steps."""
    band = "if(discount_percent BETWEEN 0 AND 100, (ceil(discount_percent) + 9) div 10 * 10, NULL)"
    is_gift = f"free_products > {GIFT_THRESHOLD} AND free_products < double('inf')"
    measures = {
        "line_count": "1",
        "discount_total": "discount_amount",
        "revenue": "total_amount",
        "gift_lines": f"if({is_gift}, 1, 0)",
        "free_units": f"if({is_gift}, free_products, 0)",
        "gift_value": f"if({is_gift}, coalesce(free_products * unit_price, 0), 0)",
    }
    per_item = facts.groupBy("item_id", F.expr(f"int({band}) AS discount_band")).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items())
    )
    return (
        per_item.join(
            current_versions(products, "item_id", ["category"]), "item_id", "left"
        )
        .groupBy("category", "discount_band")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in measures))
    )


@job
def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue, orders and customers, with prior-month and prior-year revenue."""
    return monthly_trend(read_input(spark, data_dir, "stored_orders"))


@job
def report_filtered(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = DEFAULT_CATEGORIES,
    payment_methods: Sequence[str] = DEFAULT_PAYMENT_METHODS,
) -> DataFrame:
    """Report monthly revenue and orders for the dashboard's category and payment method filters."""
    facts, products = read_stored(spark, data_dir, "orders", "products")
    return filtered_trend(facts, products, categories, payment_methods)


@job
def report_category_payment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over category, payment method and month, with exact subtotals."""
    return sales_cube(*read_stored(spark, data_dir, "orders", "products"))


@job
def report_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers, orders and revenue by gender and ten-year age band."""
    return demographics(*read_stored(spark, data_dir, "orders", "customers"))


@job
def report_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers, orders and revenue by state, by region and overall for the map."""
    return geography(*read_stored(spark, data_dir, "orders", "customers", "locations"))


@job
def report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and orders by year, quarter and weekday."""
    return calendar_sales(*read_stored(spark, data_dir, "orders", "dates"))


@job
def report_status_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completed, canceled, refunded and other revenue by month and payment method."""
    return status_split(read_input(spark, data_dir, "stored_orders"))


@job
def report_discounts_and_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost of discounts and free units by category and discount band."""
    return discounts_and_gifts(*read_stored(spark, data_dir, "orders", "products"))

"""Reports on items and categories."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number, year

from tillstar.functions.dates import order_month
from tillstar.functions.numbers import (
    sum_amounts,
    amount,
    as_amount,
    exact_sum,
    is_positive,
)
from tillstar.operators.ordered import collapse_runs, add_window_columns
from tillstar.operators.versions import current_versions
from tillstar.registry import job
from tillstar.reports.joins import with_product
from tillstar.reports.measures import orders_count
from tillstar.sources.inputs import read_input, read_stored
from tillstar.sources.scratch import checkpoint


def top_products(facts: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """Return the top items by revenue per month and category, breaking ties by lowest item ID.

    Spark also applies the rank limit before the shuffle, so large categories are not a bottleneck.
    """
    sales = (
        facts.filter("order_date IS NOT NULL")
        .groupBy(order_month(), "item_id")
        .agg(exact_sum("total_amount").alias("revenue"), orders_count())
    )
    rank_window = Window.partitionBy("order_month", "category").orderBy(
        desc("revenue"), "item_id"
    )
    return (
        sales.join(
            current_versions(products, "item_id", ["sku", "category"]), "item_id"
        )
        .withColumn("revenue_rank", row_number().over(rank_window))
        .filter(col("revenue_rank") <= top)
        .selectExpr(
            "order_month",
            "category",
            "revenue_rank",
            "item_id",
            "sku",
            "revenue.value AS revenue",
            "orders_count",
        )
    )


def abc_classes(
    facts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items with positive revenue and assign ABC classes.

    An item's class depends on the cumulative revenue share of the items ranked above it.
    """
    items = (
        facts.filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(exact_sum("total_amount").alias("revenue"))
        .filter("revenue.value > 0")
        .withColumn("descending", expr("struct(-revenue.value, -revenue.exact)"))
    )
    parts = {part: col(f"revenue.{part}") for part in ("exact", "outsized")}
    ranked = add_window_columns(
        items,
        by=[],
        order=["descending", "item_id"],
        running={"revenue_rank": lit(1)}
        | {f"so_far_{part}": parts[part] for part in parts},
        totals={f"total_{part}": parts[part] for part in parts},
    ).withColumns(
        {
            name: amount(*(col(f"{name}_{part}") for part in parts))
            for name in ("so_far", "total")
        }
    )
    # Cast to a lower precision so that subtraction and multiplication do not lose scale.
    cumulative, current, total = (
        f"try_cast({name}.exact AS DECIMAL(32, 8))"
        for name in ("so_far", "revenue", "total")
    )

    def prior_share_below(percent: int) -> str:
        exact_expr = f"if(total.outsized = 0, ({cumulative} - {current}) * 100 < {total} * {percent}, NULL)"
        approx_expr = f"(so_far.value - revenue.value) * 100 < total.value * {percent}"
        return f"coalesce({exact_expr}, {approx_expr})"

    return ranked.selectExpr(
        "item_id",
        "revenue.value AS revenue",
        "revenue_rank",
        "so_far.value / total.value AS cumulative_share",
        f"if({prior_share_below(a_percent)}, 'A', if({prior_share_below(b_percent)}, 'B', 'C')) AS abc_class",
    )


def price_periods(facts: DataFrame) -> DataFrame:
    """Return each item's periods of consecutive selling days with the same price.

    The daily price is the most frequent unit price, with ties broken by lowest price.
    """
    daily_prices = (
        facts.dropna(subset=["item_id", "order_date"])
        .filter(is_positive("unit_price"))
        .groupBy("item_id", "order_date", "unit_price")
        .count()
        .groupBy("item_id", "order_date")
        .agg(expr("min(struct(-count, unit_price)).unit_price AS unit_price"))
    )
    return collapse_runs(
        daily_prices, "item_id", "order_date", ["unit_price"]
    ).selectExpr(
        "item_id",
        "first_day AS first_date",
        "last_day AS last_date",
        "days AS selling_days",
        "unit_price",
        "lag(unit_price) OVER (PARTITION BY item_id ORDER BY run_no) AS previous_price",
    )


def running_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily, rolling seven-day and year-to-date revenue per category and calendar day."""
    lines = facts.filter("order_date IS NOT NULL").select(
        "item_id", "order_date", "total_amount"
    )
    daily_revenue = checkpoint(
        with_product(lines, products, "category")
        .groupBy("category", "order_date")
        .agg(exact_sum("total_amount").alias("amount"))
    )
    date_spine = daily_revenue.selectExpr(
        "sequence(min(order_date), max(order_date))"
    ).scalar()
    zero_rows = (
        daily_revenue.select("category")
        .distinct()
        .withColumn("calendar", date_spine)
        .selectExpr("category", "explode(calendar) AS order_date")
        .withColumn("amount", as_amount(lit(0)))
    )
    gap_filled = daily_revenue.union(zero_rows).groupBy("category", "order_date")
    rolling_window = (
        Window.partitionBy("category").orderBy("order_date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("category", year("order_date")).orderBy(
        "order_date"
    )
    amount_col = col("amount")
    return gap_filled.agg(sum_amounts(amount_col).alias("amount")).select(
        "category",
        "order_date",
        amount_col.value.alias("revenue"),
        sum_amounts(amount_col, rolling_window).value.alias("revenue_7d"),
        sum_amounts(amount_col, ytd_window).value.alias("revenue_ytd"),
    )


@job
def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten items by revenue for each category and month."""
    return top_products(*read_stored(spark, data_dir, "orders", "products"))


@job
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by revenue and classify them as A, B or C by cumulative share."""
    return abc_classes(read_input(spark, data_dir, "stored_orders"))


@job
def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each item's price history, which the product dimension does not track."""
    return price_periods(read_input(spark, data_dir, "stored_orders"))


@job
def daily_revenue_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue per category, with seven-day and year-to-date totals."""
    return running_revenue(*read_stored(spark, data_dir, "orders", "products"))

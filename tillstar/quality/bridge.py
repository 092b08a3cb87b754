"""Reconcile revenue by category between the mart and the star schema.

The mart attributes each order line to the category on that line. The star schema stores category
only in the product dimension, so it attributes all of an item's lines to its latest category.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillstar.functions.dates import order_month
from tillstar.functions.numbers import sum_amounts, exact_sum
from tillstar.registry import job
from tillstar.sources.inputs import read_input


def revenue_bridge(feed: DataFrame) -> DataFrame:
    """Return mart revenue, reclassifications and star schema revenue per month and category.

    The feed is scanned once. Lines with a null ``item_id`` get a null category in the star schema.
    """
    item_sales = feed.groupBy("item_id", order_month(), "category").agg(
        expr("count(*) AS lines"),
        exact_sum("total_amount").alias("revenue"),
        expr("max(row_id) AS last_row"),
    )
    # Pre-aggregation leaves one row per item, month and category, so hot items do not cause skew.
    latest_category_sql = (
        "nvl2(item_id, max_by(category, last_row) OVER (PARTITION BY item_id), NULL)"
    )
    attributed_sales = item_sales.withColumn(
        "latest", expr(latest_category_sql)
    ).selectExpr(
        "order_month",
        "lines",
        "revenue",
        "category IS DISTINCT FROM latest AS moved",
        "stack(2, true, category, false, latest) AS (in_mart, category)",
    )

    def sum_revenue_if(condition: str) -> Column:
        return coalesce(
            sum_amounts(when(expr(condition), col("revenue"))).value, lit(0.0)
        )

    return attributed_sales.groupBy("order_month", "category").agg(
        sum_revenue_if("in_mart").alias("mart_revenue"),
        expr("sum(if(in_mart AND moved, lines, 0)) AS lines_out"),
        sum_revenue_if("in_mart AND moved").alias("revenue_out"),
        expr("sum(if(NOT in_mart AND moved, lines, 0)) AS lines_in"),
        sum_revenue_if("NOT in_mart AND moved").alias("revenue_in"),
        sum_revenue_if("NOT in_mart").alias("star_revenue"),
    )


@job
def mart_star_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each category's monthly revenue between the mart and the star schema."""
    return revenue_bridge(read_input(spark, data_dir, "cleaned_feed"))

"""The monthly mart: orders, revenue and averages by category, payment method and month.

An order is counted once in every group it appears in, so ``orders_count`` is non-additive
and must not be summed across groups.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc, when

from tillstar.functions.dates import order_month, timestamp_ntz_literal, utc_midnight
from tillstar.functions.numbers import (
    AMOUNT_TYPE,
    sum_amounts,
    as_amount,
    mean_to_cents,
    to_cents,
)
from tillstar.plans.cleaning import clean, select_columns_through
from tillstar.registry import writing_job
from tillstar.sources.inputs import read_input
from tillstar.sources.partition_names import PartitionValue
from tillstar.sources.scratch import output_folder
from tillstar.sources.sinks import Warehouse, overwrite_folder, scratch_database
from tillstar.sources.table import Table

CLEANED_VIEW = "cleaned_sales"
MART_GROUP = ["category", "payment_method", "order_month"]

# Additive totals used to derive the rounded metrics. They are stored so the mart can be updated.
_SUMS = {
    "revenue_sum": "total_amount",
    "quantity_sum": "quantity",
    "price_sum": "unit_price",
}
_COUNTS = {"quantity_count": "quantity", "price_count": "unit_price"}

_STORED_SCHEMA = f"""
    category string, payment_method string, order_month date, orders_count bigint,
    total_revenue double, avg_quantity double, avg_unit_price double,
    revenue_sum {AMOUNT_TYPE}, quantity_sum {AMOUNT_TYPE}, quantity_count bigint,
    price_sum {AMOUNT_TYPE}, price_count bigint
"""


def select_mart_inputs(cleaned: DataFrame) -> DataFrame:
    """Select the mart's input columns, converting measures to exact amounts."""
    amounts = [as_amount(col(name)).alias(name) for name in _SUMS.values()]
    return cleaned.select(
        "category", "payment_method", order_month(), "order_id", *amounts
    )


def line_aggregates() -> list[Column]:
    """Return the aggregates that compute additive totals from ``select_mart_inputs`` rows."""
    sums = [sum_amounts(col(column)).alias(name) for name, column in _SUMS.items()]
    return sums + [
        count(f"{column}.outsized").alias(name) for name, column in _COUNTS.items()
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregates that roll up the totals from ``line_aggregates``."""
    sums = [sum_amounts(col(name)).alias(name) for name in _SUMS]
    return sums + [F.sum(name).alias(name) for name in _COUNTS]


def with_derived_metrics(totals: DataFrame) -> DataFrame:
    """Add rounded revenue and average columns derived from the additive totals."""
    return totals.withColumns(
        {
            "total_revenue": to_cents(col("revenue_sum")),
            "avg_quantity": mean_to_cents("quantity_sum", "quantity_count"),
            "avg_unit_price": mean_to_cents("price_sum", "price_count"),
        }
    )


def aggregate_mart(cleaned: DataFrame) -> DataFrame:
    """Aggregate to the mart's storage schema, with the additive totals and the month as a date."""
    orders_count = count_distinct("order_id").alias("orders_count")
    return with_derived_metrics(
        select_mart_inputs(cleaned)
        .groupBy(*MART_GROUP)
        .agg(orders_count, *line_aggregates())
    )


def format_mart(aggregated: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the mart's published columns, with the month as a start-of-month UTC timestamp."""
    return aggregated.select(
        "category",
        "payment_method",
        utc_midnight("order_month").alias("month"),
        "orders_count",
        "total_revenue",
        "avg_quantity",
        "avg_unit_price",
        *extra_columns,
    )


def build_mart(cleaned: DataFrame) -> DataFrame:
    """Build the monthly mart from cleaned rows."""
    return format_mart(aggregate_mart(cleaned))


def publish_mart(
    cleaned: DataFrame, folder: str, table: str, warehouse: Warehouse = Warehouse()
) -> DataFrame:
    """Aggregate once, overwrite the folder and the table, and return the folder's rows."""
    mart = overwrite_folder(build_mart(cleaned), folder)
    warehouse.overwrite(mart, table)
    return mart


def mart_table(spark: SparkSession, path: str) -> Table:
    """Return the mart table, partitioned by month so each month can be replaced independently."""
    return Table(spark, path, _STORED_SCHEMA, "order_month")


def refresh_months(
    mart: Table, cleaned: DataFrame, new_rows: DataFrame
) -> set[PartitionValue]:
    """Recompute the months affected by ``new_rows`` from ``cleaned``, and return those months.

    Whole months are recomputed because distinct order counts are not additive across loads.
    """
    months = mart.partitions_of(new_rows.select(order_month()))
    # Unlike a filter on the truncated date, this bound can be pushed down to skip Parquet files.
    is_recent = col("order_date") >= min(months - {None}, default=None)
    affected = cleaned.filter(is_recent | col("order_date").isNull())
    affected = affected.filter(_is_in_months(trunc("order_date", "month"), months))
    mart.replace_partitions(months, aggregate_mart(affected))
    return months


def _is_in_months(month: Column, months: set[PartitionValue]) -> Column:
    return when(month.isNull(), None in months).otherwise(
        month.isin(sorted(months - {None}))
    )


@writing_job
def monthly_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Clean raw order lines and publish their monthly mart as a folder and a table.

    The cleaned rows are also registered as the temporary view ``cleaned_sales``.
    """
    raw = read_input(spark, data_dir, "raw_sales")
    clean(raw).createOrReplaceTempView(CLEANED_VIEW)
    folder = f"{output_folder(spark, output_dir)}/monthly_mart"
    table = f"{database or scratch_database(spark)}.monthly_mart"
    publish_mart(clean(select_columns_through(raw, "payment_method")), folder, table)
    return spark.table(table)


@writing_job
def monthly_mart_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the mart from earlier loads, then refresh only the months in the latest load."""
    feed = read_input(spark, data_dir, "cleaned_feed")
    latest_load_time = timestamp_ntz_literal(feed.agg(F.max("loaded_at")).first()[0])
    mart = mart_table(spark, f"{output_folder(spark, output_dir)}/mart_by_month")
    mart.overwrite(aggregate_mart(feed.filter(col("loaded_at") < latest_load_time)))
    months = refresh_months(
        mart, feed, feed.filter(col("loaded_at") == latest_load_time)
    )
    return format_mart(
        mart.read(), _is_in_months(col("order_month"), months).alias("refreshed")
    )

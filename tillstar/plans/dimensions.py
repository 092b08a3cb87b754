"""Build the four dimensions and the fact table from cleaned rows.

A key's attributes can differ between order lines, so dimensions use the latest line per key.
In the feed that is the highest ``row_id``. Rows straight from cleaning have no ``row_id``,
so the latest order is used instead, with ties broken by the attribute values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from tillstar.operators.dedupe import last_per_key, packed
from tillstar.plans.cleaning import clean, select_columns_through
from tillstar.registry import job
from tillstar.schema import (
    CUSTOMER_COLUMNS,
    FACT_COLUMNS,
    LOCATION_COLUMNS,
    PRODUCT_COLUMNS,
)
from tillstar.sources.inputs import read_input


def with_signup_month(cleaned: DataFrame) -> DataFrame:
    """Add ``customer_since_month``, the partition column of the customer dimension."""
    return cleaned.withColumn("customer_since_month", trunc("customer_since", "month"))


def build_customer_dimension(cleaned: DataFrame) -> DataFrame:
    """Return the latest row per non-null customer id."""
    return _latest_per_key(with_signup_month(cleaned), CUSTOMER_COLUMNS)


def build_product_dimension(cleaned: DataFrame) -> DataFrame:
    """Return the latest row per non-null item id."""
    return _latest_per_key(cleaned, PRODUCT_COLUMNS)


def build_location_dimension(cleaned: DataFrame) -> DataFrame:
    """Return the latest row per non-null zip, including the empty string."""
    return _latest_per_key(cleaned, LOCATION_COLUMNS)


def build_date_dimension(cleaned: DataFrame, *group_by: str) -> DataFrame:
    """Return one calendar row per distinct combination of order date and ``group_by`` values."""
    dates = (
        cleaned.selectExpr("order_date AS date", *group_by)
        .filter("date IS NOT NULL")
        .distinct()
    )
    return dates.selectExpr(
        "*",
        "year(date) * 10000L + month(date) * 100 + day(date) AS date_key",
        "bigint(year(date)) AS year",
        "'Q' || quarter(date) AS quarter",
        "date_format(date, 'MMMM') AS month",
        "date_format(date, 'EEEE') AS day_of_week",
        "weekday(date) >= 5 AS is_weekend",
    )


def date_validity_intervals(existing: DataFrame, loads: DataFrame) -> DataFrame:
    """Return existing and incoming date dimension rows with their validity intervals.

    ``valid_from`` is the row's load time, or null for an existing row. ``valid_to`` is the time
    of the next load with the same date key or month name. Both windows are bounded in size by
    the number of dates and loads.
    """
    incoming = build_date_dimension(loads, "loaded_at AS valid_from")
    next_load_exprs = [
        f"""min(valid_from) OVER (PARTITION BY {column} ORDER BY valid_from DESC NULLS LAST
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""
        for column in ("date_key", "month")
    ]
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    return combined.selectExpr("*", f"least({', '.join(next_load_exprs)}) AS valid_to")


def build_fact_rows(cleaned: DataFrame) -> DataFrame:
    """Select the measures and keys of every order line."""
    return cleaned.selectExpr(*FACT_COLUMNS)


def latest_states_per_load(loads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest row per load and key (``columns[0]``), valid from the load time."""
    return _latest_per_key(
        loads.withColumnRenamed("loaded_at", "valid_from"), columns, "valid_from"
    )


def _latest_per_key(
    cleaned: DataFrame, columns: Sequence[str], *group_by: str
) -> DataFrame:
    key = columns[0]
    has_row_id = "row_id" in cleaned.columns
    recency = (
        col("row_id")
        if has_row_id
        else packed(["order_date", "order_id", *columns[1:]])
    )
    keyed = cleaned.filter(f"{key} IS NOT NULL").select(
        *columns, *group_by, recency.alias("_recency")
    )
    return last_per_key(keyed, [key, *group_by], "_recency").drop("_recency")


@job
def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from raw order lines, using each customer's latest order."""
    return build_customer_dimension(clean(read_input(spark, data_dir, "raw_sales")))


@job
def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from raw order lines, using each item's latest order."""
    raw = read_input(spark, data_dir, "raw_sales")
    return build_product_dimension(clean(select_columns_through(raw, "category")))


@job
def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from raw order lines, using each zip's latest order."""
    return build_location_dimension(clean(read_input(spark, data_dir, "raw_sales")))


@job
def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the order dates in raw order lines."""
    return build_date_dimension(
        clean(select_columns_through(read_input(spark, data_dir, "raw_sales"), "total"))
    )


@job
def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from raw order lines, excluding personal data."""
    return build_fact_rows(clean(read_input(spark, data_dir, "raw_sales")))

"""Row-level warehouse extracts for the dashboard and for analysts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    row_number,
    shiftright,
    xxhash64,
)

from tillstar.functions.text import token
from tillstar.operators.skew import HotKeyDetector, lookup
from tillstar.operators.versions import current_versions, lookup_as_of
from tillstar.registry import job, writing_job
from tillstar.reports.joins import (
    with_calendar,
    with_customer,
    with_place,
    with_product,
)
from tillstar.reports.measures import first_order_month, line_count
from tillstar.sources.inputs import read_input, read_stored
from tillstar.sources.scratch import checkpoint, output_folder, stage, staging_area
from tillstar.sources.sinks import Warehouse, overwrite_folder, scratch_database

_LINE_COLUMNS = ["order_id", "order_date", "item_id", "customer_id"]

# Number of leading bits of the 64-bit sampling hash used to bucket each month's orders.
_HASH_BUCKET_BITS = 12


def flatten_star(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Denormalize fact rows with current product, customer, location and calendar attributes."""
    lines = facts.select(
        *_LINE_COLUMNS, "status", "payment_method", "quantity", "total_amount"
    )
    hot_key_detector = HotKeyDetector(facts, ["item_id"], ["customer_id"])
    df = with_product(lines, products, "sku", "category", keys_from=hot_key_detector)
    df = with_customer(
        df, customers, "gender", "age", "zip", keys_from=hot_key_detector
    )
    df = with_place(df, locations, "city", "state", "region")
    return with_calendar(df, dates, "quarter", "day_of_week", "is_weekend")


def flatten_star_as_of(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join fact rows to the customer and product versions valid at the start of the order date."""
    df = facts.select(*_LINE_COLUMNS, "total_amount")
    df = lookup_as_of(df, customers, "customer_id", "order_date", ["age", "zip"])
    df = df.withColumnRenamed("valid_from", "customer_valid_from")
    df = lookup_as_of(df, products, "item_id", "order_date", ["sku", "category"], facts)
    return df.withColumnRenamed("valid_from", "product_valid_from")


def mask_customers(customers: DataFrame, salt: str) -> DataFrame:
    """Return current customers with PII tokenized and zip codes truncated to three digits.

    Phone and social security numbers can be brute-forced, so the salt must stay secret.
    """
    passthrough_cols = ["gender", "customer_since_month"]
    pii_cols = ["zip", "social_security_number", "phone", "email"]
    return current_versions(
        customers, "customer_id", passthrough_cols + pii_cols
    ).select(
        "customer_id",
        *passthrough_cols,
        expr(r"if(zip RLIKE r'^[0-9]{5}\z', left(zip, 3), NULL) AS zip_area"),
        token(col("social_security_number"), salt).alias("ssn_token"),
        token(col("phone"), salt).alias("phone_token"),
        token(lower("email"), salt).alias("email_token"),
    )


def draw_orders(
    facts: DataFrame, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample ``ceil(n / sampling_factor)`` of each month's n orders, with a sampling ``weight``.

    The orders with the lowest seeded hashes are selected. Counting orders per hash bucket gives
    each bucket's offset within its month, so only the selected buckets are sorted, independently.
    """
    orders = stage(
        facts.groupBy("order_id")
        .agg(
            first_order_month(),
            line_count(),
            F.sum("total_amount").alias("order_value"),
        )
        .withColumn("ticket", xxhash64(lit(seed), "order_id"))
        .withColumn("lot", shiftright("ticket", 64 - _HASH_BUCKET_BITS))
    )
    month_window = Window.partitionBy("order_month")
    selected_buckets = stage(
        orders.groupBy("order_month", "lot")
        .count()
        .withColumn(
            "ahead", F.sum("count").over(month_window.orderBy("lot")) - col("count")
        )
        .withColumn("population", F.sum("count").over(month_window))
        .withColumn(
            "quota", expr(f"(population + {sampling_factor - 1}) div {sampling_factor}")
        )
        .filter("ahead < quota")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("order_month", "lot").orderBy("ticket", "order_id")
    )
    return (
        lookup(
            orders, selected_buckets, ["order_month", "lot"], "inner", nulls_match=True
        )
        .withColumn("place", rank_in_bucket)
        .filter("ahead + place <= quota")
        .selectExpr(
            "order_id",
            "order_month",
            "line_count",
            "order_value",
            "population / quota AS weight",
        )
    )


def write_order_sample(
    facts: DataFrame, path: str, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Write all fact rows of the sampled orders, with their weights, and return the orders."""
    sample = stage(draw_orders(facts, sampling_factor, seed))
    overwrite_folder(
        lookup(facts, sample.select("order_id", "weight"), ["order_id"], "inner"), path
    )
    return sample


@writing_job
def dashboard_dataset(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the denormalized dashboard table: the fact table joined to all four dimensions."""
    table_names = ["orders", "customers", "products", "locations", "dates"]
    denormalized = flatten_star(*read_stored(spark, data_dir, *table_names))
    return Warehouse().overwrite(
        denormalized, f"{database or scratch_database(spark)}.dashboard"
    )


@job
def star_join_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to the customer and product versions as of its order date."""
    return flatten_star_as_of(
        *read_stored(spark, data_dir, "orders", "customers", "products")
    )


@writing_job
def masked_customer_export(
    spark: SparkSession,
    data_dir: str,
    salt: str = "demo-salt:",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish current customers with their personal identifiers replaced by stable tokens."""
    masked = mask_customers(read_input(spark, data_dir, "stored_customers"), salt)
    return overwrite_folder(
        masked, f"{output_folder(spark, output_dir)}/masked_customers"
    )


@job
def sample_orders_by_month(
    spark: SparkSession, data_dir: str, seed: int = 0, output_dir: str | None = None
) -> DataFrame:
    """Extract a reproducible 10% sample of whole orders, stratified by month, with weights."""
    facts = read_input(spark, data_dir, "stored_orders")
    path = f"{output_folder(spark, output_dir)}/order_sample"
    with staging_area(spark):
        return checkpoint(write_order_sample(facts, path, seed=seed))

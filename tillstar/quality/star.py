"""Data quality checks on the stored star schema: SCD2 integrity, orphan keys and price outliers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillstar.functions.numbers import is_positive
from tillstar.operators.dedupe import packed
from tillstar.operators.ordered import percentile, rank_histogram, add_window_columns
from tillstar.operators.skew import lookup
from tillstar.registry import job
from tillstar.schema import VALIDITY
from tillstar.sources.inputs import read_input, read_stored
from tillstar.sources.scratch import stage

# Customer attributes tracked in the change log.
LOGGED_ATTRIBUTES = [
    "name_prefix",
    "full_name",
    "first_name",
    "middle_initial",
    "last_name",
    "gender",
    "email",
    "social_security_number",
    "phone",
    "user_name",
    "zip",
]


def audit_history(history: DataFrame, key: str) -> DataFrame:
    """Return keys with multiple open versions, gaps, overlaps, or empty or inverted intervals."""
    versions = history.selectExpr(f"{key} AS key_value", *VALIDITY)
    return (
        add_window_columns(
            versions,
            ["key_value"],
            ["valid_from"],
            previous={"prior": packed(VALIDITY)},
        )
        .groupBy("key_value")
        .agg(
            expr("count(*) AS version_count"),
            expr("count_if(valid_to IS NULL) AS open_versions"),
            expr("count_if(prior.valid_to < valid_from) AS gap_count"),
            expr(
                "count(prior) - count_if(prior.valid_to <= valid_from) AS overlap_count"
            ),
            expr("count_if(valid_to <= valid_from) AS inverted_count"),
        )
        .filter("open_versions > 1 OR gap_count + overlap_count + inverted_count > 0")
    )


def change_log(history: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Return one row for each string attribute that changed between consecutive versions."""
    versions = history.select(key, "valid_from", *attributes)
    stack_args = ", ".join(f"'{name}', prior.{name}, {name}" for name in attributes)
    return (
        add_window_columns(
            versions, [key], ["valid_from"], previous={"prior": packed(attributes)}
        )
        .filter("prior IS NOT NULL")
        .selectExpr(
            key,
            "valid_from AS changed_at",
            f"stack({len(attributes)}, {stack_args}) AS (attribute, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def find_orphan_keys(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Return null, unknown or retired foreign keys, with their line counts and revenue.

    The fact table is aggregated to one row per key before each join to avoid skew from hot keys.
    """

    def check_foreign_key(key: str, dimension: DataFrame) -> DataFrame:
        key_totals = facts.groupBy(key).agg(
            expr("count(*) AS line_count"), expr("sum(total_amount) AS revenue")
        )
        problem = f"""CASE WHEN {key} IS NULL THEN 'null_key' WHEN is_open IS NULL THEN 'unknown'
                      WHEN NOT is_open THEN 'retired' END AS problem"""
        joined = key_totals.join(dimension, key, "left")
        return joined.selectExpr("*", f"string({key}) AS key_value", problem)

    is_open = expr("bool_or(valid_to IS NULL) AS is_open")
    current_zip = expr("max_by(zip, valid_from) FILTER (WHERE valid_to IS NULL) AS zip")
    by_customer = check_foreign_key(
        "customer_id", customers.groupBy("customer_id").agg(is_open, current_zip)
    )
    by_item = check_foreign_key("item_id", products.groupBy("item_id").agg(is_open))
    by_date = check_foreign_key(
        "order_date", dates.selectExpr("date AS order_date", "true AS is_open")
    )

    # Only customers that pass the key check have a zip to look up, so one pass covers both checks.
    known_zips = locations.selectExpr("zip", "true AS located")
    by_customer_or_zip = lookup(
        by_customer, known_zips, ["zip"], keys_from=customers
    ).withColumns(
        {
            "dimension": expr("if(problem IS NULL, 'dim_location', 'dim_customers')"),
            "key_value": expr("if(problem IS NULL, zip, key_value)"),
            "problem": expr("coalesce(problem, if(located, NULL, 'unknown'))"),
        }
    )
    checks = [
        by_customer_or_zip,
        by_item.withColumn("dimension", lit("dim_products")),
        by_date.withColumn("dimension", lit("dim_date")),
    ]
    group_cols = ["dimension", "key_value", "problem"]
    return (
        reduce(
            DataFrame.union,
            (df.select(*group_cols, "line_count", "revenue") for df in checks),
        )
        .filter("problem IS NOT NULL")
        .groupBy(*group_cols)
        .agg(expr("sum(line_count) AS line_count"), expr("sum(revenue) AS revenue"))
    )


def priced_lines(facts: DataFrame) -> DataFrame:
    """Return fact rows with a non-null item ID and a valid, positive unit price."""
    return facts.filter("item_id IS NOT NULL").filter(is_positive("unit_price"))


def median_prices(facts: DataFrame) -> DataFrame:
    """Compute each item's exact ``median_price`` and its count of priced lines, ``item_lines``."""
    prices = priced_lines(facts).groupBy("item_id", expr("unit_price AS value"))
    return (
        rank_histogram(prices.agg(count("*").alias("weight")), ["item_id"])
        .groupBy("item_id")
        .agg(percentile(50).alias("median_price"), F.max("size").alias("item_lines"))
    )


def find_price_outliers(
    facts: DataFrame, factor: float = 4, min_lines: int = 5
) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their item's median.

    Items with fewer than ``min_lines`` priced lines are skipped.
    """
    medians = stage(median_prices(facts).filter(col("item_lines") >= min_lines))
    lines = priced_lines(facts).select(
        "order_id", "item_id", "order_date", "unit_price"
    )
    return (
        lookup(lines, medians, ["item_id"], "inner")
        .filter(
            f"unit_price > median_price * {factor} OR unit_price < median_price / {factor}"
        )
        .selectExpr("*", "unit_price / median_price AS price_ratio")
    )


@job
def scd2_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and items whose histories have gaps, overlaps or multiple open versions."""
    customers = audit_history(
        read_input(spark, data_dir, "stored_customers"), "customer_id"
    )
    products = audit_history(read_input(spark, data_dir, "stored_products"), "item_id")
    return customers.selectExpr("'dim_customers' AS dimension", "*").union(
        products.selectExpr("'dim_products' AS dimension", "*")
    )


@job
def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer attribute changes with their timestamps and old and new values."""
    customers = read_input(spark, data_dir, "stored_customers")
    return change_log(customers, "customer_id", LOGGED_ATTRIBUTES)


@job
def star_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose customer, item, date or zip is missing from its dimension."""
    table_names = ["orders", "customers", "products", "locations", "dates"]
    return find_orphan_keys(*read_stored(spark, data_dir, *table_names))


@job
def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced far from their item's median, which validating totals cannot detect."""
    return find_price_outliers(read_input(spark, data_dir, "stored_orders"))

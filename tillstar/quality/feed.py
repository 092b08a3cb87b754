"""Data quality checks to run on the cleaned feed before it is loaded."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillstar.functions.dates import order_month
from tillstar.functions.numbers import exact_sum
from tillstar.operators.dedupe import packed
from tillstar.operators.merge import filter_to_batch_ranges
from tillstar.operators.skew import lookup
from tillstar.plans.fact_loads import last_delivered_facts
from tillstar.registry import job
from tillstar.schema import FACT_COLUMNS, LINE_KEY
from tillstar.sources.inputs import read_input
from tillstar.sources.scratch import stage

# Maps each dimension to its business key and the string attributes to check for conflicts.
MONITORED_ATTRIBUTES = {
    "dim_customers": ("customer_id", ["full_name", "gender", "email", "phone", "zip"]),
    "dim_products": ("item_id", ["sku", "category"]),
    "dim_location": ("zip", ["place_name", "county", "city", "state", "region"]),
}


def find_attribute_conflicts(feed: DataFrame) -> DataFrame:
    """Return keys with conflicting attribute values, with the most frequent and latest value."""

    def count_attribute_values(
        dimension: str, key: str, attributes: list[str]
    ) -> DataFrame:
        return (
            feed.dropna(subset=key)
            .groupBy(col(key).cast("string").alias("key_value"), *attributes)
            .agg(expr("count(*) AS seen"), expr("max(row_id) AS last_row"))
            .unpivot(
                ["key_value", "seen", "last_row"], attributes, "attribute", "value"
            )
            .withColumn("dimension", lit(dimension))
        )

    group_cols = ["dimension", "key_value", "attribute"]
    counts = (
        count_attribute_values(name, *spec)
        for name, spec in MONITORED_ATTRIBUTES.items()
    )
    return (
        reduce(DataFrame.union, counts)
        .groupBy(*group_cols, "value")
        .agg(expr("sum(seen) AS seen"), expr("max(last_row) AS last_row"))
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS value_count"),
            expr("sum(seen) AS row_count"),
            expr("min(struct(-seen, value)).value AS top_value"),
            expr("max_by(value, last_row) AS latest_value"),
        )
        .filter("value_count > 1")
    )


def arrival_delays(feed: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Return row count, revenue, redeliveries and late-arrival metrics per load and order month."""
    deliveries = (
        feed.withColumn("delay", expr("datediff(CAST(loaded_at AS DATE), order_date)"))
        .groupBy(*LINE_KEY, "loaded_at", order_month())
        .agg(
            expr("count(*) AS copies"),
            expr("sum(total_amount) AS revenue"),
            expr(f"count_if(delay > {late_after_days}) AS late"),
            expr("max(delay) AS delay"),
        )
    )
    # Pre-aggregation leaves one row per line, load and month, so duplicates do not cause skew.
    first_loaded_at = F.min("loaded_at").over(Window.partitionBy(*LINE_KEY))
    return (
        deliveries.withColumn("first_load", first_loaded_at)
        .groupBy("loaded_at", "order_month")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(revenue) AS revenue"),
            expr("sum(if(loaded_at > first_load, copies, 0)) AS redelivered_rows"),
            expr("sum(late) AS late_rows"),
            expr("max(delay) AS max_delay_days"),
        )
    )


def diff_against_facts(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Classify each incoming order line as new, unchanged or changed, with its revenue delta."""
    latest_lines = stage(last_delivered_facts(feed))
    payload = packed([column for column in FACT_COLUMNS if column not in LINE_KEY])
    incoming = latest_lines.select(*LINE_KEY, payload.alias("_delivered"))
    candidates = filter_to_batch_ranges(facts, latest_lines, "order_id")
    matched_facts = lookup(
        candidates, incoming, LINE_KEY, "inner", nulls_match=True
    ).select(
        *LINE_KEY,
        (-col("total_amount")).alias("delta"),
        (payload == col("_delivered")).alias("same"),
    )
    return (
        latest_lines.select(*LINE_KEY, col("total_amount").alias("delta"))
        .unionByName(matched_facts, allowMissingColumns=True)
        .groupBy(*LINE_KEY)
        .agg(
            expr("count(same) AS stored_rows"),
            expr(
                """CASE bool_or(same) WHEN true THEN 'unchanged' WHEN false THEN 'changed'
                   ELSE 'new' END AS change_type"""
            ),
            exact_sum("delta").value.alias("revenue_delta"),
        )
    )


@job
def dimension_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting attribute values in the feed for the same customer, item or zip."""
    return find_attribute_conflicts(read_input(spark, data_dir, "cleaned_feed"))


@job
def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order months each load affects, with counts of late and redelivered rows."""
    return arrival_delays(read_input(spark, data_dir, "cleaned_feed"))


@job
def feed_fact_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed with the stored fact table to find new, unchanged and changed lines."""
    feed = read_input(spark, data_dir, "cleaned_feed")
    return diff_against_facts(feed, read_input(spark, data_dir, "stored_orders"))

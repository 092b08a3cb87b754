"""Repair issues found by the star schema checks: overlapping SCD2 versions and missing dates."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.merge import append_missing
from tillstar.operators.overlaps import resolve_overlaps
from tillstar.plans.dimensions import build_date_dimension
from tillstar.plans.star import output_star, read_table_or_input, take_over
from tillstar.registry import writing_job


@writing_job
def repair_customer_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the customer dimension so that no two versions of a customer overlap."""
    table = output_star(spark, output_dir).customers
    history = read_table_or_input(table, data_dir, "stored_customers")
    table.overwrite(resolve_overlaps(history, "customer_id"))
    return table.read()


@writing_job
def repair_product_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the product dimension so that no two versions of an item overlap."""
    table = output_star(spark, output_dir).products
    history = read_table_or_input(table, data_dir, "stored_products")
    table.overwrite(resolve_overlaps(history, "item_id"))
    return table.read()


@writing_job
def repair_missing_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill dates that the fact table references but the date dimension is missing."""
    star = output_star(spark, output_dir)
    table = take_over(star, data_dir, "stored_dates")
    append_missing(
        table,
        build_date_dimension(
            read_table_or_input(star.facts, data_dir, "stored_orders")
        ),
        ["date"],
    )
    return table.read()

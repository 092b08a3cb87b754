"""Streaming loads from the feed into the star schema.

Batches are incremental rather than full snapshots, so keys missing from a batch are not expired.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.dedupe import last_per_key
from tillstar.operators.merge import upsert
from tillstar.operators.scd2 import load_changes
from tillstar.plans.dimensions import (
    build_date_dimension,
    build_fact_rows,
    build_location_dimension,
    latest_states_per_load,
    with_signup_month,
)
from tillstar.plans.star import Star, output_star, take_over
from tillstar.registry import job
from tillstar.schema import CLEANED_COLUMNS, CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from tillstar.sources.inputs import read_input
from tillstar.sources.scratch import stage
from tillstar.sources.table import Step, Table
from tillstar.streaming.runner import StreamRun, backfill


class CustomerVersioner:
    """Maintains the SCD2 customer dimension from complete loads that arrive oldest first."""

    COLUMNS = [
        "row_id",
        "loaded_at",
        *(c for c in CUSTOMER_COLUMNS if c in CLEANED_COLUMNS),
    ]

    def __init__(self, customers: Table) -> None:
        self.customers = customers

    def start(self, feed: DataFrame, config: StreamRun) -> StreamingQuery:
        return config.start(feed.select(self.COLUMNS), self.apply)

    def apply(self, feed: DataFrame, step: Step) -> None:
        if not self.customers.has(step):
            states = latest_states_per_load(with_signup_month(feed), CUSTOMER_COLUMNS)
            load_changes(states, "customer_id").write_to(self.customers, step)


class StarLoader:
    """Maintains all five star schema tables from feed rows that arrive in ``row_id`` order."""

    def __init__(self, star: Star) -> None:
        self.star = star

    def start(self, feed: DataFrame, config: StreamRun) -> StreamingQuery:
        return config.start(feed, self.apply)

    def apply(self, feed: DataFrame, step: Step) -> None:
        star = self.star
        if star.facts.has(step):
            return
        # Micro-batches lack column pruning; stage a copy so each table reads only its own columns.
        feed = stage(feed)
        star.write_in_order(
            lambda: _version(
                star.customers, with_signup_month(feed), CUSTOMER_COLUMNS, step
            ),
            lambda: _version(star.products, feed, PRODUCT_COLUMNS, step),
            lambda: upsert(
                star.locations, build_location_dimension(feed), ["zip"], step
            ),
            lambda: upsert(star.dates, build_date_dimension(feed), ["date_key"], step),
            then=lambda: star.facts.append(build_fact_rows(feed), step),
        )


def _version(table: Table, feed: DataFrame, columns: Sequence[str], step: Step) -> None:
    """Write a batch's SCD2 versions so that each key's current version matches its last row.

    A load may span batches, and load timestamps may disagree with ``row_id`` order. ``valid_from``
    is therefore clamped to be no earlier than in the key's preceding rows, and later than in all
    existing versions.
    """
    if table.has(step):
        return
    key_col, history = columns[0], table.read()
    min_valid_from = history.selectExpr(
        "max(valid_from) + INTERVAL 1 MICROSECOND"
    ).scalar()
    running_max = F.max("valid_from").over(
        Window.partitionBy(key_col).orderBy("row_id")
    )
    states = (
        latest_states_per_load(feed, [*columns, "row_id"])
        .withColumn("valid_from", running_max)
        .withColumn("valid_from", greatest("valid_from", min_valid_from))
    )
    states = last_per_key(states, [key_col, "valid_from"], "row_id").drop("row_id")
    load_changes(states, key_col).write_to(table, step)


@job
def stream_scd2_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD2 customer dimension from a stream of loads."""
    star = output_star(spark, output_dir)
    loader = CustomerVersioner(take_over(star, data_dir, "stored_customers"))
    feed = read_input(spark, data_dir, "cleaned_feed").select(CustomerVersioner.COLUMNS)
    backfill(feed, "loaded_at", loader.start, f"{star.path}/backfills/customers")
    return star.customers.read()


@job
def stream_star_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into an empty star schema and count the active rows per partition."""
    star = output_star(spark, output_dir)
    feed = read_input(spark, data_dir, "cleaned_feed")
    backfill(feed, "row_id", StarLoader(star).start, f"{star.path}/backfills/star")
    return star.live_rows_per_partition()

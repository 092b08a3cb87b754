"""Jobs that load the feed into individual dimension tables.

Input tables are never modified. Each job starts from the dimension in ``output_dir``, or from
the stored input table if there is none yet, and reads the result back after writing.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead

from tillstar.functions.dates import timestamp_ntz_literal
from tillstar.operators.dedupe import last_per_key
from tillstar.operators.merge import upsert
from tillstar.operators.ordered import collapse_runs
from tillstar.operators.scd2 import ChangeSet, load_changes, snapshot_changes
from tillstar.plans.dimensions import (
    build_customer_dimension,
    build_date_dimension,
    build_location_dimension,
    build_product_dimension,
    latest_states_per_load,
)
from tillstar.plans.star import (
    CUSTOMER_SCOPE,
    PRODUCT_SCOPE,
    load_step,
    load_time,
    output_star,
    replace_months,
    take_over,
)
from tillstar.registry import job, writing_job
from tillstar.schema import PRODUCT_COLUMNS
from tillstar.sources.inputs import read_input
from tillstar.sources.table import Step, Table

CONTACT_COLUMNS = ["last_name", "email", "phone", "zip"]


def build_contact_history(feed: DataFrame) -> DataFrame:
    """Build an SCD2 history of customer contact data by order date, without gaps or overlaps.

    The last feed row per customer and day is used. Late-arriving rows are placed by order date.
    """
    daily_key = ["customer_id", "order_date"]
    contacts = feed.dropna(subset=daily_key).select(
        *daily_key, *CONTACT_COLUMNS, "row_id"
    )
    runs = collapse_runs(
        last_per_key(contacts, daily_key, "row_id"), *daily_key, CONTACT_COLUMNS
    )
    next_start = lead("first_day").over(
        Window.partitionBy("customer_id").orderBy("run_no")
    )
    return runs.select(
        "customer_id",
        col("run_no").alias("version_no"),
        *CONTACT_COLUMNS,
        col("first_day").alias("valid_from"),
        next_start.alias("valid_to"),
        col("days").alias("order_days"),
    )


def _merge_dimension(
    changes: ChangeSet,
    table: Table,
    data_dir: str,
    input_name: str,
    step: Step | None = None,
) -> DataFrame:
    """Merge changes into a dimension. A new table gets stored history and changes in one write."""
    if table.is_new():
        table.overwrite(
            changes.merged_into(read_input(table.spark, data_dir, input_name)), step
        )
    else:
        changes.write_to(table, step)
    return table.read()


@writing_job
def load_dim_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply SCD2 customer changes, expiring missing customers whose sign-up date is in the feed."""
    feed = read_input(spark, data_dir, "cleaned_feed")
    changes = snapshot_changes(
        build_customer_dimension(feed), "customer_id", load_time(feed), CUSTOMER_SCOPE
    )
    return _merge_dimension(
        changes, output_star(spark, output_dir).customers, data_dir, "stored_customers"
    )


@writing_job
def scd2_customers_full_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed as a full snapshot, expiring every customer missing from it."""
    feed = read_input(spark, data_dir, "cleaned_feed")
    changes = snapshot_changes(
        build_customer_dimension(feed), "customer_id", load_time(feed)
    )
    return _merge_dimension(
        changes, output_star(spark, output_dir).customers, data_dir, "stored_customers"
    )


@writing_job
def load_dim_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply SCD2 product changes, expiring missing items whose category is in the feed."""
    feed = read_input(spark, data_dir, "cleaned_feed")
    changes = snapshot_changes(
        build_product_dimension(feed), "item_id", load_time(feed), PRODUCT_SCOPE
    )
    return _merge_dimension(
        changes, output_star(spark, output_dir).products, data_dir, "stored_products"
    )


@writing_job
def scd2_products_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay a backlog of partial loads into the product dimension, keeping every version.

    Loads up to and including the latest one already replayed are skipped.
    """
    feed = read_input(spark, data_dir, "cleaned_feed")
    table = output_star(spark, output_dir).products
    load_times = sorted(
        row.loaded_at for row in feed.select("loaded_at").distinct().collect()
    )
    pending = [ts for ts in load_times if not table.has(load_step(ts, "replay"))]
    backlog = feed.filter(
        col("loaded_at") >= timestamp_ntz_literal(min(pending, default=None))
    )
    changes = load_changes(latest_states_per_load(backlog, PRODUCT_COLUMNS), "item_id")
    step = load_step(load_times[-1], "replay") if load_times else None
    return _merge_dimension(changes, table, data_dir, "stored_products", step)


@job
def rebuild_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a history of customers' names and contact data from their order lines."""
    return build_contact_history(read_input(spark, data_dir, "cleaned_feed"))


@writing_job
def load_dim_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's addresses into the location dimension by zip."""
    table = take_over(output_star(spark, output_dir), data_dir, "stored_locations")
    upsert(
        table,
        build_location_dimension(read_input(spark, data_dir, "cleaned_feed")),
        ["zip"],
    )
    return table.read()


@writing_job
def load_dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's dates into the date dimension, replacing rows with the same month name."""
    feed = read_input(spark, data_dir, "cleaned_feed")
    table = take_over(output_star(spark, output_dir), data_dir, "stored_dates")
    replace_months(table, feed.withColumn("loaded_at", load_time(feed)))
    return table.read()


@writing_job
def upsert_date_by_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's dates into the date dimension, keeping all existing dates."""
    table = take_over(output_star(spark, output_dir), data_dir, "stored_dates")
    upsert(
        table,
        build_date_dimension(read_input(spark, data_dir, "cleaned_feed")),
        ["date_key"],
    )
    return table.read()

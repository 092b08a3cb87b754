"""The star schema: its five tables, their layouts and their load strategies."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillstar import schema
from tillstar.functions.dates import timestamp_ntz_literal
from tillstar.operators.dedupe import last_per_key
from tillstar.operators.merge import upsert
from tillstar.operators.scd2 import load_changes, open_valid_to
from tillstar.operators.skew import HotKeyDetector
from tillstar.plans.dimensions import (
    build_customer_dimension,
    date_validity_intervals,
    build_date_dimension,
    build_fact_rows,
    build_location_dimension,
    build_product_dimension,
    latest_states_per_load,
    with_signup_month,
)
from tillstar.registry import writing_job
from tillstar.sources.inputs import STORED_TABLES, read_input
from tillstar.sources.scratch import output_folder, stage, staging_area
from tillstar.sources.sinks import Warehouse
from tillstar.sources.star_tables import STAR_LAYOUTS, star_table
from tillstar.sources.table import Step, Table

# Each load is treated as a full snapshot of the sign-up dates and categories it contains.
CUSTOMER_SCOPE = "customer_since"
PRODUCT_SCOPE = "category"

_LEDGER_SCHEMA = (
    "loaded_at timestamp_ntz, table_name string, row_count bigint, open_rows bigint"
)
_CHANGES_SCHEMA = (
    "loaded_at timestamp_ntz, table_name string, partition_value string, "
    "rows_added bigint, rows_removed bigint, row_count bigint"
)


class Star:
    """Four dimension tables and a fact table stored under one root path.

    Dimensions are written concurrently and the fact table last, so readers never see a fact row
    before its dimension keys exist. ``ledger`` records the feed loads that have been applied.
    ``changes`` records the loads published individually, with their row changes per partition.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.tables = {name: star_table(spark, path, name) for name in STAR_LAYOUTS}
        self.customers = self.tables["dim_customers"]
        self.products = self.tables["dim_products"]
        self.locations = self.tables["dim_location"]
        self.dates = self.tables["dim_date"]
        self.facts = self.tables["fact_orders"]
        self.ledger = Table(spark, f"{path}/applied_loads", _LEDGER_SCHEMA)
        self.changes = Table(spark, f"{path}/published_changes", _CHANGES_SCHEMA)

    def rebuild(
        self, cleaned: DataFrame, valid_from: Column, step: Step | None = None
    ) -> None:
        """Rebuild all tables from cleaned rows, with SCD2 versions starting at ``valid_from``.

        Discards all history, including the ledger and each table's record of applied loads.
        """
        validity = {"valid_from": valid_from, "valid_to": open_valid_to()}
        self.write_in_order(
            lambda: self.customers.restart(
                build_customer_dimension(cleaned).withColumns(validity), step
            ),
            lambda: self.products.restart(
                build_product_dimension(cleaned).withColumns(validity), step
            ),
            lambda: self.locations.restart(build_location_dimension(cleaned), step),
            lambda: self.dates.restart(build_date_dimension(cleaned), step),
            then=lambda: self.facts.restart(build_fact_rows(cleaned), step),
        )
        self.forget_loads()

    def forget_loads(self) -> None:
        """Truncate the load ledger and the change log."""
        for log_table in (self.ledger, self.changes):
            if not log_table.is_new():
                log_table.restart(log_table.read().limit(0))

    def pending_loads(self, feed: DataFrame) -> list[datetime]:
        """Return unapplied load times, oldest first. Raise if any precedes an applied load."""

        def collect_load_times(df: DataFrame) -> set[datetime]:
            return {
                row.loaded_at for row in df.select("loaded_at").distinct().collect()
            }

        applied = collect_load_times(self.ledger.read()) | collect_load_times(
            self.changes.read()
        )
        pending = sorted(collect_load_times(feed) - applied)
        if pending and applied and pending[0] < max(applied):
            raise ValueError(
                f"the load of {pending[0]} arrived after that of {max(applied)} was applied; "
                "deliver its rows again under a newer loaded_at"
            )
        return pending

    def version_probes(self) -> dict[Table, HotKeyDetector]:
        """Return hot key detectors for keys with many open SCD2 versions.

        Loads never create such keys, so the detectors can be reused across merges.
        """
        business_keys = {self.customers: "customer_id", self.products: "item_id"}
        return {
            table: HotKeyDetector(table.read().filter("valid_to IS NULL"), [key])
            for table, key in business_keys.items()
        }

    def merge(
        self,
        loads: DataFrame,
        step: Step | None = None,
        detectors: Mapping[Table, HotKeyDetector] | None = None,
    ) -> None:
        """Merge cleaned rows in ``loaded_at`` order, using each table's load strategy.

        If ``step`` is given, tables that have already committed it are skipped. Reuse the result
        of ``version_probes`` across merges to scan the dimensions for hot keys only once.
        """
        loads, detectors = with_signup_month(loads), detectors or {}

        def merge_scd2(table: Table, columns: Sequence[str], scope: str) -> None:
            if not table.has(step):
                changes = load_changes(
                    latest_states_per_load(loads, columns), columns[0], scope
                )
                changes.write_to(table, step, detectors.get(table))

        def upsert_locations() -> None:
            location_states = latest_states_per_load(loads, schema.LOCATION_COLUMNS)
            latest = last_per_key(location_states, ["zip"], "valid_from").drop(
                "valid_from"
            )
            upsert(self.locations, latest, ["zip"], step)

        self.write_in_order(
            lambda: merge_scd2(self.customers, schema.CUSTOMER_COLUMNS, CUSTOMER_SCOPE),
            lambda: merge_scd2(self.products, schema.PRODUCT_COLUMNS, PRODUCT_SCOPE),
            upsert_locations,
            lambda: replace_months(self.dates, loads, step),
            then=lambda: self.facts.append(build_fact_rows(loads), step),
        )

    def write_in_order(
        self, *dim_writes: Callable[[], None], then: Callable[[], None]
    ) -> None:
        """Run the dimension writes concurrently, and the fact write once all have succeeded."""

        def run_with_staging(write: Callable[[], None]) -> None:
            with staging_area(self.spark):
                write()

        with ThreadPoolExecutor(len(dim_writes)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(run_with_staging), write
                )
                for write in dim_writes
            ]
        for future in futures:
            future.result()
        then()

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view of the same name."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def publish(self, warehouse: Warehouse, database: str) -> None:
        """Sync all five tables to a warehouse database, publishing the fact table last."""
        *dim_writes, fact_write = (
            partial(warehouse.publish, table, f"{database}.{name}")
            for name, table in self.tables.items()
        )
        self.write_in_order(*dim_writes, then=fact_write)

    def sizes_per_load(self) -> DataFrame:
        """Return each table's row counts after every load applied since the last rebuild."""
        return self.ledger.read().filter("table_name IS NOT NULL")

    def live_rows_per_partition(self) -> DataFrame:
        """Count rows per table and partition, excluding closed SCD2 versions."""

        def select_partition_values(name: str, table: Table) -> DataFrame:
            table_df = table.read()
            current = (
                table_df.filter("valid_to IS NULL")
                if "valid_to" in table_df.columns
                else table_df
            )
            return current.selectExpr(
                f"'{name}' AS table_name",
                f"string({table.partition_by}) AS partition_value",
            )

        df = reduce(
            DataFrame.union,
            (select_partition_values(*entry) for entry in self.tables.items()),
        )
        return df.groupBy("table_name", "partition_value").agg(
            count("*").alias("row_count")
        )


def replace_months(dim_date: Table, loads: DataFrame, step: Step | None = None) -> None:
    """Merge each load's dates into the date dimension, overwriting the affected month partitions.

    Month names exclude the year, so a single July date replaces the July rows of every year.
    """
    if dim_date.has(step):
        return
    dates = stage(date_validity_intervals(dim_date.read(), loads))
    expired = dates.filter("valid_to IS NOT NULL")
    added = dates.filter("valid_from IS NOT NULL")
    affected_months = dim_date.partitions_of(expired, added)
    retained = dim_date.read(affected_months).join(expired, "date_key", "anti")
    added = added.filter("valid_to IS NULL").drop(*schema.VALIDITY)
    dim_date.replace_partitions(affected_months, retained.unionByName(added), step)


def load_step(loaded_at: datetime, source: str = "feed") -> Step:
    """Return the ``Step`` that tables use as the idempotency key for a source's load."""
    return Step(source, (loaded_at - datetime.min) // timedelta(microseconds=1))


def load_time(feed: DataFrame) -> Column:
    """Return the feed's latest ``loaded_at`` as a literal column."""
    return timestamp_ntz_literal(feed.agg(F.max("loaded_at")).first()[0])


def output_star(spark: SparkSession, output_dir: str | None = None) -> Star:
    """Return the star schema in a job's output folder."""
    return Star(spark, output_folder(spark, output_dir))


def take_over(star: Star, data_dir: str, stored: str) -> Table:
    """Return the star schema table for a stored input, seeding it from that input if it is new."""
    table = star.tables[STORED_TABLES[stored]]
    if table.is_new():
        table.overwrite(read_input(star.spark, data_dir, stored))
    return table


def read_table_or_input(table: Table, data_dir: str, stored: str) -> DataFrame:
    """Read an output table, falling back to the stored input if it has not been written yet."""
    return read_input(table.spark, data_dir, stored) if table.is_new() else table.read()


def bootstrap_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Star:
    """Return the output star schema, seeding any new tables from the stored inputs."""
    star = output_star(spark, output_dir)
    *dim_writes, fact_write = (
        partial(take_over, star, data_dir, name) for name in STORED_TABLES
    )
    star.write_in_order(*dim_writes, then=fact_write)
    return star


@writing_job
def star_full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema from the feed alone and count the rows in each partition.

    The feed's loads are recorded in the ledger, without row counts, so incremental loads can
    resume from there.
    """
    feed = read_input(spark, data_dir, "cleaned_feed")
    star = output_star(spark, output_dir)
    star.rebuild(feed, load_time(feed))
    star.ledger.overwrite(feed.select("loaded_at").distinct())
    return star.live_rows_per_partition()

"""Publish the star schema as five warehouse tables that dashboards can query with plain SQL.

Each load is merged into the star schema, then published, and only then recorded in the change log.
All three steps are idempotent, so the next run can recover from a failure at any point.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    expr,
    lit,
    when,
)

from tillstar.functions.dates import timestamp_ntz_literal
from tillstar.operators.dedupe import packed
from tillstar.plans.star import load_step, output_star, bootstrap_star
from tillstar.registry import writing_job
from tillstar.sources.inputs import STORED_TABLES, read_input
from tillstar.sources.scratch import stage, stage_partitioned, staging_area
from tillstar.sources.sinks import Warehouse, scratch_database
from tillstar.sources.table import Step, Table

DEFAULT_DATABASE = "normalized_sales"

_KEYS = {
    "dim_customers": "customer_id",
    "dim_products": "item_id",
    "dim_location": "zip",
    "dim_date": "date_key",
    "fact_orders": "order_id",
}


class PublishedStar:
    """A star schema, its published warehouse tables and its per-load change log (``changes``).

    The star schema is stored at ``star_path``, by default under the database location. Set it for
    a warehouse outside Spark's catalog; otherwise each run starts over in the scratch folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str = DEFAULT_DATABASE,
        warehouse: Warehouse = Warehouse(),
        star_path: str | None = None,
    ) -> None:
        if not warehouse.name_option:
            spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
            star_path = (
                star_path or f"{spark.catalog.getDatabase(database).locationUri}/star"
            )
        self.database = database
        self.warehouse = warehouse
        self.star = output_star(spark, star_path)
        self.changes = self.star.changes

    def publish(self) -> None:
        """Sync the star schema to the warehouse, publishing dimensions before the fact table."""
        self.star.publish(self.warehouse, self.database)

    def replace(self, dfs: Mapping[str, DataFrame]) -> None:
        """Clear the load history, overwrite each table with ``dfs[name]`` and publish."""
        self.star.forget_loads()
        tables = self.star.tables.items()
        *dim_writes, fact_write = (
            partial(table.restart, dfs[name]) for name, table in tables
        )
        self.star.write_in_order(*dim_writes, then=fact_write)
        self.publish()

    def apply(self, feed: DataFrame) -> None:
        """Merge and publish the feed's pending loads one at a time, oldest first."""
        load_times = self.star.pending_loads(feed)
        if not load_times:
            return
        with staging_area(self.star.spark):
            # Spark does not push TIMESTAMP_NTZ filters down to Parquet, so partition by load.
            pending = feed.filter(
                col("loaded_at") >= timestamp_ntz_literal(load_times[0])
            )
            loads = stage_partitioned(pending, "loaded_at")
            append_counts = stage(
                _count_appended_rows(self.star.facts, loads, load_step(load_times[0]))
            )
            detectors = self.star.version_probes()
            for loaded_at in load_times:
                in_load, step = col("loaded_at") == timestamp_ntz_literal(
                    loaded_at
                ), load_step(loaded_at)
                self.star.merge(loads.filter(in_load), step, detectors)
                self.publish()
                changes = self._changes_by(loaded_at, append_counts.filter(in_load))
                self.changes.append(changes.hint("rebalance"), step)

    def partition_totals(self) -> DataFrame:
        """Return row count, distinct key count and revenue per partition of the published tables."""

        def compute_totals(name: str, table: Table) -> DataFrame:
            df = self.warehouse.read(table.spark, f"{self.database}.{name}")
            revenue = F.sum("total_amount") if table is self.star.facts else lit(None)
            return df.groupBy(
                lit(name).alias("table_name"), _partition_value(table)
            ).agg(
                count("*").alias("row_count"),
                count_distinct(_KEYS[name]).alias("key_count"),
                revenue.cast("double").alias("revenue"),
            )

        return reduce(
            DataFrame.union,
            (compute_totals(*entry) for entry in self.star.tables.items()),
        )

    def _changes_by(self, loaded_at: datetime, append_counts: DataFrame) -> DataFrame:
        """Return a merged load's row changes per table and partition.

        Fact table counts come from ``append_counts``. For dimensions, only the partitions written
        by the load are read.
        """
        load_ts = timestamp_ntz_literal(loaded_at)

        def diff_snapshots(table: Table) -> DataFrame:
            prev_version = table.version_before(load_step(loaded_at))
            partitions = table.changed_partitions(prev_version, prev_version + 1)
            snapshots = [
                table.read_at(v, partitions) for v in (prev_version, prev_version + 1)
            ]
            if "valid_to" in table.schema.names:
                snapshots = [
                    df.select(table.partition_by, _row_if_changed_at(df, load_ts))
                    for df in snapshots
                ]
            return count_row_changes(*snapshots, _partition_value(table))

        def count_changes(name: str, table: Table) -> DataFrame:
            counts = (
                append_counts if table is self.star.facts else diff_snapshots(table)
            )
            return counts.withColumns({"table_name": lit(name), "loaded_at": load_ts})

        tables = self.star.tables.items()
        return reduce(
            DataFrame.unionByName, (count_changes(*entry) for entry in tables)
        )


def _row_if_changed_at(versions: DataFrame, load_ts: Column) -> Column:
    """Return the packed row for SCD2 versions opened or closed at ``load_ts``, otherwise null.

    The load can only delete the other versions, so comparing their counts is sufficient.
    """
    is_changed = (col("valid_from") == load_ts) | (col("valid_to") == load_ts)
    return when(is_changed, packed(versions.columns)).alias("version")


def _partition_value(table: Table) -> Column:
    return col(table.partition_by).cast("string").alias("partition_value")


def count_row_changes(
    before: DataFrame, after: DataFrame, partition_col: Column
) -> DataFrame:
    """Return rows added, rows removed and the resulting row count for each changed partition.

    Rows are compared on all columns with null-safe equality, and duplicates count individually.
    """
    combined = before.withColumn("_new", lit(False)).union(
        after.withColumn("_new", lit(True))
    )
    return (
        combined.groupBy(*before.columns)
        .agg(expr("count_if(NOT _new) AS _before"), expr("count_if(_new) AS _after"))
        .groupBy(partition_col)
        .agg(
            expr("sum(greatest(_after - _before, 0)) AS rows_added"),
            expr("sum(greatest(_before - _after, 0)) AS rows_removed"),
            expr("sum(_after) AS row_count"),
        )
        .filter("rows_added + rows_removed > 0")
    )


def _count_appended_rows(table: Table, loads: DataFrame, first_step: Step) -> DataFrame:
    """Return ``count_row_changes`` metrics per ``loaded_at`` for appends from ``first_step`` on.

    Existing rows in the affected partitions are counted once, from file footers.
    """
    added = stage(loads.groupBy("loaded_at", table.partition_by).count())
    existing = table.read_at(
        table.version_before(first_step), table.partitions_of(added)
    )
    counts = added.unionByName(
        existing.groupBy(table.partition_by).count(), allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy(table.partition_by).orderBy(
        asc_nulls_first("loaded_at")
    )
    return counts.select(
        "loaded_at",
        _partition_value(table),
        col("count").alias("rows_added"),
        expr("0L AS rows_removed"),
        F.sum("count").over(cumulative_window).alias("row_count"),
    ).filter("loaded_at IS NOT NULL")


@writing_job
def warehouse_publish_star(
    spark: SparkSession,
    data_dir: str,
    database: str = DEFAULT_DATABASE,
    warehouse: Warehouse = Warehouse(),
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the warehouse tables with the stored star schema and return partition totals."""
    published = PublishedStar(spark, database, warehouse, output_dir)
    stored = {
        name: read_input(spark, data_dir, source)
        for source, name in STORED_TABLES.items()
    }
    published.replace(stored)
    return published.partition_totals()


@writing_job
def warehouse_apply_changes(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    warehouse: Warehouse = Warehouse(),
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the feed's loads to the published tables and return the per-partition change log.

    Resumes from the current state of ``database``, or bootstraps from the stored star schema if it
    is empty. If no database is given, performs a trial run in a new scratch database.
    """
    published = PublishedStar(
        spark, database or scratch_database(spark), warehouse, output_dir
    )
    bootstrap_star(spark, data_dir, published.star.path)
    published.publish()
    published.apply(read_input(spark, data_dir, "cleaned_feed"))
    return published.changes.read()

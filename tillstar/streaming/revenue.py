"""Streaming revenue aggregations over the feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.merge import find_new_rows, upsert
from tillstar.operators.skew import lookup
from tillstar.plans.mart import (
    MART_GROUP,
    rollup_aggregates,
    line_aggregates,
    select_mart_inputs,
    mart_table,
    format_mart,
    with_derived_metrics,
)
from tillstar.registry import job
from tillstar.reports.joins import with_place
from tillstar.reports.measures import line_count, revenue
from tillstar.schema import FEED_SCHEMA
from tillstar.sources.inputs import read_input, stream_input
from tillstar.sources.scratch import output_folder, stage
from tillstar.sources.table import Step, Table
from tillstar.streaming.runner import StreamRun, backfill, run_available_now


class LiveMart:
    """Maintains the monthly mart with exact distinct order counts, however late rows arrive.

    Sums are updated incrementally. An order increments a group's count only if it is not yet in
    the counted orders table. Each batch reads and rewrites only the affected month partitions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.mart = mart_table(spark, f"{path}/monthly_mart")
        self.counted = Table(
            spark,
            f"{path}/counted_orders",
            "order_id bigint, category string, payment_method string, order_month date",
            "order_month",
        )

    def start(self, feed: DataFrame, config: StreamRun) -> StreamingQuery:
        return config.start(select_mart_inputs(feed), self.apply)

    def apply(self, lines: DataFrame, step: Step) -> None:
        if self.counted.has(step):
            return
        key_cols = ["order_id", *MART_GROUP]
        orders = stage(lines.groupBy(*key_cols).agg(*line_aggregates()))
        months = self.mart.partitions_of(orders)
        new_orders = stage(
            find_new_rows(orders.select(*key_cols), self.counted.read(months), key_cols)
        )
        totals = (
            self.mart.read(months)
            .unionByName(orders, allowMissingColumns=True)
            .unionByName(
                new_orders.withColumn("orders_count", lit(1)), allowMissingColumns=True
            )
            .groupBy(*MART_GROUP)
            .agg(F.sum("orders_count").alias("orders_count"), *rollup_aggregates())
        )
        # Write the mart first: until the orders are recorded, a retry finds the same new orders.
        self.mart.replace_partitions(months, with_derived_metrics(totals), step)
        self.counted.append(new_orders, step)

    def result(self) -> DataFrame:
        return format_mart(self.mart.read())


class DailyRevenue:
    """Aggregates daily revenue and routes late rows to a separate table.

    Loads must arrive oldest first and must not be split across batches. A row is late if its
    order date is more than ``allowance_days`` before the latest order date of all earlier loads.
    Spark's built-in watermark is unsuitable because it silently drops late rows and advances
    per micro-batch rather than per load.
    """

    def __init__(
        self, spark: SparkSession, path: str, allowance_days: int = 14
    ) -> None:
        self.allowance_days = allowance_days
        self.late_rows = Table(spark, f"{path}/late_rows", FEED_SCHEMA)
        self.days = Table(
            spark,
            f"{path}/daily_revenue",
            "order_date date, line_count bigint, revenue double,"
            " late_lines bigint, late_revenue double",
        )

    def start(self, feed: DataFrame, config: StreamRun) -> StreamingQuery:
        return config.start(feed.filter("order_date IS NOT NULL"), self.apply)

    def apply(self, feed: DataFrame, step: Step) -> None:
        if self.days.has(step):
            return
        existing = self.days.read()
        load_totals = stage(
            feed.groupBy("loaded_at", "order_date").agg(line_count(), revenue())
        )
        high_watermarks = stage(self._newest_before_each(load_totals, existing))

        def flag_late_rows(df: DataFrame) -> DataFrame:
            is_late = expr(
                f"(datediff(newest_before, order_date) > {self.allowance_days}) IS TRUE"
            )
            return lookup(df, high_watermarks, ["loaded_at"]).withColumn(
                "late", is_late
            )

        increments = flag_late_rows(load_totals).selectExpr(
            "order_date",
            "if(late, 0, line_count) AS line_count",
            "if(late, 0, revenue) AS revenue",
            "if(late, line_count, 0) AS late_lines",
            "if(late, revenue, 0) AS late_revenue",
        )
        sums = [expr(f"sum({name}) AS {name}") for name in existing.columns[1:]]
        # Write the totals last, because a retry uses them to determine which rows are late.
        self.late_rows.append(flag_late_rows(feed).filter("late"), step)
        self.days.overwrite(
            existing.unionByName(increments).groupBy("order_date").agg(*sums), step
        )

    @staticmethod
    def _newest_before_each(load_totals: DataFrame, existing: DataFrame) -> DataFrame:
        """For each load, return the latest order date across all earlier loads.

        The window is unpartitioned but holds only one row per load.
        """
        preceding_loads = Window.orderBy("loaded_at").rowsBetween(
            Window.unboundedPreceding, -1
        )
        latest_date = greatest(
            F.max("day").over(preceding_loads),
            existing.agg(F.max("order_date")).scalar(),
        )
        per_load = load_totals.groupBy("loaded_at").agg(
            F.max("order_date").alias("day")
        )
        return per_load.select("loaded_at", latest_date.alias("newest_before"))


class RegionRevenue:
    """Aggregates weekly revenue by region and state, looked up by zip in the location dimension.

    Totals are kept in Spark's state store, one row per week and state. There is no watermark,
    so late rows are never dropped.
    """

    def __init__(self, path: str, locations: DataFrame) -> None:
        self.locations = locations
        self.weeks = Table(
            locations.sparkSession,
            f"{path}/region_revenue",
            "week_start date, region string, state string, line_count bigint, revenue double",
            "week_start",
        )

    def start(self, feed: DataFrame, config: StreamRun) -> StreamingQuery:
        lines = feed.filter("order_date IS NOT NULL").selectExpr(
            "trunc(order_date, 'week') AS week_start", "zip", "total_amount"
        )
        enriched = with_place(lines, self.locations, "region", "state")
        totals = enriched.groupBy("week_start", "region", "state").agg(
            line_count(), revenue()
        )
        return config.start(totals, self.apply, mode="update")

    def apply(self, updated_totals: DataFrame, step: Step) -> None:
        # Always evaluate the batch, even on a retry, because that commits it to the state store.
        # It holds full totals rather than increments, so the upsert is idempotent.
        upsert(self.weeks, updated_totals, ["week_start", "region", "state"])


@job
def stream_monthly_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the monthly mart with exact distinct order counts, including late-arriving rows."""
    root = output_folder(spark, output_dir)
    mart = LiveMart(spark, root)
    run_available_now(
        stream_input(spark, data_dir, "cleaned_feed"),
        mart.start,
        f"{root}/backfills/mart",
    )
    return mart.result()


@job
def stream_daily_revenue_late(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream daily revenue with 14 days of allowed lateness, reporting late rows separately."""
    root = output_folder(spark, output_dir)
    daily = DailyRevenue(spark, root)
    feed = read_input(spark, data_dir, "cleaned_feed")
    backfill(feed, "loaded_at", daily.start, f"{root}/backfills/days")
    return daily.days.read()


@job
def stream_region_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich streaming lines from the location dimension and aggregate weekly revenue by state."""
    root = output_folder(spark, output_dir)
    weekly = RegionRevenue(root, read_input(spark, data_dir, "stored_locations"))
    run_available_now(
        stream_input(spark, data_dir, "cleaned_feed"),
        weekly.start,
        f"{root}/backfills/regions",
    )
    return weekly.weeks.read()

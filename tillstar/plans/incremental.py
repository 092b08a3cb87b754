"""Incrementally load a feed into the star schema, recording applied loads in a ledger.

A load is all feed rows with the same ``loaded_at``. Loads take effect in order, oldest first,
but a backlog is batched into one pass so that each table is written once.

Each table records its last applied load, and the ledger is written after all five tables. If a
run fails at any point, the next run resumes it and updates only the tables that are behind.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, expr, lit, when

from tillstar.functions.dates import timestamp_ntz_literal
from tillstar.operators.dedupe import first_per_key
from tillstar.operators.scd2 import open_valid_to
from tillstar.plans.dimensions import date_validity_intervals
from tillstar.plans.star import Star, load_step, bootstrap_star
from tillstar.registry import writing_job
from tillstar.schema import VALIDITY
from tillstar.sources.inputs import read_input
from tillstar.sources.table import Step, Table


def apply_pending_loads(
    star: Star, feed: DataFrame, loads_per_pass: int = 100
) -> list[datetime]:
    """Apply the feed's loads that are not yet in the ledger, and return their timestamps.

    ``loads_per_pass`` does not change the result, only how often readers see a new state.
    """
    pending = star.pending_loads(feed)
    tables = star.tables.values()
    in_progress = [
        ts for ts in pending if any(table.has(load_step(ts)) for table in tables)
    ]
    offsets = range(len(in_progress), len(pending), loads_per_pass)
    for load_times in filter(
        None, [in_progress, *(pending[i : i + loads_per_pass] for i in offsets)]
    ):
        loads = feed.filter(
            col("loaded_at").isin([timestamp_ntz_literal(ts) for ts in load_times])
        )
        star.merge(loads, load_step(load_times[-1]))
        star.ledger.append(
            _build_ledger_rows(star, loads, load_times), load_step(load_times[-1])
        )
    return pending


def _row_counts_by_validity(
    star: Star, loads: DataFrame, first_step: Step
) -> dict[str, DataFrame]:
    """Count each table's rows by validity interval. Older rows may have a null ``valid_from``."""
    zips = loads.selectExpr("zip", "loaded_at AS valid_from").unionByName(
        star.locations.read_before(first_step).select("zip"), allowMissingColumns=True
    )
    locations = first_per_key(zips, ["zip"], "valid_from")
    facts = loads.withColumnRenamed("loaded_at", "valid_from")
    rows_by_table = {
        "dim_customers": star.customers.read(),
        "dim_products": star.products.read(),
        "dim_location": locations.withColumn("valid_to", open_valid_to()),
        "dim_date": date_validity_intervals(star.dates.read_before(first_step), loads),
        "fact_orders": facts.withColumn("valid_to", open_valid_to()),
    }
    counts = {name: df.groupBy(*VALIDITY).count() for name, df in rows_by_table.items()}
    baseline = _fact_count_before_load(star, first_step).select(
        open_valid_to(), open_valid_to(), "row_count"
    )
    return counts | {"fact_orders": counts["fact_orders"].union(baseline)}


def _fact_count_before_load(star: Star, first_step: Step) -> DataFrame:
    """Return the fact ``row_count`` before a load, from the ledger if no other job wrote since."""
    fact_counts = star.sizes_per_load().filter("table_name = 'fact_orders'")
    latest_entry = fact_counts.orderBy(desc("loaded_at")).first()
    if latest_entry and star.facts.took_in_a_row(
        load_step(latest_entry.loaded_at), first_step
    ):
        return fact_counts.filter(
            col("loaded_at") == timestamp_ntz_literal(latest_entry.loaded_at)
        )
    return star.facts.read_before(first_step).selectExpr("count(*) AS row_count")


def _build_ledger_rows(
    star: Star, loads: DataFrame, load_times: list[datetime]
) -> DataFrame:
    """Build ledger rows for the loads just merged, as running totals of row count deltas."""
    time_literals = [timestamp_ntz_literal(ts) for ts in load_times]
    delta_expr = (
        "stack(2, valid_from, count, 0L, valid_to, 0L, if(valid_to IS NULL, 0, count))"
    )
    deltas = [
        counts.selectExpr(f"'{name}'", delta_expr)
        for name, counts in _row_counts_by_validity(
            star, loads, load_step(load_times[0])
        ).items()
    ]
    zero_deltas = (
        star.spark.range(1)
        .select(explode(lit(list(star.tables))).alias("table_name"))
        .select("table_name", explode(array(*time_literals)).alias("time"))
        .selectExpr("*", "0 AS came", "0 AS went")
    )
    running_window = "OVER (PARTITION BY table_name ORDER BY loaded_at NULLS FIRST)"
    is_scd2 = "table_name IN ('dim_customers', 'dim_products')"
    return (
        reduce(DataFrame.union, deltas, zero_deltas)
        .withColumn("loaded_at", when(col("time").isin(time_literals), col("time")))
        .groupBy("loaded_at", "table_name")
        .agg(expr("sum(came) AS came"), expr("sum(came - went) AS stayed"))
        .selectExpr(
            "loaded_at",
            "table_name",
            f"sum(if({is_scd2}, came, stayed)) {running_window} AS row_count",
            f"sum(if({is_scd2}, stayed, NULL)) {running_window} AS open_rows",
        )
        .filter("loaded_at IS NOT NULL")
    )


@writing_job
def star_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending loads to the star schema and return each table's row count after each load."""
    star = bootstrap_star(spark, data_dir, output_dir)
    apply_pending_loads(star, read_input(spark, data_dir, "cleaned_feed"))
    return star.sizes_per_load()

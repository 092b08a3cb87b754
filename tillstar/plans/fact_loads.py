"""Fact table loads (append, idempotent append and upsert) and compaction.

Input tables are never modified. Each job works on the fact table in ``output_dir``,
which starts as a copy of the stored input table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstar.operators.dedupe import first_per_key, last_per_key
from tillstar.operators.merge import append_missing, upsert
from tillstar.plans.dimensions import build_fact_rows
from tillstar.plans.star import output_star, read_table_or_input, take_over
from tillstar.registry import writing_job
from tillstar.schema import FACT_COLUMNS, LINE_KEY
from tillstar.sources.inputs import read_input
from tillstar.sources.scratch import output_folder
from tillstar.sources.star_tables import star_table
from tillstar.sources.table import MAX_ROWS_PER_FILE, Table


def first_delivered_facts(feed: DataFrame) -> DataFrame:
    """Return the earliest fact row per order line, by ``row_id``."""
    return build_fact_rows(
        first_per_key(feed.selectExpr(*FACT_COLUMNS, "row_id"), LINE_KEY, "row_id")
    )


def last_delivered_facts(feed: DataFrame) -> DataFrame:
    """Return the latest fact row per order line, by ``row_id``."""
    return build_fact_rows(
        last_per_key(feed.selectExpr(*FACT_COLUMNS, "row_id"), LINE_KEY, "row_id")
    )


def append_new_lines(facts: Table, feed: DataFrame) -> None:
    """Idempotently append the order lines that are not yet in any month partition."""
    append_missing(facts, first_delivered_facts(feed), LINE_KEY)


def apply_corrections(facts: Table, feed: DataFrame) -> None:
    """Upsert the feed's order lines, rewriting only the affected month partitions."""
    upsert(facts, last_delivered_facts(feed), LINE_KEY)


def compact(source: DataFrame, target: Table) -> DataFrame:
    """Overwrite ``target`` with the distinct source rows and return monthly before/after metrics.

    ``source`` may be ``target.read()``. The target's ``max_rows_per_file`` controls file size.
    ``conflicting_lines`` counts the order lines that still have multiple distinct rows.
    """
    target.overwrite(source.distinct())
    before = source.groupBy("month").agg(
        expr("count(*) AS rows_before"), expr("sum(total_amount) AS revenue_before")
    )
    after = (
        target.read()
        .groupBy("month", *LINE_KEY)
        .agg(expr("count(*) AS variants"), expr("sum(total_amount) AS revenue"))
        .groupBy("month")
        .agg(
            expr("sum(variants) AS rows_after"),
            expr("sum(revenue) AS revenue_after"),
            expr("count_if(variants > 1) AS conflicting_lines"),
        )
    )
    return before.join(after, "month")


@writing_job
def load_fact_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append every feed row to the fact table without enforcing key uniqueness."""
    facts = take_over(output_star(spark, output_dir), data_dir, "stored_orders")
    facts.append(build_fact_rows(read_input(spark, data_dir, "cleaned_feed")))
    return facts.read()


@writing_job
def append_fact_idempotent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append only the order lines that are missing from the fact table."""
    facts = take_over(output_star(spark, output_dir), data_dir, "stored_orders")
    append_new_lines(facts, read_input(spark, data_dir, "cleaned_feed"))
    return facts.read()


@writing_job
def upsert_fact_partitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected order lines, replacing only the affected month partitions."""
    facts = take_over(output_star(spark, output_dir), data_dir, "stored_orders")
    apply_corrections(facts, read_input(spark, data_dir, "cleaned_feed"))
    return facts.read()


@writing_job
def compact_fact(
    spark: SparkSession,
    data_dir: str,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    output_dir: str | None = None,
) -> DataFrame:
    """Rewrite the fact table without exact duplicates and report the changes per month."""
    target = star_table(
        spark, output_folder(spark, output_dir), "fact_orders", max_rows_per_file
    )
    return compact(read_table_or_input(target, data_dir, "stored_orders"), target)

"""Clean raw string rows into the typed sales table.

The steps are, in order: deduplicate by order line, drop incomplete rows, cast and rename,
drop rows with a null order id or a mismatched total, derive the free units, and normalise
strings. Only the first step shuffles. Each step works on the columns it is given, so callers
can prune unneeded columns before that shuffle.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, upper, when

from tillstar.functions.parsing import parse_as, parse_bigint, parse_double
from tillstar.functions.text import is_blank, trim_or_empty
from tillstar.operators.dedupe import count_duplicates, min_row_per_key
from tillstar.operators.skew import is_skewed_key, is_sampled
from tillstar.registry import job, writing_job
from tillstar.schema import (
    CLEANED_COLUMNS,
    EXPORT_FIELDS,
    LINE_KEY,
    RAW_COLUMNS,
    STRING,
)
from tillstar.sources.inputs import read_input
from tillstar.sources.scratch import output_folder
from tillstar.sources.sinks import Warehouse, overwrite_folder, scratch_database

log = logging.getLogger(__name__)

# Raw columns that every order line must have, and the absolute tolerance for validating totals.
REQUIRED_COLUMNS = ["order_id", "order_date", "item_id", "qty_ordered", "price"]
TOTAL_TOLERANCE = 1e-6

# Validation failure reasons, in the order they are checked.
DEFECTS = ["null_required", "blank_required", "bad_order_id", "total_mismatch"]

_CONVERTED_FIELDS = [field for field in EXPORT_FIELDS if field.type != STRING]

# Line-level raw columns. The rest are order-level and repeat on every line of an order.
_LINE_COLUMNS = [
    "item_id",
    "sku",
    "qty_ordered",
    "price",
    "value",
    "discount_amount",
    "total",
    "category",
    "discount_percent",
]


@dataclass(frozen=True)
class CleaningCounts:
    """Validation metrics for the complete, deduplicated rows."""

    null_order_ids: int
    rows_with_order_id: int
    cleaned_rows: int


def select_columns_through(raw: DataFrame, last_column: str) -> DataFrame:
    """Select the raw columns up to and including ``last_column``.

    Deduplication compares columns from left to right, so cleaning only these columns
    gives the same values as cleaning whole rows.
    """
    return raw.selectExpr(*RAW_COLUMNS[: RAW_COLUMNS.index(last_column) + 1])


def is_incomplete() -> Column:
    """Return true for a raw row with a null or blank required column."""
    return reduce(or_, map(is_blank, REQUIRED_COLUMNS))


def totals_match(
    total: Column, value: Column, discount: Column, tolerance: float = TOTAL_TOLERANCE
) -> Column:
    """Check that total equals value minus discount within tolerance; null if any input is null."""
    return F.abs(total - (value - discount)) < tolerance


def first_defect() -> Column:
    """Return the first of ``DEFECTS`` that applies to a raw row, or null if the row is valid."""
    amounts = map(parse_double, ["total", "value", "discount_amount"])
    checks = [
        expr(" OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS)),
        is_incomplete(),
        parse_bigint("order_id").isNull(),
        ~totals_match(*amounts).eqNullSafe(True),
    ]
    return coalesce(*(when(check, name) for check, name in zip(checks, DEFECTS)))


def rename_and_cast(raw: DataFrame) -> DataFrame:
    """Rename and cast raw columns to the cleaned schema; unparseable values become null."""
    input_columns = set(raw.columns)
    casts = {
        f.raw: parse_as(f.raw, f.type)
        for f in _CONVERTED_FIELDS
        if f.raw in input_columns
    }
    return raw.withColumns(casts).withColumnsRenamed(
        {f.raw: f.name for f in EXPORT_FIELDS}
    )


def add_free_products(df: DataFrame) -> DataFrame:
    """Insert ``free_products`` (unpaid units) after ``quantity``; null if the price is zero."""
    columns = df.columns
    columns.insert(
        columns.index("quantity") + 1,
        "quantity - try_divide(line_value, unit_price) AS free_products",
    )
    return df.selectExpr(*columns)


def normalise_text(df: DataFrame) -> DataFrame:
    """Trim cleaned string columns, replace nulls with empty strings and upper-case ``state``."""
    exprs = {
        c: trim_or_empty(c)
        for c, dtype in df.dtypes
        if dtype == "string" and c in CLEANED_COLUMNS
    }
    if "state" in exprs:
        exprs["state"] = upper(exprs["state"])
    return df.withColumns(exprs)


def clean(
    raw: DataFrame,
    observation: Observation | None = None,
    tolerance: float = TOTAL_TOLERANCE,
) -> DataFrame:
    """Run all cleaning steps. ``observation`` collects the ``CleaningCounts`` metrics.

    Deduplication runs first, so an order line is dropped if its minimum row is invalid;
    ``validate_and_clean`` keeps a valid duplicate instead.
    """
    typed = rename_and_cast(min_row_per_key(raw, LINE_KEY).filter(~is_incomplete()))
    amounts = map(col, ["total_amount", "line_value", "discount_amount"])
    is_valid = col("order_id").isNotNull() & totals_match(*amounts, tolerance)
    # observe() collects the metrics during the write. It also keeps the filter from being pushed
    # down below the casts, where it would parse its columns a second time.
    observed = typed.observe(
        observation or Observation(),
        expr("count_if(order_id IS NULL) AS null_order_ids"),
        expr("count(order_id) AS rows_with_order_id"),
        count_if(is_valid).alias("cleaned_rows"),
    )
    return normalise_text(add_free_products(observed.filter(is_valid)))


def validate_and_clean(
    raw: DataFrame,
    keep_raw: Sequence[str] = (),
    dedupe: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Clean raw rows, validating first so an invalid duplicate never replaces a valid row.

    Columns in ``keep_raw`` are also kept unchanged, as ``raw_<column>``. For custom
    partitioning, pass a ``dedupe`` function that keeps the minimum valid row per order line.
    """
    valid = raw.filter(first_defect().isNull())
    deduped = dedupe(valid) if dedupe else min_row_per_key(valid, LINE_KEY)
    deduped = deduped.selectExpr(
        "*", *(f"{column} AS raw_{column}" for column in keep_raw)
    )
    return normalise_text(add_free_products(rename_and_cast(deduped)))


def _dedupe_clustered_by_order(valid: DataFrame, sample: DataFrame) -> DataFrame:
    """Keep the minimum row per order line, clustering by order for better shuffle compression.

    Co-locating an order's lines and grouping the order-level columns helps repeated values
    compress. Skewed orders are shuffled by line key instead, which spreads them across
    partitions and deduplicates them map-side.
    """
    is_skewed = is_skewed_key(sample, "order_id")
    shuffle_columns = sorted(valid.columns, key=lambda column: column in _LINE_COLUMNS)
    clustered = (
        valid.filter(~is_skewed)
        .select(shuffle_columns)
        .repartition("order_id")
        .select(valid.columns)
    )
    return min_row_per_key(clustered, LINE_KEY).union(
        min_row_per_key(valid.filter(is_skewed), LINE_KEY)
    )


def publish_cleaned(
    raw: DataFrame, folder: str, table: str, warehouse: Warehouse = Warehouse()
) -> tuple[DataFrame, CleaningCounts]:
    """Clean once, overwrite the folder and the table, and return the folder's rows with counts."""
    observation = Observation()
    cleaned = overwrite_folder(clean(raw, observation), folder)
    counts = CleaningCounts(**observation.get)
    log.info("rows with a null order id after conversion: %d", counts.null_order_ids)
    log.info("rows left without them: %d", counts.rows_with_order_id)
    log.info("rows left after checking totals: %d", counts.cleaned_rows)
    warehouse.overwrite(cleaned, table)
    return cleaned, counts


def cast_and_flag_failures(raw: DataFrame) -> DataFrame:
    """Apply ``rename_and_cast``; ``failed_columns`` lists non-blank columns that became null."""
    fields = sorted(_CONVERTED_FIELDS, key=lambda field: field.name)
    blank_flags = {f"_blank_{field.name}": is_blank(field.raw) for field in fields}
    failure_exprs = ", ".join(
        f"if({f.name} IS NULL AND NOT _blank_{f.name}, '{f.name}', NULL)"
        for f in fields
    )
    flagged = rename_and_cast(raw.withColumns(blank_flags))
    return flagged.selectExpr(
        "*", f"concat_ws(',', {failure_exprs}) AS failed_columns"
    ).drop(*blank_flags)


@writing_job
def clean_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Clean raw order lines and write them to the output folder and table."""
    folder = f"{output_folder(spark, output_dir)}/cleaned_sales"
    table = f"{database or scratch_database(spark)}.cleaned_sales"
    publish_cleaned(read_input(spark, data_dir, "raw_sales"), folder, table)
    return spark.table(table)


@job
def clean_sales_filter_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw order lines, validating them before deduplication."""
    raw = read_input(spark, data_dir, "raw_sales")
    sample = raw.select("order_id").filter(is_sampled())
    return validate_and_clean(
        raw, dedupe=partial(_dedupe_clustered_by_order, sample=sample)
    )


@job
def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every raw row without filtering, and list the columns that failed to cast."""
    return cast_and_flag_failures(read_input(spark, data_dir, "raw_sales"))


@job
def dedupe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical raw rows and count the occurrences of each."""
    return count_duplicates(read_input(spark, data_dir, "raw_sales"))


@job
def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by order line as ``clean`` does, leaving the values as raw strings."""
    return min_row_per_key(read_input(spark, data_dir, "raw_sales"), LINE_KEY)

"""Column profiling and type inference for raw data, before any cleaning."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id

from tillstar.functions.parsing import INTEGER_PATTERN, NUMBER_PATTERN
from tillstar.registry import job
from tillstar.sources.inputs import read_input

# A frequent-items sketch's count error is at most this factor * row count / items tracked.
_SKETCH_ERROR_FACTOR = 3.5

# Number of shards in the first merge stage. Limits both stages to 1,000 sketches per task
# for scans of up to a million input splits.
_MERGE_SHARDS = 1000


def _unpivot_cells(raw: DataFrame) -> DataFrame:
    return raw.unpivot([], None, "column_name", "cell")


def _with_zero_counts(counts: DataFrame, raw: DataFrame) -> DataFrame:
    """Add a zero-count row per column so that every column is reported even for empty input."""
    names = ", ".join(f"'{name}'" for name in raw.columns)
    zeros = raw.sparkSession.sql(
        f"SELECT explode(array({names})) AS column_name, 0L AS count"
    )
    return counts.unionByName(zeros, allowMissingColumns=True)


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return null, blank, padded and distinct counts, max length and mode per string column.

    Rows are pre-aggregated by value, so each metric is evaluated once per distinct value.
    """
    value_counts = _unpivot_cells(raw).groupBy("column_name", "cell").count()
    return (
        _with_zero_counts(value_counts, raw)
        .groupBy("column_name")
        .agg(
            expr("sum(if(cell IS NULL, count, 0)) AS null_count"),
            expr("sum(if(trim(cell) = '', count, 0)) AS blank_count"),
            expr("sum(if(trim(cell) NOT IN ('', cell), count, 0)) AS padded_count"),
            expr("count(cell) AS distinct_count"),
            expr("bigint(max(length(cell))) AS max_length"),
            expr(
                "min(struct(-count, cell)) FILTER (WHERE cell IS NOT NULL).cell AS top_value"
            ),
            expr("max(if(cell IS NULL, 0, count)) AS top_count"),
        )
    )


def infer_types(raw: DataFrame) -> DataFrame:
    """Count each string column's values by type and infer the narrowest type that fits them all."""
    # Every character that can start a number sorts before ':', so most text skips the regexes.
    value_type = expr(f"""CASE
            WHEN cell >= ':' THEN 'text'
            WHEN cell RLIKE r'{INTEGER_PATTERN}' THEN CASE
                WHEN try_cast(cell AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN 'int'
                WHEN try_cast(cell AS BIGINT) IS NOT NULL THEN 'bigint'
                ELSE 'double' END
            WHEN cell RLIKE r'{NUMBER_PATTERN}' THEN 'double'
            WHEN trim(cell) != '' THEN 'text' END AS kind""")
    type_counts = _unpivot_cells(raw).groupBy("column_name", value_type).count()
    count_exprs = [
        expr(f"sum(if(kind = '{name}', count, 0)) AS {name}_values")
        for name in ("int", "bigint", "double", "text")
    ]
    inferred_type_sql = """CASE
        WHEN text_values > 0 THEN 'string'
        WHEN double_values > 0 THEN 'double'
        WHEN bigint_values > 0 THEN 'bigint'
        WHEN int_values > 0 THEN 'int'
        ELSE 'string' END AS inferred_type"""
    column_stats = (
        _with_zero_counts(type_counts, raw).groupBy("column_name").agg(*count_exprs)
    )
    return column_stats.selectExpr("*", inferred_type_sql)


def with_inferred_types(raw: DataFrame) -> DataFrame:
    """Cast string columns to the types from ``infer_types``. Zip codes may lose leading zeros."""
    dtypes = dict(infer_types(raw).select("column_name", "inferred_type").collect())
    return raw.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in dtypes.items()}
    )


def find_heavy_hitters(
    raw: DataFrame, columns: Sequence[str], support: float = 0.005
) -> DataFrame:
    """Return values whose share of a column's non-null rows is roughly ``support`` or more.

    A single scan builds fixed-size frequent-items sketches with a frequency error of at most
    ``support / 10``. Every value at or above ``support`` is returned, and none below
    ``0.8 * support``. Sketches are merged in two stages to avoid a single-task bottleneck.
    """
    sketch_size = math.ceil(_SKETCH_ERROR_FACTOR / (support / 10))
    threshold = support * 0.9
    merged_sketch_sql = f"approx_top_k_combine(sketch, {sketch_size})"
    return (
        _unpivot_cells(raw.select(*columns))
        .filter("cell IS NOT NULL")
        .withColumn("shard", spark_partition_id() % _MERGE_SHARDS)
        .groupBy("column_name", "shard")
        .agg(
            expr(f"approx_top_k_accumulate(cell, {sketch_size}) sketch"),
            expr("count(*) cells"),
        )
        .groupBy("column_name")
        .agg(
            expr(
                f"approx_top_k_estimate({merged_sketch_sql}, {sketch_size}) AS heaviest"
            ),
            expr("sum(cells) AS cells"),
        )
        .selectExpr(
            "column_name", "cells", "inline(heaviest) AS (key_value, approx_rows)"
        )
        .filter(f"approx_rows >= {threshold} * cells")
        .drop("cells")
    )


@job
def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: missing values, padding, cardinality, max length and mode."""
    return profile_columns(read_input(spark, data_dir, "raw_sales"))


@job
def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type from all its values and count the non-numeric values."""
    return infer_types(read_input(spark, data_dir, "raw_sales"))


@job
def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters among the customer, item and zip keys in the raw data."""
    return find_heavy_hitters(
        read_input(spark, data_dir, "raw_sales"), ["cust_id", "item_id", "zip"]
    )

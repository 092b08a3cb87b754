"""Resolve overlapping validity periods in SCD Type 2 histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillstar.operators.ordered import add_window_columns
from tillstar.operators.skew import lookup
from tillstar.sources.scratch import stage


def resolve_overlaps(history: DataFrame, key: str) -> DataFrame:
    """Remove overlaps, keeping the effective version with the latest start at each point in time.

    A version interrupted by a shorter one resumes as a new row afterwards. Point-in-time
    attributes are unchanged and current keys stay current, but a plain join on key and period
    matches at most one row. Gaps are preserved because the key may really have been expired.
    """
    versions = history.filter("valid_to IS NULL OR valid_from < valid_to")
    timestamps = versions.selectExpr(
        key, "explode(array_compact(array(valid_from, valid_to))) AS _time"
    )
    window_kwargs = {"running": {"_cut": lit(1)}, "totals": {"_cuts": lit(1)}}
    boundaries = add_window_columns(
        timestamps.distinct(), [key], ["_time"], **window_kwargs, keys_from=history
    )
    effective_versions = _latest_effective_versions(versions, stage(boundaries), key)

    def add_lag_column(
        df: DataFrame, order_col: str, output_col: str, input_col: str
    ) -> DataFrame:
        previous = {output_col: col(input_col)}
        return add_window_columns(
            df, [key], [order_col], previous=previous, keys_from=history
        )

    transitions = add_lag_column(
        effective_versions, "_cut", "_before", "_began"
    ).filter("NOT _began <=> _before")
    periods = add_lag_column(
        transitions.withColumn("_age", -col("_cut")), "_age", "_until", "_time"
    )
    attributes = versions.withColumn("_began", col("valid_from"))
    return (
        lookup(
            periods, attributes, [key, "_began"], "inner", keys_from=effective_versions
        )
        .withColumns({"valid_from": col("_time"), "valid_to": col("_until")})
        .select(history.columns)
    )


def _latest_effective_versions(
    versions: DataFrame, boundaries: DataFrame, key: str
) -> DataFrame:
    """Return the latest effective version's start (``_began``) per key and numbered boundary.

    As in a segment tree, each version covers aligned blocks of 1, 2, 4, ... boundaries at both
    ends, and each boundary queries the blocks containing it. This avoids pairwise comparisons.
    """
    starts = boundaries.selectExpr(
        key, "_time AS valid_from", "_cut AS _first", "_cuts"
    )
    ends = boundaries.selectExpr(key, "_time AS valid_to", "_cut AS _end")
    latest_per_block = (
        versions.join(starts, [key, "valid_from"])
        .join(ends, [key, "valid_to"], "left")
        .selectExpr(key, "valid_from", "_first", "coalesce(_end, _cuts + 1) AS _end")
        .selectExpr(
            "*", "explode(sequence(0, int(log2(_end - _first + 0.5)))) AS _level"
        )
        .selectExpr(
            "*",
            "shiftright(_first - 1, _level) + 1 AS _low",
            "shiftright(_end, _level) - 1 _high",
        )
        .filter("_low <= _high")
        .selectExpr(
            key, "valid_from", "_level", "explode(array(_low, _high)) AS _block"
        )
        .groupBy(key, "_level", "_block")
        .agg(F.max("valid_from").alias("_began"))
    )
    boundary_blocks = boundaries.selectExpr(
        "*", "explode(sequence(0, int(log2(_cuts + 0.5)))) AS _level"
    )
    boundary_blocks = boundary_blocks.withColumn(
        "_block", expr("shiftright(_cut, _level)")
    )
    candidates = lookup(boundary_blocks, latest_per_block, [key, "_level", "_block"])
    return stage(
        candidates.groupBy(key, "_cut", "_time").agg(F.max("_began").alias("_began"))
    )

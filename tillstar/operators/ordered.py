"""Running totals, ranks, percentiles and runs, without sending a large group to one task."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    spark_partition_id,
    when,
)

from tillstar.operators.dedupe import packed
from tillstar.operators.skew import find_hot_keys, is_hot_key, shuffle_partition_count
from tillstar.sources.scratch import checkpoint


def add_window_columns(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    running: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add window columns for groups of any size, each sorted ascending by ``order``.

    Each mapping is keyed by output column name. ``running`` gives a cumulative sum through the
    current row (so ``lit(1)`` gives a row number), ``totals`` gives the group sum, and
    ``previous`` gives the previous row's value. Summed values must not be null.

    Non-skewed groups use a regular window. Hot groups, or all rows if ``by`` is empty, are
    range-partitioned into slices that are processed in parallel. See ``lookup`` for ``keys_from``.
    """
    window_cols = _WindowColumns(
        list(running or {}), list(totals or {}), list(previous or {})
    )
    hot_keys = find_hot_keys(df if keys_from is None else keys_from, by) if by else None
    df = df.withColumns({**(running or {}), **(totals or {}), **(previous or {})})
    if not by:
        return window_cols.in_slices(
            df.withColumn("_all", lit(0)), ["_all"], order
        ).drop("_all")
    if not hot_keys:
        return window_cols.in_groups(df, by, order)
    non_skewed = window_cols.in_groups(df.filter(~is_hot_key(by, hot_keys)), by, order)
    return non_skewed.union(
        window_cols.in_slices(df.filter(is_hot_key(by, hot_keys)), by, order)
    )


class _WindowColumns(NamedTuple):
    """The columns to be replaced by their running sum, group total or previous value."""

    running: list[str]
    totals: list[str]
    previous: list[str]

    def in_groups(
        self, df: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*by).orderBy(*order)
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {name: F.sum(name).over(running_frame) for name in self.running}
            | {name: F.sum(name).over(full_frame) for name in self.totals}
            | {name: lag(name).over(window) for name in self.previous}
        )

    def in_slices(
        self, df: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Compute windows per slice, prepending a carry row for the group's other slices."""
        # Range bounds are sampled, so checkpoint to keep the slices stable across both reads.
        # The source partition ID breaks ties, which lets equal rows span slices.
        sliced = checkpoint(
            df.withColumn("_source", spark_partition_id())
            .repartitionByRange(shuffle_partition_count(df), *by, *order, "_source")
            .select(*df.columns, spark_partition_id().alias("_slice"))
        )
        slice_summaries = sliced.groupBy(*by, "_slice").agg(
            *(F.sum(name).alias(name) for name in self.running + self.totals),
            *(max_by(name, packed(order)).alias(name) for name in self.previous),
        )
        slice_window = Window.partitionBy(*by).orderBy("_slice")
        preceding_frame = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_rows = slice_summaries.withColumns(
            {name: F.sum(name).over(preceding_frame) for name in self.running}
            | {name: F.sum(name).over(Window.partitionBy(*by)) for name in self.totals}
            | {name: lag(name).over(slice_window) for name in self.previous}
        )
        data_rows = sliced.drop(*self.totals).withColumn("_real", lit(True))
        combined = data_rows.unionByName(carry_rows, allowMissingColumns=True)
        windowed = self.in_groups(combined, [*by, "_slice"], ["_real", *order])
        return windowed.filter("_real").selectExpr(*df.columns)


def rank_histogram(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Prepare a histogram of ``value`` and ``weight`` (occurrence count) for ``percentile``."""
    weight = col("weight")
    return add_window_columns(
        checkpoint(histogram),
        by,
        ["value"],
        running={"up_to": weight},
        totals={"size": weight},
    )


def value_at(position: Column) -> Column:
    """Aggregate a ranked histogram to the group's value at a zero-based sorted position."""
    return F.min(when(col("up_to") > position, col("value")))


def percentile(percent: int) -> Column:
    """Aggregate a ranked histogram to an exact percentile, using linear interpolation."""
    scaled_position = f"({percent} * (size - 1))"
    lower = value_at(expr(f"{scaled_position} div 100")).cast("double")
    upper = value_at(expr(f"({scaled_position} + 99) div 100")).cast("double")
    fraction = expr(f"max({scaled_position} % 100) / 100")
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def collapse_runs(
    daily: DataFrame, key: str, date_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive days with the same state into runs.

    ``daily`` has one row per key and day, so the number of days bounds each window. The result has
    the key, a 1-based ``run_no``, the state, ``first_day``, ``last_day`` and a ``days`` count.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    state_changed = ~packed(state_cols).eqNullSafe(lag(packed(state_cols)).over(window))
    return (
        daily.withColumn("_changed", state_changed.cast("int"))
        .withColumn("run_no", F.sum("_changed").over(window))
        .groupBy(key, "run_no", *state_cols)
        .agg(
            F.min(date_col).alias("first_day"),
            F.max(date_col).alias("last_day"),
            count("*").alias("days"),
        )
    )

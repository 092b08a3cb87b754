"""Top-down daily revenue forecasts per category.

Category-level series are too noisy to estimate trend or weekly seasonality, so both are fitted
on total revenue, which is then allocated by each category's recent share. Spark aggregates the
fact table to daily totals and shares. The full history is used, with exponential time decay.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff, expr, lit, posexplode

from tillstar.registry import job
from tillstar.reports.joins import with_product
from tillstar.reports.measures import revenue
from tillstar.sources.inputs import read_stored
from tillstar.sources.scratch import checkpoint

FORECAST_START = date(2020, 6, 3)

TOTAL_HALF_LIFE_DAYS = 180
SHARE_HALF_LIFE_DAYS = 90

# The slope is regularised with a prior equivalent to a flat series of this many days.
TREND_DAMPING_DAYS = 60


def forecast_daily_total(history: np.ndarray, horizon_days: int) -> np.ndarray:
    """Forecast a daily series using a trend and multiplicative day-of-week seasonality.

    Upward trends are linear; downward trends level off before reaching zero. Trend and seasonality
    shrink smoothly towards a constant mean for shorter series. Values are clipped at two standard
    deviations above the mean so that promotional spikes do not bias the trend.
    """
    past = np.arange(-len(history), 0)
    future = np.arange(horizon_days)
    weights = 2 ** (past / TOTAL_HALF_LIFE_DAYS)
    if history @ weights <= 0:
        return np.zeros(horizon_days)

    def weighted_mean(values: np.ndarray) -> float:
        return np.average(values, weights=weights)

    stddev = np.sqrt(weighted_mean((history - weighted_mean(history)) ** 2))
    clipped = np.clip(history, 0, weighted_mean(history) + 2 * stddev)
    scaled = clipped / weighted_mean(clipped)
    centred_days = past - weighted_mean(past)
    slope = (
        weights
        @ (centred_days * scaled)
        / (weights @ centred_days**2 + TREND_DAMPING_DAYS**3 / 12)
    )

    def trend(offsets: np.ndarray) -> np.ndarray:
        change = slope * (offsets - weighted_mean(past))
        return np.where(change > 0, 1 + change, 1 / (1 + np.abs(change)))

    observed, expected = (
        np.bincount(past % 7, weights * series, 7) for series in (scaled, trend(past))
    )
    return (
        weighted_mean(clipped)
        * trend(future)
        * ((observed + 1) / (expected + 1))[future % 7]
    )


def forecast_categories(
    facts: DataFrame, products: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual revenue per category from ``start``, fitted on earlier days."""
    lines = facts.filter(
        col("order_date") < start + timedelta(days=horizon_days)
    ).select(
        "item_id", "total_amount", datediff("order_date", lit(start)).alias("offset")
    )
    sales = with_product(lines, products, "category", how="inner")
    daily_revenue = checkpoint(sales.groupBy("category", "offset").agg(revenue()))

    training = daily_revenue.filter("offset < 0")
    totals = dict(training.groupBy("offset").sum("revenue").collect())
    offsets = np.arange(min(totals, default=0), 0)
    history = np.array([totals.get(offset, 0.0) for offset in offsets])
    weighted_total = history @ 2 ** (offsets / SHARE_HALF_LIFE_DAYS)
    scaled_forecast = forecast_daily_total(history, horizon_days) / (
        weighted_total if weighted_total > 0 else np.inf
    )

    weighted_revenue = f"sum(revenue * pow(2, offset / {SHARE_HALF_LIFE_DAYS}))"
    return (
        training.groupBy("category")
        .agg(expr(f"greatest({weighted_revenue}, 0) AS weight"))
        .select(
            "*", posexplode(lit(scaled_forecast.tolist())).alias("offset", "per_unit")
        )
        .join(daily_revenue, ["category", "offset"], "left")
        .select(
            "category",
            date_add(lit(start), "offset").alias("forecast_date"),
            expr("coalesce(revenue, 0) AS actual_revenue"),
            expr("weight * per_unit AS forecast_revenue"),
        )
    )


@job
def category_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast four weeks of daily revenue per category, alongside actual revenue."""
    return forecast_categories(
        *read_stored(spark, data_dir, "orders", "products"), start
    )

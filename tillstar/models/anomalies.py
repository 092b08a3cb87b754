"""Anomaly detection for orders.

The model estimates each feature's empirical distribution. An order's surprisal for a feature is
the negative log of the share of orders at least as extreme, and its anomaly score is their sum,
as in Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution
Functions" (2022). The method is non-parametric, and each score reports its top contributor.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tillstar.functions.numbers import is_positive
from tillstar.operators.skew import lookup, stage_for_broadcast
from tillstar.operators.versions import current_versions
from tillstar.quality.star import median_prices
from tillstar.registry import job
from tillstar.sources.inputs import read_stored
from tillstar.sources.scratch import stage

# Order-level features; larger values are more anomalous.
FEATURE_COLUMNS = [
    "line_count",
    "units",
    "order_value",
    "price_factor",
    "discount_percent",
    "free_units",
]

# Weight of the category prior in an item's baseline price, measured in order lines.
CATEGORY_PRIOR_WEIGHT = 1

# Features are binned on a log scale, so model size is independent of data volume.
BINS_PER_E_FOLD = 20


def estimate_baseline_prices(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Shrink each item's median price towards its category prior, more so for rarely sold items."""
    categories = current_versions(products, "item_id", ["category"])
    items = stage(median_prices(facts).join(categories, "item_id", "left"))
    priors = items.groupBy("category").agg(
        expr("exp(avg(ln(median_price))) AS typical")
    )
    item_weight = f"item_lines / (item_lines + {CATEGORY_PRIOR_WEIGHT})"
    return lookup(
        items, stage_for_broadcast(priors), ["category"], nulls_match=True
    ).selectExpr(
        "item_id",
        f"typical * pow(median_price / typical, {item_weight}) AS usual_price",
    )


def build_order_features(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order with its ``FEATURE_COLUMNS``.

    ``price_factor`` is the largest factor by which a unit price is above or below its baseline.
    """
    lines = facts.select(
        "order_id",
        "order_date",
        "item_id",
        "total_amount",
        *(
            when(is_positive(name), col(name)).alias(name)
            for name in ("quantity", "unit_price", "discount_percent", "free_products")
        ),
    )
    return (
        lookup(lines, stage(estimate_baseline_prices(facts, products)), ["item_id"])
        .groupBy("order_id")
        .agg(
            expr("min(order_date) AS order_date"),
            expr("count(*) AS line_count"),
            expr("coalesce(sum(quantity), 0) AS units"),
            expr("round(sum(total_amount), 2) AS order_value"),
            expr(
                "coalesce(exp(max(abs(ln(unit_price / usual_price)))), 1) AS price_factor"
            ),
            expr("coalesce(max(discount_percent), 0) AS discount_percent"),
            expr("coalesce(round(sum(free_products), 4), 0) AS free_units"),
        )
    )


def score_orders(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return each order's features, ``unusual_score`` and top contributing feature."""
    orders = stage(build_order_features(facts, products))
    bins = {f"{feature}_bin": _bin(feature) for feature in FEATURE_COLUMNS}
    model = stage(
        orders.select(*(_bin(feature).alias(feature) for feature in FEATURE_COLUMNS))
        .unpivot([], None, "trait", "bin")
        .groupBy("trait", "bin")
        .count()
        .selectExpr(
            "trait",
            "bin",
            """ln(sum(count) OVER (PARTITION BY trait)
                  / sum(count) OVER (PARTITION BY trait ORDER BY bin DESC)) AS surprise""",
        )
    )
    scored = orders.withColumns(bins)
    for feature in FEATURE_COLUMNS:
        surprisal = model.filter(col("trait") == feature)
        surprisal = surprisal.selectExpr(
            f"bin AS {feature}_bin", f"surprise AS {feature}_surprise"
        )
        scored = lookup(scored, surprisal, [f"{feature}_bin"])
    contributions = ", ".join(
        f"struct({feature}_surprise AS size, '{feature}' AS name)"
        for feature in FEATURE_COLUMNS
    )
    return scored.selectExpr(
        *orders.columns,
        " + ".join(f"{feature}_surprise" for feature in FEATURE_COLUMNS)
        + " AS unusual_score",
        f"greatest({contributions}).name AS main_reason",
    )


def _bin(feature: str) -> Column:
    """Bin a feature's absolute value on a log scale, so large refunds score like large sales."""
    return expr(f"floor(log1p(abs({feature})) * {BINS_PER_E_FOLD})")


@job
def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order for anomalies in size, prices, discounts and free units."""
    return score_orders(*read_stored(spark, data_dir, "orders", "products"))

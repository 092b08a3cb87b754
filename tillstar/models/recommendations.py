"""Item-to-item recommendations.

An item's score for a customer is its share of all purchases, plus a boost for co-occurring with
the customer's past purchases. Items without a boost rank by popularity alone, so the only
candidates needed are the boosted items and the most popular unpurchased ones. This avoids
scoring each customer against the full catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, expr, lit, row_number

from tillstar.models.baskets import MIN_BASKETS, Baskets
from tillstar.operators.ordered import add_window_columns
from tillstar.operators.skew import lookup, shuffle_partition_count
from tillstar.registry import job
from tillstar.sources.inputs import read_input
from tillstar.sources.scratch import stage

TRAINING_END = date(2020, 4, 1)

# Weight of co-occurrence relative to popularity.
COOCCURRENCE_WEIGHT = 0.15
# Pseudo-count added to each item's order count to reduce confidence for rare items.
DAMPING_ORDERS = 10
# Minimum share of an item's orders that must contain another item to associate the two.
MIN_CONFIDENCE = 0.05

_RANKS_PER_CHUNK = 1000


def find_associated_items(
    purchases: DataFrame, min_baskets: int, min_confidence: float
) -> DataFrame:
    """Pair each item with every frequently co-purchased ``companion``, with smoothed confidence."""
    directed_pairs = (
        Baskets.of(purchases)
        .pairs(min_baskets)
        .selectExpr(
            "stack(2, item_a, item_b, orders_a, item_b, item_a, orders_b)"
            " AS (item_id, companion, orders)",
            "pair_orders",
        )
    )
    confidence = f"pair_orders / (orders + {DAMPING_ORDERS}) AS confidence"
    rules = directed_pairs.selectExpr("item_id", "companion", confidence)
    return rules.filter(col("confidence") >= min_confidence)


def recommend(
    purchases: DataFrame,
    top_k: int = 10,
    min_baskets: int = MIN_BASKETS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the ``top_k`` items in ``purchases`` that each customer has not yet bought.

    Association rules must meet both ``min_baskets`` and ``min_confidence``. Lower thresholds admit
    rarer pairs; 1 and 0 admit all pairs. The number of rules per item is at most its mean basket
    size divided by ``min_confidence``, which also bounds the candidates per purchase.
    """
    purchased = stage(purchases.select("customer_id", "item_id").distinct())
    item_counts = stage(
        purchased.groupBy("customer_id").agg(count("*").alias("owned_items"))
    )
    popularity = stage(_rank_by_popularity(purchased))

    rules = stage(find_associated_items(purchases, min_baskets, min_confidence))
    associated_items = lookup(purchased, rules, ["item_id"], "inner")
    signals = (
        _popular_candidates(item_counts, popularity, top_k)
        .selectExpr("customer_id", "item_id", "0D AS confidence", "false AS bought")
        .union(
            associated_items.selectExpr(
                "customer_id", "companion", "confidence", "false"
            )
        )
        .union(purchased.selectExpr("customer_id", "item_id", "0D", "true"))
    )
    candidates = (
        signals.groupBy("customer_id", "item_id")
        .agg(expr("sum(confidence) AS affinity"), expr("bool_or(bought) AS bought"))
        .filter("NOT bought")
    )
    shares = popularity.select("item_id", "share")
    scored = lookup(candidates, shares, ["item_id"], "inner", keys_from=signals)
    scored = lookup(
        scored, item_counts, ["customer_id"], "inner", keys_from=purchased
    ).withColumn(
        "score", expr(f"share + {COOCCURRENCE_WEIGHT} * affinity / owned_items")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "item_id")
    return (
        scored.withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= top_k)
        .select("customer_id", "item_rank", "item_id", "score")
    )


def _rank_by_popularity(purchased: DataFrame) -> DataFrame:
    """Return each item's ``share`` of all purchases and its 1-based popularity rank, ``place``."""
    buyer_counts = (
        purchased.groupBy("item_id").count().withColumn("descending", -col("count"))
    )
    return add_window_columns(
        buyer_counts,
        by=[],
        order=["descending", "item_id"],
        running={"place": lit(1)},
        totals={"purchases": col("count")},
    ).selectExpr("item_id", "place", "count / purchases AS share")


def _popular_candidates(
    item_counts: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Select enough of the most popular items per customer to include ``top_k`` unpurchased ones.

    Ranks are chunked and repartitioned first to avoid skew from customers with many purchases.
    """
    max_rank = f"owned_items + {top_k}"
    ranks = (
        item_counts.selectExpr(
            "*", f"explode(sequence(1, {max_rank}, {_RANKS_PER_CHUNK})) AS first"
        )
        .repartition(shuffle_partition_count(item_counts), "customer_id", "first")
        .selectExpr(
            "customer_id",
            f"explode(sequence(first, least(first + {_RANKS_PER_CHUNK - 1}, {max_rank}))) AS place",
        )
    )
    return lookup(ranks, popularity.select("place", "item_id"), ["place"], "inner")


@job
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    training_end: date = TRAINING_END,
    min_baskets: int = MIN_BASKETS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend ten new items to each customer based on historical orders."""
    facts = read_input(spark, data_dir, "stored_orders").dropna(
        subset=["customer_id", "item_id"]
    )
    training = facts.filter(col("order_date") < training_end)
    return recommend(training, min_baskets=min_baskets, min_confidence=min_confidence)

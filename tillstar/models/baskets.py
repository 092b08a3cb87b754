"""Market basket analysis. A basket is the set of distinct, non-null items in an order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstar.operators.cooccurrence import frequent_pairs, frequent_sets
from tillstar.operators.skew import lookup
from tillstar.registry import job
from tillstar.sources.inputs import read_input
from tillstar.sources.scratch import stage

MIN_BASKETS = 3


@dataclass(frozen=True)
class Baskets:
    """Distinct basket-item pairs (``members``) and the basket count per item (``items``)."""

    members: DataFrame
    items: DataFrame

    @classmethod
    def of(cls, facts: DataFrame) -> "Baskets":
        lines = facts.selectExpr("order_id AS basket", "item_id AS item")
        members = stage(lines.dropna().distinct())
        return cls(
            members, stage(members.groupBy("item").agg(F.count("*").alias("baskets")))
        )

    def count(self) -> int:
        return self.members.select("basket").distinct().count()

    def members_with_support(self, min_support: int) -> DataFrame:
        """Filter ``members`` to items with enough support to be part of a frequent itemset."""
        frequent_items = self.items.filter(col("baskets") >= min_support).select("item")
        return lookup(self.members, frequent_items, ["item"], "semi")

    def pairs(self, min_support: int = MIN_BASKETS) -> DataFrame:
        """Return frequent pairs with the counts ``pair_orders``, ``orders_a`` and ``orders_b``."""
        pairs = stage(
            frequent_pairs(self.members_with_support(min_support), min_support)
        )
        pair_counts = pairs.withColumnRenamed("baskets", "pair_orders")
        for side in "ab":
            item_counts = self.items.toDF(f"item_{side}", f"orders_{side}")
            pair_counts = lookup(
                pair_counts, item_counts, [f"item_{side}"], keys_from=pairs
            )
        return pair_counts


def association_rules(facts: DataFrame, min_support: int = MIN_BASKETS) -> DataFrame:
    """Return item pairs found in at least ``min_support`` baskets, with confidence and lift."""
    baskets = Baskets.of(facts)
    return baskets.pairs(min_support).selectExpr(
        "*",
        "pair_orders / orders_a AS confidence",
        f"double(pair_orders) * {baskets.count()} / (double(orders_a) * orders_b) AS lift",
    )


def bundles(facts: DataFrame, support_divisor: int = 2000) -> DataFrame:
    """Find itemsets with support >= ``1 / support_divisor`` and basket count >= ``MIN_BASKETS``."""
    baskets = Baskets.of(facts)
    basket_count = baskets.count()
    min_support = max(MIN_BASKETS, -(-basket_count // support_divisor))
    frequent_items = baskets.items.filter(col("baskets") >= min_support)
    return (
        frequent_items.selectExpr("array(item) AS items", "baskets")
        .union(frequent_sets(baskets.members_with_support(min_support), min_support))
        .selectExpr(
            "array_join(CAST(items AS ARRAY<STRING>), ',') AS itemset",
            "size(items) AS item_count",
            "baskets AS orders_count",
            f"baskets / {basket_count} AS support",
        )
    )


@job
def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items bought together in the same order, with confidence and lift."""
    return association_rules(read_input(spark, data_dir, "stored_orders"))


@job
def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of any size that are frequently ordered together."""
    return bundles(read_input(spark, data_dir, "stored_orders"))

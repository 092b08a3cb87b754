"""Exact frequent itemset mining that handles very large baskets.

Both miners take ``basket_items``: distinct ``(basket, item)`` rows, ideally pre-filtered to
items that individually meet the minimum support.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, expr, row_number

from tillstar.operators.skew import lookup, shuffle_partition_count
from tillstar.sources.scratch import stage

# Approximate limit on how many items from one basket a task pairs up at a time.
BLOCK_ITEMS = 512
MAX_DEFERRED_BASKETS = 4

# Maximum number of items that a task uses to extend one basket's prefix.
SHARE_ITEMS = 32


def frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose ``baskets`` count is at least ``min_support``.

    Large baskets use prefix filtering: a pair in ``min_support`` baskets still co-occurs in one
    after each item's ``min_support - 1`` largest baskets are excluded. Those baskets are deferred:
    they generate no candidates and are only checked for pairs found elsewhere. A basket holding
    a third of all rows therefore takes linear rather than quadratic time.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = stage(basket_sizes.filter(col("size") > BLOCK_ITEMS))
    if large_baskets.isEmpty():
        return _count_pairs(_small_basket_pairs(basket_items)).filter(
            col("baskets") >= min_support
        )

    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    large_basket_items = stage(lookup(basket_items, large_baskets, ["basket"], "inner"))
    deferred = stage(
        large_basket_items.withColumn("place", row_number().over(largest_first))
        .filter(col("place") <= min(min_support - 1, MAX_DEFERRED_BASKETS))
        .select("basket", "item")
    )
    candidates = _small_basket_pairs(
        lookup(basket_items, large_baskets, ["basket"], "anti")
    ).union(
        _large_basket_pairs(
            large_basket_items.join(deferred, ["basket", "item"], "anti")
        )
    )
    pair_counts = _add_deferred_counts(
        stage(_count_pairs(candidates)), deferred, large_basket_items, min_support
    )
    return pair_counts.filter(col("baskets") >= min_support)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))


def _small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate item pairs for baskets known to hold at most ``BLOCK_ITEMS`` items."""
    return (
        basket_items.groupBy("basket")
        .agg(expr("sort_array(collect_list(item)) AS items"))
        .selectExpr("items", "posexplode(items) AS (at, item_b)")
        .selectExpr("explode(slice(items, 1, at)) AS item_a", "item_b")
    )


def _large_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate item pairs for large baskets, using a blocked self-join to distribute the work."""
    num_blocks = f"int(ceil(size / {BLOCK_ITEMS}))"
    item_block = f"pmod(hash(item), {num_blocks})"
    all_blocks = f"explode(sequence(0, {num_blocks} - 1))"
    left = basket_items.selectExpr(
        "basket", "item AS item_a", f"{item_block} AS x", f"{all_blocks} AS y"
    )
    right = basket_items.selectExpr(
        "basket", "item AS item_b", f"{all_blocks} AS x", f"{item_block} AS y"
    )
    join_keys = ["basket", "x", "y"]
    joined = left.repartition(shuffle_partition_count(left), *join_keys).join(
        right.hint("merge"), join_keys
    )
    return joined.filter("item_a < item_b").select("item_a", "item_b")


def _add_deferred_counts(
    pairs: DataFrame,
    deferred: DataFrame,
    large_basket_items: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add counts from deferred baskets to the pairs that could still reach ``min_support``."""
    deferred_by_item = stage(
        deferred.groupBy("item").agg(collect_list("basket").alias("skipped"))
    )
    candidates = pairs
    for side in "ab":
        side_deferred = deferred_by_item.toDF(f"item_{side}", f"skipped_{side}")
        candidates = lookup(
            candidates, side_deferred, [f"item_{side}"], keys_from=pairs
        )
    deferred_sql = (
        "array_union(coalesce(skipped_a, array()), coalesce(skipped_b, array()))"
    )
    candidates = candidates.filter(
        f"baskets + size({deferred_sql}) >= {min_support}"
    ).selectExpr(
        "item_a", "item_b", "baskets", f"explode_outer({deferred_sql}) AS basket"
    )
    for side in "ab":
        membership = large_basket_items.selectExpr(
            "basket", f"item AS item_{side}", f"true AS holds_{side}"
        )
        candidates = lookup(candidates, membership, ["basket", f"item_{side}"])
    return candidates.groupBy("item_a", "item_b").agg(
        expr("max(baskets) + count_if(holds_a AND holds_b) AS baskets")
    )


def frequent_sets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return sorted arrays of two or more ``items`` found in at least ``min_support`` ``baskets``.

    Itemsets grow by one item per pass. Each basket is represented as rows of a frequent
    ``prefix`` and a ``tail`` of later items that could extend it; identical rows are aggregated
    into one with a ``weight``. Tails contain only frequent items, whose number does not grow
    with the data as long as the minimum support is a fixed fraction of the baskets.
    """
    pairs = stage(frequent_pairs(basket_items, min_support))
    paired_items = pairs.selectExpr("explode(array(item_a, item_b)) AS item").distinct()
    baskets = (
        lookup(basket_items, paired_items, ["item"], "semi")
        .groupBy("basket")
        .agg(expr("sort_array(collect_list(item)) AS tail"))
    )
    prefixes = _extend_prefixes(
        baskets.selectExpr("slice(tail, 1, 0) AS prefix", "tail", "1L AS weight")
    )
    levels = [pairs.selectExpr("array(item_a) AS prefix", "item_b AS item", "baskets")]
    while not levels[-1].isEmpty():
        prefixes = _extend_prefixes(_prune_infrequent(prefixes, levels[-1]))
        support_counts = (
            prefixes.selectExpr("prefix", "explode(tail) AS item", "weight")
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("baskets"))
        )
        levels.append(stage(support_counts.filter(col("baskets") >= min_support)))
    itemsets = reduce(DataFrame.union, levels)
    return itemsets.selectExpr("array_append(prefix, item) AS items", "baskets")


def _extend_prefixes(df: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item except the last; later items become the new tail.

    Identical rows are aggregated first, and long tails are split into chunks across tasks.
    """
    grouped = df.filter("size(tail) > 1").groupBy("prefix", "tail")
    weighted = grouped.agg(F.sum("weight").alias("weight"))
    chunks = weighted.selectExpr(
        "*", f"explode(sequence(1, size(tail) - 1, {SHARE_ITEMS})) AS first"
    )
    positions_sql = f"sequence(first, least(first + {SHARE_ITEMS}, size(tail)) - 1)"
    return stage(
        chunks.repartition(shuffle_partition_count(df), "prefix", "tail", "first")
        .selectExpr("*", f"explode({positions_sql}) AS place")
        .selectExpr(
            "concat(prefix, slice(tail, place, 1)) AS prefix",
            "slice(tail, place + 1, size(tail)) AS tail",
            "weight",
        )
    )


def _prune_infrequent(df: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Keep tail items that are frequent with the prefix; drop rows left with fewer than two."""
    extensions = frequent_itemsets.groupBy("prefix").agg(
        collect_list("item").alias("viable")
    )
    return (
        lookup(df, extensions, ["prefix"], "inner")
        .selectExpr("prefix", "array_intersect(tail, viable) AS tail", "weight")
        .filter("size(tail) > 1")
    )

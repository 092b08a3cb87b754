"""Suffix sorting by prefix doubling with discarding (Manber and Myers; Dementiev et al., 2008)."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tillstar.llm.corpus import workspace
from tillstar.operators.skew import lookup
from tillstar.session import SMALL_PARTITION, default_setting
from tillstar.sources.scratch import stage

# Lets AQE use a shuffled hash join instead of a sort-merge join when all partitions are this small.
# The join's hash table cannot spill and takes about ten times the size of its partition.
_SHUFFLED_HASH_JOIN_CONF = (
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
    SMALL_PARTITION,
)


def rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Compute each suffix's ``rank`` by its first ``2 ** level`` symbols, where not unique.

    ``symbols`` has ``text_no``, ``position``, ``symbol`` and ``reach``, the maximum prefix length
    to compare for that suffix; position plus reach must be non-decreasing within a text. Each
    iteration pairs a suffix's rank with the rank just past the prefix compared so far, and sorts
    the pairs. A suffix is discarded once it is unique or its reach is exhausted. Other columns are
    passed through.
    """
    levels = [_rerank_shared_suffixes(symbols, ["symbol"])]
    while not levels[-1].filter(col("reach") >= 2 ** len(levels)).isEmpty():
        pairs = _pair_ranks(levels[-1], offset=2 ** (len(levels) - 1))
        levels.append(_rerank_shared_suffixes(pairs, ["head", "tail"]))
    level_dfs = (
        ranks.withColumn("level", lit(level)) for level, ranks in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, level_dfs)


def _pair_ranks(ranks: DataFrame, offset: int) -> DataFrame:
    """Join each rank to the rank ``offset`` positions ahead.

    If that suffix was discarded, the pair is also unique, so the inner join can drop it.
    """
    heads = ranks.filter(col("reach") >= 2 * offset).withColumnRenamed("rank", "head")
    tails = ranks.selectExpr(
        "text_no", f"position - {offset} AS position", "rank AS tail"
    )
    return heads.join(tails, ["text_no", "position"])


def _rerank_shared_suffixes(suffixes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank duplicate keys in sorted order and drop the suffixes whose key is unique.

    Keys are aggregated before the sort and salted in the join to prevent skew from hot keys.
    """
    spark = suffixes.sparkSession
    with workspace(spark) as persist_result, default_setting(
        spark, *_SHUFFLED_HASH_JOIN_CONF
    ):
        suffixes = stage(suffixes)
        dup_keys = stage(
            suffixes.groupBy(*keys).count().filter("count > 1").drop("count")
        )
        ranks = stage(
            dup_keys.orderBy(*keys).withColumn("rank", monotonically_increasing_id())
        )
        return persist_result(lookup(suffixes, ranks, keys, "inner").drop(*keys))

"""Tests comparing connected components, frequent pairs and itemsets with brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import assert_rows, make_literal_df, collect_sorted_rows
from tillstar.operators import cooccurrence
from tillstar.operators.components import connected_components
from tillstar.operators.cooccurrence import frequent_pairs, frequent_sets


def make_basket_items_df(spark, baskets: list[list[int]]):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return make_literal_df(spark, rows, "basket bigint, item bigint")


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain = random.Random(0).sample(range(-300, 300), 600)
    star_edges = [(2**62, node) for node in range(1000, 1300)]
    edges = [*zip(chain, chain[1:]), *star_edges, (5000, 5000)]
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    roots_df = connected_components(
        make_literal_df(no_coalesce_session, edges, "node bigint, parent bigint")
    )
    star_component = [(node, 1000) for node in [*range(1001, 1300), 2**62]]
    assert (
        collect_sorted_rows(roots_df)
        == [(node, -300) for node in range(-299, 300)] + star_component
    )


@pytest.mark.parametrize("min_support", [1, 3, 7])
def test_pairs_are_exact_when_large_baskets_are_split_and_deferred(
    spark, monkeypatch, min_support
):
    monkeypatch.setattr(cooccurrence, "BLOCK_ITEMS", 6)
    rng = random.Random(1)
    sizes = [60, 50, 30, 30, 20, 20, 20, 9, 8, 7, *rng.choices(range(1, 7), k=150)]
    baskets = [sorted(rng.sample(range(max(size, 25)), size)) for size in sizes]
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_support
    ]
    assert_rows(
        frequent_pairs(make_basket_items_df(spark, baskets), min_support), expected
    )


def test_finds_itemsets_of_every_size_when_baskets_are_sharded(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "SHARE_ITEMS", 3)
    rng = random.Random(2)
    baskets = [sorted(rng.sample(range(12), rng.randint(1, 7))) for _ in range(60)]
    baskets += [[1, 3, 5, 7, 9, 11]] * 3 + [list(range(12))]
    counts = Counter(
        itemset
        for items in baskets
        for size in range(2, 13)
        for itemset in combinations(items, size)
    )
    expected = [
        (list(itemset), count) for itemset, count in counts.items() if count >= 4
    ]
    assert_rows(frequent_sets(make_basket_items_df(spark, baskets), 4), expected)

"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from tests.llm.rows import (
    LONG_TEXT,
    collect_by_text,
    numbered,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, collect_sorted_rows
from tillstar.llm import jaccard_join
from tillstar.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tillstar.llm.lsh_forest import LSHForest


def reference_similar_pairs(texts: list[str]) -> list[tuple]:
    word_lists = (text.lower().split() for text in texts)
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    pairs = combinations(range(len(texts)), 2)
    scored = (
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in pairs
    )
    return [pair for pair in scored if pair[2] >= 0.8]


@pytest.fixture(scope="module")
def texts():
    """Generate a corpus with varying degrees of similarity.

    Includes a large near-duplicate cluster, a transitive chain with dissimilar endpoints, pairs at
    the similarity threshold, and unrelated texts.
    """
    rng, corpus = random.Random(0), []
    for seed in [0] * 90 + [1, 1, 1, 2, 2, 2, *range(3, 30)]:
        words = generate_text(seed, 120).split()
        for _ in range(rng.randint(1, 2)):
            words[rng.randrange(120)] = generate_text(rng.random(), 1)
        corpus.append(" ".join(words))
    chain_words = generate_text(50, 400).split()
    corpus += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    for seed in range(60, 80):
        corpus += [
            " ".join(generate_text(seed, 54).split()[:size])
            for size in (54, 44 - seed % 2)
        ]
    return corpus


def test_finds_each_pair_once_when_a_large_cluster_is_split_into_blocks(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_WORDS", 10_000)
    expected = reference_similar_pairs(texts)
    assert sum(similarity == 0.8 for _, _, similarity in expected) >= 10
    assert_rows(find_similar_pairs(numbered(spark, texts)), expected)


def test_clusters_are_transitive_and_link_counts_include_duplicates(
    spark, texts, as_if_large
):
    texts = [*texts, *[texts[3]] * 100, texts[100].upper()]
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for left, right, _ in reference_similar_pairs(texts):
        min_id, max_id = sorted([cluster_ids[left], cluster_ids[right]])
        cluster_ids = [
            min_id if cluster_id == max_id else cluster_id for cluster_id in cluster_ids
        ]
        link_counts[left], link_counts[right] = (
            link_counts[left] + 1,
            link_counts[right] + 1,
        )
    result = cluster_near_duplicates(numbered(spark, texts)).drop("text")
    assert_rows(result, zip(range(len(texts)), cluster_ids, link_counts))
    deduplicated = drop_near_duplicates(numbered(spark, texts))
    assert_rows(deduplicated, [(doc_id, texts[doc_id]) for doc_id in set(cluster_ids)])


def test_large_cluster_is_connected_without_searching_all_tiles(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_WORDS", 5_000)
    original_search = jaccard_join._SimilaritySearch._search
    tile_counts = []
    results = []

    def search_and_count_tiles(self, placements, tiles, *args):
        tile_counts[-1] += tiles.count()
        return original_search(self, placements, tiles, *args)

    monkeypatch.setattr(
        jaccard_join._SimilaritySearch, "_search", search_and_count_tiles
    )
    for size_threshold in (1000, 20):
        monkeypatch.setattr(jaccard_join, "CROWD_TEXTS", size_threshold)
        tile_counts.append(0)
        docs = numbered(
            spark,
            [*texts, *(f"{generate_text(99, 60)} {suffix}" for suffix in range(300))],
        )
        results.append(collect_sorted_rows(drop_near_duplicates(docs), "doc_id"))
    assert results[0] == results[1] and tile_counts[1] < tile_counts[0] / 2


def test_lsh_node_collision_rate_matches_expected_probability():
    hash_lists = np.random.default_rng(0).integers(-(2**63), 2**63, (1000, 54)).tolist()
    forest = LSHForest()
    depth = LSHForest().meeting_depth()
    _, nodes = forest.plant(
        pa.array([*hash_lists, *(hashes[:44] for hashes in hash_lists)]), depth
    )
    collisions = nodes[:1000] == nodes[1000:]
    assert collisions.mean() == pytest.approx(0.8**depth, abs=0.01)
    assert collisions.any(axis=1).mean() >= 0.999


def test_higher_recall_shortens_prefix_and_unreachable_recall_raises():
    assert [
        LSHForest(target_recall=recall).meeting_depth() for recall in (0.9, 0.9999)
    ] == [8, 5]
    with pytest.raises(ValueError, match="more trees"):
        LSHForest(threshold=0.1).meeting_depth()


def test_handles_edge_case_rows_and_empty_input(spark):
    result = collect_by_text(
        cluster_near_duplicates(make_edge_case_documents(spark)),
        struct("class_id", "n_links"),
    )
    assert result[None] == result[""] == result[" \n\t"] == (1, 3)
    assert [result[generate_text(seed, 50)] for seed in (1, 2, 3)] == [
        (4, 1),
        (4, 0),
        (None, 0),
    ]
    assert result[LONG_TEXT] == (2**63 - 1, 0)
    deduplicated = drop_near_duplicates(make_edge_case_documents(spark))
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (None,),
        (-(2**63),),
        (1,),
        (4,),
        (4,),
        (2**63 - 1,),
    ]
    assert cluster_near_duplicates(numbered(spark, [])).isEmpty()

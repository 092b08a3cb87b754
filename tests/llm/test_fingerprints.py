"""Test fingerprints against the generalised Jaccard similarity of word counts."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from tests.llm.rows import (
    EDGE_CASE_ROWS,
    collect_by_id,
    numbered,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_literal_df, get_query_plan
from tillstar.llm import fingerprints as module
from tillstar.llm.fingerprints import SAMPLES, compute_fingerprints, estimate_similarity


def test_sample_collision_rate_matches_generalised_jaccard_similarity(spark):
    rng, texts, exact = random.Random(0), [], []
    for seed in range(300):
        words = generate_text(seed, rng.choice([2, 10, 80])).split()
        left_counts, right_counts = (
            Counter({w: rng.choice([1, 1, 2, 7, 30]) for w in words}) for _ in "ab"
        )
        texts += [" ".join(left_counts.elements()), " ".join(right_counts.elements())]
        exact.append(
            (left_counts & right_counts).total() / (left_counts | right_counts).total()
        )
    fingerprints = collect_by_id(
        compute_fingerprints(numbered(spark, texts)), "fingerprint"
    )
    pairs = zip(range(300), fingerprints[::2], fingerprints[1::2])
    pairs = make_literal_df(spark, pairs, "doc_id bigint, one string, other string")
    exact = np.array(exact)
    errors = (
        np.array(collect_by_id(pairs, estimate_similarity(col("one"), col("other"))))
        - exact
    )
    assert abs(errors.mean()) < 0.01
    assert errors.var() < 1.3 * np.mean(exact * (1 - exact) / SAMPLES)


def test_pruning_draws_does_not_change_fingerprints(spark, monkeypatch):
    docs = numbered(
        spark, [generate_text(seed, 300) + " often" * seed for seed in range(40)]
    )
    pruned = collect_by_id(compute_fingerprints(docs, samples=8), "fingerprint")
    monkeypatch.setattr(module, "_HOPELESS", 1e300)
    assert collect_by_id(compute_fingerprints(docs, samples=8), "fingerprint") == pruned


def test_fingerprint_depends_only_on_word_counts(spark):
    fingerprints = compute_fingerprints(
        numbered(spark, ["a b b", "B\na  b", "a a b", "c"])
    )
    original, reordered, reweighted, unrelated = collect_by_id(
        fingerprints, "fingerprint"
    )
    assert original == reordered and len({original, reweighted, unrelated}) == 3
    assert not re.search("Python|Arrow", get_query_plan(fingerprints))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = compute_fingerprints(make_edge_case_documents(spark)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(re.fullmatch("[0-9a-f]{512}", row.fingerprint) for row in rows)
    assert sorted(Counter(row.fingerprint for row in rows).values()) == [
        1,
        1,
        1,
        1,
        2,
        4,
    ]
    assert compute_fingerprints(numbered(spark, [])).isEmpty()

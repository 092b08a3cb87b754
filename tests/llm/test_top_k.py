"""Test histogram-based top-k selection against a full sort of the scores."""

import math
import random

import duckdb
import pytest
from pyspark.sql.functions import col

from tests.llm.rows import with_conflicting_columns
from tests.support import assert_rows, data_dir, make_literal_df, collect_sorted_rows
from tillstar.llm.queries import nearest_vectors
from tillstar.llm.top_k import quantize, top_k
from tillstar.registry import expected_sql


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_literal_df(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def reference_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, match_id, -score)
            for rank, (score, match_id) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize("size, bins", [(2, 4), (10**8, 2**14)])
def test_tiling_and_refinement_return_exact_top_k_with_many_ties(spark, size, bins):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.randint(-size, size) for _ in range(4)]) for vec_id in range(200)
    ]
    rows += [(vec_id, [size] * 4) for vec_id in range(200, 300)]
    result_df = top_k(
        make_vectors_df(spark, rows[::4]),
        make_vectors_df(spark, rows),
        5,
        block_rows=60,
        bins=bins,
    )
    assert_rows(result_df, reference_top_k(rows[::4], rows, 5))


def test_handles_edge_cases_fewer_than_k_rows_and_empty_input(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [0, 0, 9])]
    df = make_vectors_df(
        spark, [*valid_rows, (None, [9, 9]), (5, None), (6, [9, None])]
    )
    assert_rows(
        top_k(df, df, 5),
        reference_top_k([*valid_rows[:2], *valid_rows[3:]], valid_rows, 5),
    )
    assert top_k(df, make_vectors_df(spark, []), 5).isEmpty()
    assert top_k(make_vectors_df(spark, []), df, 5).isEmpty()


def test_rejects_vectors_whose_scores_could_overflow(spark):
    df = make_vectors_df(spark, [(1, [2**32]), (2, [2**32])])
    with pytest.raises(ValueError, match="too long"):
        top_k(df, df, 1)


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf]]
    df = make_literal_df(spark, enumerate(vectors), "at int, vector array<float>")
    quantized = dict(df.select("at", quantize(col("vector"), 256)).collect())
    assert quantized == {0: [128, -1], 1: None, 2: None, 3: None, 4: None}


def test_nearest_vectors_matches_reference_sql_on_sample_data(spark):
    folder = data_dir("sf0.01")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'")
    expected = connection.sql(expected_sql(nearest_vectors)).fetchall()
    assert collect_sorted_rows(nearest_vectors(spark, folder)) == sorted(expected)

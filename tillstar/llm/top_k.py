"""Exact top-k inner-product search by histogram selection.

Queries and candidates are hash-partitioned into blocks. Each pair of blocks (a tile) is scored by
matrix multiplication in one task, and the score matrix is never shuffled. Per-tile histograms are
aggregated to narrow each query's score range until it converges on the kth score. A final pass
selects the candidates at or above that threshold.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from tillstar.llm import blocks
from tillstar.llm.corpus import workspace
from tillstar.operators.skew import shuffle_partition_count
from tillstar.sources.scratch import stage

BLOCK_ROWS = 4096
BINS = 1024

_QUERY_BATCH_SIZE = 128
_MATCH_SCHEMA = "row_no long, query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any value is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    bins: int = BINS,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties
    are broken by ascending ID, and a query with fewer than ``k`` candidates returns all of them.
    Self-matches (same ID) are excluded. Queries are deduplicated, but candidates are not. Rows
    with a null ID, vector or component are dropped, and shorter vectors are zero-padded. Raises
    ``ValueError`` if scores could exceed 61 bits. If either input is empty, so is the result.
    """
    with workspace(queries.sparkSession) as persist_result:
        queries = _stage_with_id_and_norm(_filter_valid_vectors(queries).distinct())
        block_join = _BlockCrossJoin(
            queries,
            _stage_with_id_and_norm(_filter_valid_vectors(candidates)),
            block_rows,
        )
        score_bound = ceil(col("norm") * block_join.longest_candidate * (1 + 1e-9))
        ranges = queries.withColumns(
            {"low": -score_bound, "high": score_bound, "wanted": lit(k)}
        )
        while not ranges.filter("low < high").isEmpty():
            ranges = stage(_narrow_score_ranges(ranges, block_join, bins))

        matches_df = block_join.apply(ranges, _select_top_candidates, _MATCH_SCHEMA)
        rank = row_number().over(
            Window.partitionBy("row_no").orderBy(desc("score"), "vec_id")
        )
        ranked_df = matches_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        return persist_result(ranked_df.filter(col("rank") <= k))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed_df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _stage_with_id_and_norm(df: DataFrame) -> DataFrame:
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    return stage(
        df.withColumns({"row_no": monotonically_increasing_id(), "norm": norm})
    )


class _BlockCrossJoin:
    """Cross-joins query blocks with candidate blocks."""

    def __init__(
        self, queries: DataFrame, candidates: DataFrame, block_rows: int
    ) -> None:
        def compute_stats(df: DataFrame) -> tuple[int, float, int]:
            stats = df.selectExpr("count(*)", "max(norm)", "max(size(vector))").first()
            return stats[0] // block_rows + 1, stats[1] or 0.0, stats[2] or 0

        self.query_blocks, max_query_norm, query_dim = compute_stats(queries)
        self.candidate_blocks, self.longest_candidate, candidate_dim = compute_stats(
            candidates
        )
        self.candidates = candidates
        self.width = max(candidate_dim, query_dim)
        score_bound = max_query_norm * self.longest_candidate
        if score_bound >= 2**61:
            raise ValueError("these vectors are too long for exact 64-bit scores")
        # float64 multiplication is much faster, and is exact for integers below 2**53.
        self.number_type = np.float64 if score_bound < 2**52 else np.int64

    def apply(
        self, ranges: DataFrame, reducer: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Apply ``reducer(queries, ids, scores)`` to every tile, with candidates sorted by ID."""
        dim, dtype = self.width, self.number_type

        def to_matrix(table: pa.Table) -> np.ndarray:
            vectors = table["vector"].combine_chunks()
            padded = np.zeros((len(table), dim), dtype)
            padded[np.arange(dim) < blocks.get_lengths(vectors)[:, None]] = (
                vectors.flatten()
            )
            return padded

        def score_batches(
            queries: pa.Table, candidates: pa.Table
        ) -> Iterator[pa.Table]:
            ids = candidates["vec_id"].to_numpy()
            candidate_matrix = to_matrix(candidates).T
            for start in range(0, len(queries) or 1, _QUERY_BATCH_SIZE):
                batch = queries.slice(start, _QUERY_BATCH_SIZE)
                fields = ("row_no", "vec_id", "low", "high", "wanted")
                query_state = {name: batch[name].to_numpy() for name in fields}
                scores = (to_matrix(batch) @ candidate_matrix).astype(np.int64)
                scores[query_state["vec_id"][:, None] == ids] = -(2**62)
                yield pa.table(reducer(query_state, ids, scores))

        def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return pa.concat_tables(
                score_batches(queries, candidates.sort_by("vec_id"))
            )

        counts = {
            "query_block": self.query_blocks,
            "candidate_block": self.candidate_blocks,
        }

        def group_by_tile(df: DataFrame, hash_col: str, fanout_col: str) -> GroupedData:
            df = df.withColumn(hash_col, pmod(F.hash("row_no"), lit(counts[hash_col])))
            df = df.withColumn(
                fanout_col, explode(sequence(lit(0), lit(counts[fanout_col] - 1)))
            )
            return df.repartition(shuffle_partition_count(df), *counts).groupBy(*counts)

        left = group_by_tile(ranges, "query_block", "candidate_block")
        right = group_by_tile(self.candidates, "candidate_block", "query_block")
        return left.cogroup(right).applyInArrow(score_tile, schema)


def _narrow_score_ranges(
    ranges: DataFrame, block_join: _BlockCrossJoin, bins: int
) -> DataFrame:
    """Narrow each range to the bin containing its ``wanted``-th highest score.

    A range with fewer than ``wanted`` scores narrows to the bin containing its lowest score.
    """

    def build_histograms(queries: dict, _: np.ndarray, scores: np.ndarray) -> dict:
        low = queries["low"][:, None]
        high = queries["high"][:, None]
        bin_idx = (scores - low) // ((high - low) // bins + 1) + np.arange(len(low))[
            :, None
        ] * bins
        in_range_bins = bin_idx[(scores >= low) & (scores <= high)]
        counts = np.bincount(in_range_bins, minlength=len(low) * bins).reshape(-1, bins)
        # Prune bins with enough higher scores in this tile alone: they cannot hold the kth score.
        num_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, cols = np.nonzero((counts > 0) & (num_above < queries["wanted"][:, None]))
        return {
            "row_no": queries["row_no"][rows],
            "bin": cols,
            "scores": counts[rows, cols],
        }

    bin_desc_window = Window.partitionBy("row_no").orderBy(desc("bin"))
    kth_bin_df = (
        block_join.apply(ranges, build_histograms, "row_no long, bin long, scores long")
        .groupBy("row_no", "bin")
        .agg(F.sum("scores").alias("scores"))
        .withColumn("above", F.sum("scores").over(bin_desc_window) - col("scores"))
        .join(ranges.select("row_no", "wanted"), "row_no")
        .filter("above < wanted")
        .groupBy("row_no")
        .agg(F.min("bin").alias("bin"), F.max("above").alias("above"))
    )
    bin_width = f"((high - low) div {bins} + 1)"
    updated_cols = {
        "low": expr(f"low + bin * {bin_width}"),
        "high": expr(f"least(high, low + (bin + 1) * {bin_width} - 1)"),
        "wanted": expr("wanted - above"),
    }
    return (
        ranges.join(kth_bin_df, "row_no")
        .withColumns(updated_cols)
        .select(*ranges.columns)
    )


def _select_top_candidates(queries: dict, ids: np.ndarray, scores: np.ndarray) -> dict:
    """Select candidates above the kth score, plus up to ``wanted`` ties with the lowest IDs."""
    kth_score = queries["low"][:, None]
    is_tied = scores == kth_score
    is_eligible_tie = is_tied & (is_tied.cumsum(axis=1) <= queries["wanted"][:, None])
    query_idx, candidate_idx = np.nonzero((scores > kth_score) | is_eligible_tie)
    return {
        "row_no": queries["row_no"][query_idx],
        "query_id": queries["vec_id"][query_idx],
        "vec_id": ids[candidate_idx],
        "score": scores[query_idx, candidate_idx],
    }

"""Vectorized BPE merging over a batch of words, using an index from pairs to their positions."""

import heapq
from typing import NamedTuple

import numpy as np

_TOMBSTONE = -1


class Merges(NamedTuple):
    """A tokenizer's merge table. ``by_rank`` has the columns left id, right id and merged id."""

    by_rank: np.ndarray
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray

    @classmethod
    def ranked(cls, by_rank: np.ndarray) -> "Merges":
        pairs = _pair_keys(by_rank[:, 0], by_rank[:, 1])
        order = np.argsort(pairs)
        return cls(by_rank, pairs[order], order)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def apply_bpe_merges(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to concatenated words and return the token ids and new word offsets."""
    index = _PairIndex(np.insert(symbols, offsets, _TOMBSTONE), merges)
    while index.active_ranks:
        index.apply(heapq.heappop(index.active_ranks))
    remaining = np.flatnonzero(index.symbols != _TOMBSTONE)
    return index.symbols[remaining], np.searchsorted(
        remaining, offsets + np.arange(len(offsets))
    )


class _PairIndex:
    """A linked list of symbols, with words delimited by tombstones, and an index of pair positions.

    A merge only creates pairs of a higher rank than its own, so each rank is applied once.
    Deletion is lazy: stale positions stay in the index and are skipped when their rank is applied.
    """

    def __init__(self, symbols: np.ndarray, merges: Merges) -> None:
        self.symbols, self.merges = symbols, merges
        self.after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self.before = self.after - 2
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._enter(np.arange(len(symbols) - 1, dtype=np.int32))

    def _enter(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at these positions by merge rank."""
        pairs = _pair_keys(self.symbols[positions], self.symbols[self.after[positions]])
        order = np.argsort(pairs)
        pairs, positions = pairs[order], positions[order]
        starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))[
            : len(pairs)
        ]
        ends = np.append(starts[1:], len(pairs))[: len(pairs)]
        merge_pairs = self.merges.sorted_pairs
        merge_indices = np.searchsorted(merge_pairs, pairs[starts]) % len(merge_pairs)
        mergeable = merge_pairs[merge_indices] == pairs[starts]
        ranks = self.merges.sorted_ranks[merge_indices[mergeable]].tolist()
        for rank, start, end in zip(
            ranks, starts[mergeable].tolist(), ends[mergeable].tolist()
        ):
            if rank not in self.positions:
                heapq.heappush(self.active_ranks, rank)
            self.positions.setdefault(rank, []).append(positions[start:end])

    def apply(self, rank: int) -> None:
        """Merge every occurrence of the pair with this rank and index the resulting pairs."""
        left, right, merged = self.merges.by_rank[rank].tolist()
        symbols, after = self.symbols, self.after
        positions = np.concatenate(self.positions.pop(rank))
        positions = positions[
            (symbols[positions] == left) & (symbols[after[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = after[positions]
        symbols[positions], symbols[right_positions] = merged, _TOMBSTONE
        after[positions] = next_positions = after[right_positions]
        self.before[next_positions] = positions
        self._enter(np.concatenate([self.before[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.concatenate(
            [[True], self.after[positions[:-1]] != positions[1:]]
        )
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

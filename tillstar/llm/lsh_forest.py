"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over word shingles.

Each tree is a trie of labels, where a text's label is a sequence of MinHash values. Two texts with
Jaccard similarity ``s`` share a prefix of ``depth`` values in a tree with probability
``s ** depth``. Tries are stored as sorted labels, so a prefix lookup is a range scan.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillstar.llm import blocks

# A label is 64 bits: the tree index, followed by 7 bits from each of 8 MinHash values.
DEPTH = 8
_DIGIT_BITS = 7
MAX_TREES = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXTS_PER_BATCH = 64
_WORDS_PER_BATCH = 1 << 20


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(29)


def hash_shingles(
    words: pa.ListArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and each text's offsets into it.

    A text with fewer than ``shingle_size`` words, including an empty one, produces one shingle.
    """
    lengths = blocks.get_lengths(words)
    counts = np.maximum(lengths - shingle_size + 1, 1)
    starts = blocks.lengths_to_offsets(np.maximum(lengths, shingle_size))
    padded = np.zeros(starts[-1], np.uint64)
    padded[blocks.concat_ranges(starts[:-1], lengths)] = (
        words.flatten().to_numpy().view(np.uint64)
    )
    hashes = padded
    for step in range(1, shingle_size):
        hashes = _mix_hashes(hashes[:-1]) + padded[step:]
    return _mix_hashes(
        hashes[blocks.concat_ranges(starts[:-1], counts)]
    ), blocks.lengths_to_offsets(counts)


class LSHForest(NamedTuple):
    """LSH forest configuration: similarity threshold, shingle size, target recall and tree count."""

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    trees: int = 24

    def miss_chance(
        self, similarity: np.ndarray | float, depth: int
    ) -> np.ndarray | float:
        """Return the probability that two texts do not share a prefix of this depth in any tree."""
        return (1 - similarity**depth) ** self.trees

    def meeting_depth(self) -> int:
        """Return the maximum prefix depth that meets the target recall for pairs at the threshold."""
        if self.trees > MAX_TREES:
            raise ValueError(f"a forest has at most {MAX_TREES} trees")
        for depth in range(DEPTH, 0, -1):
            if self.miss_chance(self.threshold, depth) <= 1 - self.target_recall:
                return depth
        raise ValueError("the target recall needs more trees at this threshold")

    def plant(self, words: pa.ListArray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Compute the label and the 64-bit node id at ``depth`` for each text and tree."""
        hashes, offsets = hash_shingles(words, self.shingle_words)
        hashes = hashes.astype(np.uint32)
        seeds = np.arange(1, self.trees * DEPTH + 1, dtype=np.uint64)
        factors = _mix_hashes(seeds * _HASH_MULTIPLIER).astype(np.uint32) | 1
        min_hashes = [
            np.minimum.reduceat(hashes * factor, offsets[:-1]) for factor in factors
        ]
        values = _mix_hashes(np.array(min_hashes, np.uint64)).reshape(
            DEPTH, self.trees, -1
        )
        labels = nodes = np.arange(self.trees, dtype=np.uint64)[:, None]
        for value in values:
            labels = labels << np.uint64(_DIGIT_BITS) | value >> np.uint64(
                64 - _DIGIT_BITS
            )
        for value in values[:depth]:
            nodes = _mix_hashes(nodes + value)
        return labels.T.view(np.int64), nodes.T.view(np.int64)

    def links(
        self, words: pa.ListArray, labels: np.ndarray, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index pairs that meet the threshold, and their exact similarities.

        ``pair_mask`` selects the pairs to consider; its rows map to the leading texts and its
        columns to the trailing texts. The search starts with full-length prefixes and shortens them
        in all trees together. It stops when no pairs remain, or when the chance of a missed match
        satisfies the target recall. That chance is estimated from the matches found so far plus one
        hypothetical match at the threshold.
        """
        unchecked = pair_mask.copy()
        right_offset = len(labels) - pair_mask.shape[1]
        tries = _Tries(labels[right_offset:])
        shingle_sets = _ShingleSets(*hash_shingles(words, self.shingle_words))
        pairs = np.empty((0, 2), np.int32)
        similarities = np.empty(0)
        for depth in range(DEPTH, -1, -1):
            candidate_mask = unchecked & tries.sharing_prefix(
                labels[: len(pair_mask)], depth
            )
            if candidate_mask.any():
                unchecked &= ~candidate_mask
                candidates = (np.argwhere(candidate_mask) + [0, right_offset]).astype(
                    np.int32
                )
                scores = shingle_sets.jaccard(candidates)
                pairs = np.concatenate([pairs, candidates[scores >= self.threshold]])
                similarities = np.append(similarities, scores[scores >= self.threshold])
            if not unchecked.any():
                break
            miss_probs = self.miss_chance(
                np.append(similarities, self.threshold), depth
            )
            if (miss_probs / (1 - miss_probs)).sum() <= 1 - self.target_recall:
                break
        return pairs, similarities


class _Tries:
    """Prefix index over a set of texts, storing all trees in one sorted label array."""

    def __init__(self, labels: np.ndarray) -> None:
        self.texts, self.trees = labels.shape
        order = np.argsort(labels, axis=None)
        self.labels, self.owners = labels.ravel()[order], order // self.trees

    def sharing_prefix(self, labels: np.ndarray, depth: int) -> np.ndarray:
        """Return a mask of the (query, indexed) text pairs that share a prefix of this depth."""
        suffix_mask = (1 << _DIGIT_BITS * (DEPTH - depth)) - 1
        starts = np.searchsorted(self.labels, labels & ~suffix_mask)
        counts = np.searchsorted(self.labels, labels | suffix_mask, "right") - starts
        shares_prefix = np.zeros((len(labels), self.texts), bool)
        for batch_start in range(0, len(labels), _TEXTS_PER_BATCH):
            batch = slice(batch_start, batch_start + _TEXTS_PER_BATCH)
            query_indices = np.repeat(
                np.arange(len(labels))[batch], counts[batch].sum(axis=1)
            )
            match_positions = blocks.concat_ranges(
                starts[batch].ravel(), counts[batch].ravel()
            )
            shares_prefix[query_indices, self.owners[match_positions]] = True
        return shares_prefix


class _ShingleSets:
    """Per-text distinct shingle counts and bitmaps of the shingles shared with other texts."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray) -> None:
        num_texts = len(offsets) - 1
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        text_indices = np.repeat(np.arange(num_texts), np.diff(offsets))[order]
        is_new_hash = np.append(True, hashes[1:] != hashes[:-1])
        is_distinct = is_new_hash | np.append(
            True, text_indices[1:] != text_indices[:-1]
        )
        is_new_hash = is_new_hash[is_distinct]
        text_indices = text_indices[is_distinct]
        self.sizes = np.bincount(text_indices)
        is_shared = ~(is_new_hash & np.append(is_new_hash[1:], True))
        bit_positions = np.cumsum(is_new_hash[is_shared])
        self.bitmaps = np.zeros(
            (num_texts, bit_positions.max(initial=0) // 64 + 1), np.uint64
        )
        masks = np.uint64(1) << (bit_positions % 64).astype(np.uint64)
        np.add.at(self.bitmaps, (text_indices[is_shared], bit_positions // 64), masks)

    def jaccard(self, pairs: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            pairs, len(pairs) * self.bitmaps.shape[1] // _WORDS_PER_BATCH + 1
        )
        intersections = (
            self.bitmaps[batch[:, 0]] & self.bitmaps[batch[:, 1]] for batch in batches
        )
        intersection_sizes = np.concatenate(
            [np.bitwise_count(bits).sum(axis=1, dtype=int) for bits in intersections]
        )
        return intersection_sizes / (self.sizes[pairs].sum(axis=1) - intersection_sizes)

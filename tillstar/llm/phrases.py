"""Split texts into phrases at minimizers, so identical passages split the same way at any offset.

Among every ``span`` consecutive n-grams, the one with the minimum hash is an anchor. A phrase
extends from one anchor to the end of the next. The anchors determined entirely by a window of
``length`` bytes delimit its *core*; the bytes on either side of the core are its *flanks*. Two
windows are equal if and only if their cores have equal phrases and their flanks are equal.
"""

from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)
# Small enough to pack an n-gram's position and hash into 32 bits.
_HASH_BATCH_SIZE = 1 << 15


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that share a core, which is delimited by two anchors."""

    start: np.ndarray
    windows: np.ndarray
    first_anchor: np.ndarray
    last_anchor: np.ndarray

    def halves(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cover each core with a head and a tail of ``2 ** level`` phrases each.

        Return the level, the head start and the tail start.
        """
        level = np.log2(self.last_anchor - self.first_anchor).astype(int)
        return level, self.first_anchor, self.last_anchor - (1 << level)


class PhraseParse:
    """The anchors and window runs of a text of at least ``length`` bytes."""

    def __init__(self, text: bytes, length: int) -> None:
        self.text, self.length = text, length
        self.span = length // 3
        self.gram = min(1 << (length // 24).bit_length(), 16)
        self.anchors, span_starts = self._minimizers()
        last_span_offset = length - (self.span + self.gram - 1)
        starts = np.union1d(span_starts, span_starts - last_span_offset)
        starts = starts[(starts >= 0) & (starts <= len(text) - length)]
        self.runs = WindowRuns(
            starts,
            np.diff(starts, append=len(text) - length + 1),
            np.searchsorted(span_starts, starts, "right") - 1,
            np.searchsorted(span_starts, starts + last_span_offset, "right") - 1,
        )

    def _minimizers(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor and the start of the first span that selects it.

        Ties are broken by taking the leftmost n-gram.
        """
        data = np.frombuffer(self.text, np.uint8)
        overlap = self.span + self.gram - 2
        anchors, span_starts, prev_anchor = [], [], -1
        for start in range(0, len(data) - overlap, _HASH_BATCH_SIZE):
            argmins = self._least_grams(
                data[start : start + _HASH_BATCH_SIZE + overlap]
            )
            first_is_new = start + int(argmins[0]) != prev_anchor
            (changes,) = np.concatenate(
                [[first_is_new], argmins[1:] != argmins[:-1]]
            ).nonzero()
            anchors.append(start + argmins[changes].astype(int))
            span_starts.append(start + changes)
            prev_anchor = start + int(argmins[-1])
        return np.concatenate(anchors), np.concatenate(span_starts)

    def _least_grams(self, data: np.ndarray) -> np.ndarray:
        hashes = data.astype(np.uint32)
        for power in range(self.gram.bit_length() - 1):
            hashes = (
                hashes[: -(1 << power)] * _HASH_MULTIPLIERS[power]
                + hashes[1 << power :]
            )
        mins = hashes * _HASH_MULTIPLIERS[0] & 0xFFFF0000 | np.arange(
            len(hashes), dtype=np.uint32
        )
        width = 1
        while step := min(width, self.span - width):
            mins = np.minimum(mins[:-step], mins[step:])
            width += step
        return mins.astype(np.uint16)

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each phrase."""
        spans = zip(self.anchors[:-1].tolist(), (self.anchors[1:] + self.gram).tolist())
        hashes = [xxh3_64_intdigest(self.text[start:end]) for start, end in spans]
        return np.array(hashes, np.uint64).view(np.int64)

    def reaches(self) -> np.ndarray:
        """Return the maximum number of phrases within a single core, counting from each phrase."""
        phrase_indices = np.arange(len(self.anchors) - 1)
        last_run = np.searchsorted(self.runs.first_anchor, phrase_indices, "right") - 1
        return self.runs.last_anchor[last_run] - phrase_indices

    def naming_levels(self) -> np.ndarray:
        """Return a bitmask per phrase of the levels at which it starts a core's head or tail."""
        level, *starts = self.runs.halves()
        bitmasks = np.zeros(len(self.anchors) - 1, int)
        for start in starts:
            np.bitwise_or.at(bitmasks, start, 1 << level)
        return bitmasks

    def flanks(self, runs: WindowRuns) -> list[bytes]:
        """Return the bytes covered by each run's windows, excluding the core."""
        bounds = (
            runs.start,
            self.anchors[runs.first_anchor],
            self.anchors[runs.last_anchor] + self.gram,
            runs.start + runs.windows - 1 + self.length,
        )
        return [
            self.text[start:core_start] + self.text[core_end:end]
            for start, core_start, core_end, end in zip(
                *(bound.tolist() for bound in bounds)
            )
        ]

"""Suffix automaton construction and vectorized greedy longest-match parsing."""

from itertools import groupby

import numpy as np

from tillstar.llm import blocks

# Window size in bytes. Windows are parsed in lockstep, and phrases never cross a window boundary.
WINDOW = 256

# Sentinel for unused slots in the transition table. This byte never occurs in valid UTF-8.
_EMPTY_SLOT = 0xFF


def build_automaton(text: bytes) -> np.ndarray:
    """Build the suffix automaton of ``text`` as a single packed transition table.

    A state is an offset into the table, and the start state is 0. A transition on ``byte`` exists
    if it equals the low byte of the entry at ``state + byte``; the upper bits hold the next state.
    """
    transitions = _build_transitions(text)
    offsets = _assign_state_offsets(transitions)
    table = np.full(max(offsets) + 2 * 256, _EMPTY_SLOT, np.uint32)
    for offset, state_transitions in zip(offsets, transitions):
        for byte, target in state_transitions.items():
            table[offset + byte] = offsets[target] << 8 | byte
    return table


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online algorithm of Blumer et al. (1985)."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


def _assign_state_offsets(transitions: list[dict[int, int]]) -> list[int]:
    """Assign each state a unique offset with no slot collisions, highest out-degree first."""
    offsets = [0] * len(transitions)
    offset_used, slot_used = bytearray(256), bytearray(256)
    by_degree = sorted(
        range(len(transitions)), key=lambda state: -len(transitions[state])
    )
    for _, degree_group in groupby(
        by_degree, key=lambda state: len(transitions[state])
    ):
        offset = 0
        for state in degree_group:
            while offset_used[offset] or any(
                slot_used[offset + b] for b in transitions[state]
            ):
                offset += 1
                if offset + 256 > len(slot_used):
                    offset_used += bytes(4096)
                    slot_used += bytes(4096)
            offsets[state], offset_used[offset] = offset, True
            for byte in transitions[state]:
                slot_used[offset + byte] = True
    return offsets


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, automata: list[np.ndarray]
) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each text, for each automaton.

    A byte that is not in the automaton counts as its own phrase.
    """
    counts = -(-np.diff(offsets) // WINDOW)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    starts = (
        offsets[text_idx] + blocks.concat_ranges(np.zeros_like(counts), counts) * WINDOW
    )
    lengths = np.minimum(offsets[text_idx + 1] - starts, WINDOW)
    longest_first = np.argsort(-lengths)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    columns = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[
        starts[longest_first]
    ].T
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    byte_columns = [
        np.ascontiguousarray(column[:n]) for column, n in zip(columns, active_counts)
    ]
    per_window = (
        _count_window_phrases(table, byte_columns, len(text_idx)) for table in automata
    )
    return np.array(
        [np.bincount(text_idx[longest_first], row, len(counts)) for row in per_window]
    )


def _count_window_phrases(
    table: np.ndarray, byte_columns: list[np.ndarray], num_windows: int
) -> np.ndarray:
    dead_state = np.uint32(len(table) - 256)
    restart_states = np.where(
        table[:256] & 0xFF == np.arange(256), table[:256] >> 8, dead_state
    )
    states = np.full(num_windows, dead_state)
    phrase_counts = np.zeros(num_windows, np.uint16)
    for input_bytes in byte_columns:
        transitions = table.take(states[: len(input_bytes)] + input_bytes)
        is_mismatch = transitions.astype(np.uint8) != input_bytes
        phrase_counts[: len(input_bytes)] += is_mismatch
        states = np.where(
            is_mismatch, restart_states.take(input_bytes), transitions >> 8
        )
    return phrase_counts

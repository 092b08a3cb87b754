"""A weighted grammar for detecting abusive clauses, composed of five transducers.

A lexicon maps tokens to classes. The insult and threat transducers tag abuse and threats in each
clause. The target, negation and reported-speech transducers then weight each tag by its context,
so that "you idiot" counts double and "you are not an idiot" is heavily discounted.
"""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm import blocks
from tillstar.llm.transducers import Step, Transducer

# Word and punctuation classes, followed by the two weighted output tags (ABUSE and THREAT).
WORD, INSULT, BOOSTER, TARGET, SELF, SPEAKER, INTENT, VOW = range(8)
HARM, DOOM, NEGATOR, REPORT, PAUSE, CLAUSE_END, ABUSE, THREAT = range(8, 16)
_ALPHABET_SIZE = 16

# Fixed vocabulary for each token class, in English, German, French and Spanish.
CLASS_WORDS = {
    BOOSTER: "absolute complete damn filthy fucking total utter verdammter sale maldito",
    TARGET: "you your you're you'll u du dich dir dein deine tu toi vous tú eres usted",
    SELF: "yourself yourselves",
    SPEAKER: "i i'm we we're",
    INTENT: "will gonna going should hope deserve want wanna",
    VOW: "i'll we'll",
    HARM: "beat choke destroy hang hurt kill murder punch shoot stab strangle",
    DOOM: "die rot suffer",
    NEGATOR: "not no never nobody ain't aren't don't isn't wasn't won't wouldn't "
    "nicht kein keine nie pas jamais nunca",
    REPORT: "said says told tells wrote writes called calls claimed shouted quoted reported "
    "sagte nannte schrieb dit écrit dijo llamó escribió",
    PAUSE: ", :",
    CLAUSE_END: ". ! ? ; \n but aber mais pero",
}

# Seed lexicon, available without any training labels.
COMMON_INSULTS = (
    "asshole bastard bitch cretin dumbass idiot idiots imbecile jackass loser losers moron morons "
    "pathetic scum scumbag stupid worthless"
).split()
COMMON_INSULT_WEIGHT = 4.0

# A lexicon entry ending in this wildcard matches every word with that prefix.
STEM_MARK = "*"
STEM_LENGTHS = range(3, 9)

# Token class sequences that form a threat, allowing up to two other words between elements.
THREATS = {
    (SPEAKER, INTENT, HARM, TARGET): 10.0,
    (VOW, HARM, TARGET): 10.0,
    (TARGET, INTENT, HARM, SELF): 10.0,
    (CLAUSE_END, HARM, SELF): 10.0,
    (TARGET, INTENT, DOOM): 8.0,
    (SPEAKER, INTENT, TARGET, DOOM): 8.0,
}
_MAX_GAP = 2
# An imperative must start its clause or follow a single word such as "go".
_CLAUSE_START = ((CLAUSE_END,), _MAX_GAP - 1)


def _insult_step(boosted: bool, symbol: int) -> tuple[bool, int, float]:
    if symbol == INSULT:
        return boosted, ABUSE, 1.5 if boosted else 1.0
    return symbol == BOOSTER, symbol, 1.0


def _threat_step(
    state: tuple[tuple, int], symbol: int
) -> tuple[tuple[tuple, int], int, float]:
    matched, gap = state
    if weight := THREATS.get((*matched, symbol)):
        return ((), 0), THREAT, weight
    for prefix in ((*matched, symbol), (symbol,)):
        if any(threat[: len(prefix)] == prefix for threat in THREATS):
            return (prefix, 0), symbol, 1.0
    can_continue = matched and gap < _MAX_GAP and symbol != PAUSE
    return (matched, gap + 1) if can_continue else ((), 0), symbol, 1.0


def _make_scope_step(
    trigger: int, scope_size: int, multipliers: Mapping[int, float]
) -> Step:
    """Build a step that reweights the ``scope_size`` tokens after a trigger, up to a ``PAUSE``."""

    def step(remaining: int, symbol: int) -> tuple[int, int, float]:
        next_remaining = {trigger: scope_size, PAUSE: 0}.get(
            symbol, max(remaining - 1, 0)
        )
        return (
            next_remaining,
            symbol,
            multipliers.get(symbol, 1.0) if remaining else 1.0,
        )

    return step


def _reported_speech_step(voice: int, symbol: int) -> tuple[int, int, float]:
    """Discount tags after a reporting verb, unless it is in the first person, as in "I said"."""
    if voice == REPORT:
        return REPORT, symbol, 0.1 if symbol in (ABUSE, THREAT) else 1.0
    sets_voice = symbol == SPEAKER or (symbol == REPORT and voice != SPEAKER)
    return symbol if sets_voice else WORD, symbol, 1.0


def build_clause_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers."""
    cascade = [
        (False, _insult_step),
        (_CLAUSE_START, _threat_step),
        (0, _make_scope_step(TARGET, 4, {ABUSE: 2.0})),
        (0, _make_scope_step(NEGATOR, 4, {ABUSE: 0.1, THREAT: 0.05})),
        (WORD, _reported_speech_step),
    ]
    return reduce(
        Transducer.then, (Transducer.explore(*spec, _ALPHABET_SIZE) for spec in cascade)
    )


class ClauseScorer:
    """Scores texts by summing their matched clause weights, given a weighted insult lexicon."""

    def __init__(self, insults: Mapping[str, float]) -> None:
        self.grammar = build_clause_grammar()
        self.insults = dict(insults)
        self.classes = {
            word: symbol
            for symbol, words in CLASS_WORDS.items()
            for word in words.split(" ")
        }

    def evidence(self, token_lists: pa.ListArray) -> np.ndarray:
        """Return the total clause weight of each tokenized text."""
        tokens = token_lists.flatten().dictionary_encode()
        token_ids = tokens.indices.to_numpy()
        symbols, weights = self._look_up(tokens.dictionary)
        symbols = symbols[token_ids]
        text_offsets = blocks.lengths_to_offsets(blocks.get_lengths(token_lists))
        offsets = np.union1d(text_offsets, np.flatnonzero(symbols == CLAUSE_END) + 1)
        # Every pattern requires one of these classes, so skip clauses that have none.
        cue_positions = np.flatnonzero(np.isin(symbols, (INSULT, INTENT, VOW, SELF)))
        clause_idx = np.unique(np.searchsorted(offsets, cue_positions, "right") - 1)
        clause_weights = [
            self._clause_weight(symbols[start:end], token_ids[start:end], weights)
            for start, end in zip(
                offsets[clause_idx].tolist(), offsets[clause_idx + 1].tolist()
            )
        ]
        text_idx = np.searchsorted(text_offsets, offsets[clause_idx], "right") - 1
        return np.bincount(text_idx, clause_weights, len(token_lists)).astype(float)

    def _clause_weight(
        self, symbols: np.ndarray, ids: np.ndarray, weights: np.ndarray
    ) -> float:
        """Sum a clause's tag weights, counting a repeated token once at its maximum weight."""
        max_weight: dict[int, float] = {}
        for (tag, factor), token_id in zip(
            self.grammar.run(symbols.tolist()), ids.tolist()
        ):
            if tag in (ABUSE, THREAT):
                max_weight[token_id] = max(
                    max_weight.get(token_id, 0.0), factor * weights[token_id]
                )
        return sum(max_weight.values())

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class and weight. Insults use their highest-weight lexicon match."""
        stems = (
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), STEM_MARK, ""
            )
            for length in STEM_LENGTHS
        )
        weights = np.max(
            [_values(self.insults, keys, 0.0) for keys in (words, *stems)], axis=0
        )
        classes = _values(self.classes, words, WORD).astype(np.int8)
        is_insult = (weights > 0) & (classes == WORD)
        return np.where(is_insult, np.int8(INSULT), classes), np.where(
            is_insult, weights, 1.0
        )


def _values(mapping: Mapping[str, float], keys: pa.Array, default: float) -> np.ndarray:
    indices = pc.index_in(keys, pa.array(list(mapping), pa.string())).fill_null(
        len(mapping)
    )
    return np.array([*mapping.values(), default])[indices.to_numpy()]

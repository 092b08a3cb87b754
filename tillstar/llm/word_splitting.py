"""Vectorized word boundary detection matching byte-level BPE pre-tokenization.

A word is a run of letters, of digits or of other symbols, with an optional leading space; an
English contraction suffix; or any remaining whitespace.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

LETTER, DIGIT, MARK, SPACE = range(4)

# Suffixes that are split into a separate word when they follow an apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a word-start mask over concatenated UTF-8 texts: one entry per byte, plus the end."""
    classes = _byte_classes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    is_last_space = (classes == SPACE) & is_start[1:] & ~is_text_boundary[1:]
    is_start[1:] &= ~(is_last_space & (data == ord(" ")))
    last_space_idx = np.flatnonzero(is_last_space)
    while (is_continuation := data[last_space_idx] & 0xC0 == 0x80).any():
        last_space_idx -= is_continuation
    is_start[last_space_idx] = True

    apostrophe_idx = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        positions = apostrophe_idx
        for i, byte in enumerate(suffix, 1):
            positions = positions[~is_text_boundary[positions + i]]
            positions = positions[data[positions + i] == byte]
        is_start[positions + 1] = False
        is_start[positions + 1 + len(suffix)] = True
    return is_start


def _classify_char(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (DIGIT, "1"), (MARK, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return SPACE


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the UTF-8 character it belongs to."""
    ascii_table = bytes(_classify_char(chr(code)) for code in range(128)).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    lead_idx = np.flatnonzero(data >= 0xC0)
    byte_lengths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
    packed = np.zeros(len(lead_idx), np.uint32)
    for i in range(4):
        has_byte = byte_lengths > i
        packed[has_byte] = packed[has_byte] << 8 | data[lead_idx[has_byte] + i]
    unique, inverse = np.unique(packed, return_inverse=True)
    char_classes = [
        _classify_char(c.to_bytes(4).lstrip(b"\0").decode()) for c in unique.tolist()
    ]
    classes[data >= 0x80] = np.repeat(
        np.array(char_classes, np.uint8)[inverse], byte_lengths
    )
    return classes

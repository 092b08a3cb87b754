"""Byte-level BPE encoding and decoding.

Each task processes its partition in blocks. It pre-tokenizes a block into words, deduplicates
them, and applies merges in rank order using a shared index of pair positions. No shuffle is
required.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillstar.llm import blocks
from tillstar.llm.corpus import limit_arrow_batches, sanitize_text
from tillstar.llm.pair_index import Merges, apply_bpe_merges
from tillstar.llm.word_splitting import find_word_starts

# Maximum bytes of text per pair index. A task needs about 15 times this much memory.
BLOCK_BYTES = 8 << 20
_DECODE_BATCH_SIZE = 1 << 19


class Vocabulary(NamedTuple):
    """A byte-level BPE tokenizer: ID-to-bytes and byte-to-ID lookups, merges and special tokens."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: Merges
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a file of the tokenizers library, by default ``byte_bpe_50k.json`` in TOKENIZER_DIR.

        The vocabulary travels with the tasks, so executors do not need the file.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if not is_plain_byte_level or model["type"] != "BPE" or config["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        vocab = model["vocab"]
        byte_to_char = _bytes_to_unicode()
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_to_char)}
        special_ids = {
            item["content"].encode(): item["id"] for item in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.large_binary(),
            ),
            np.array([vocab[char] for char in byte_to_char], np.int32),
            Merges.ranked(np.array(merges, np.int32)),
            special_ids,
        )

    def encode_block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token IDs and each text's offsets into it."""
        data, offsets = blocks.flatten_to_bytes(texts)
        word_offsets = self._word_bounds(data, offsets)
        words = blocks.to_binary_array(data, word_offsets).dictionary_encode()
        dict_bytes, dict_offsets = blocks.flatten_to_bytes(words.dictionary)
        ids, id_offsets = apply_bpe_merges(
            self.byte_ids[dict_bytes], dict_offsets, self.merges
        )
        token_counts = np.diff(id_offsets)
        for token, special_id in self.special_ids.items():
            if (word_index := words.dictionary.index(token).as_py()) >= 0:
                ids[id_offsets[word_index]], token_counts[word_index] = special_id, 1
        word_indices = words.indices.to_numpy()
        token_counts = token_counts[word_indices]
        text_offsets = blocks.lengths_to_offsets(token_counts)[
            np.searchsorted(word_offsets, offsets)
        ]
        return (
            ids[blocks.concat_ranges(id_offsets[word_indices], token_counts)],
            text_offsets,
        )

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return word offsets. A special token is one word; each side of it is split separately."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        special_spans = [
            match.span()
            for span in text_spans
            for match in special_pattern.finditer(data, *span)
        ]
        is_word_start = find_word_starts(
            data, np.append(offsets, np.array(special_spans, np.int64))
        )
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        return np.flatnonzero(is_word_start)

    def decode_block(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs into a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self.spellings))
        data, token_offsets = blocks.flatten_to_bytes(
            self.spellings.take(ids[in_vocab])
        )
        list_offsets = blocks.lengths_to_offsets(in_vocab)[
            blocks.lengths_to_offsets(blocks.get_lengths(id_lists))
        ]
        texts = blocks.to_binary_array(data, token_offsets[list_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, else one from U+0100 up."""
    is_printable = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [
        chr(byte if is_printable[byte] else 256 + is_printable[:byte].count(False))
        for byte in range(256)
    ]


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, matching the ``tokenizers`` library's output.

    Special tokens in the text map to their IDs, but none are added. Texts are never truncated,
    and null or empty texts produce an empty array. Each input row produces one output row,
    including duplicates, so empty input stays empty. An existing ``ids`` column is replaced.
    """

    @arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in blocks.iter_array_blocks(batches, BLOCK_BYTES):
            yield blocks.to_list_array(*vocabulary.encode_block(texts))

    limit_arrow_batches(docs_df)
    return docs_df.withColumn("ids", encode_batches(sanitize_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    Null and unknown IDs are skipped, a null list decodes to an empty string, and invalid UTF-8
    becomes U+FFFD. The row count is unchanged. An existing ``decoded`` column is replaced.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            vocabulary.decode_block,
            blocks.iter_array_blocks(batches, _DECODE_BATCH_SIZE),
        )

    limit_arrow_batches(df)
    return df.withColumn("decoded", decode_batches("ids"))

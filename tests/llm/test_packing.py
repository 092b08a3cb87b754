"""Test sequence packing against a naive first-fit reference and by reconstructing the documents."""

import random
import struct
import zlib
from collections import Counter, defaultdict

from tests.llm.rows import (
    EDGE_CASE_ROWS,
    documents,
    numbered,
    make_edge_case_documents,
    generate_text,
)
from tests.support import data_dir, collect_sorted_rows
from tillstar.llm.packing import (
    assemble_sequences,
    chunk_documents,
    first_fit,
    pack_chunks,
)
from tillstar.llm.queries import packed_pieces


def check_sequence_lengths(packed, capacity: int) -> dict[int, int]:
    """Assert that no sequence has gaps, overlaps or overflow, and return each sequence's length."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] and 0 < length <= capacity - offset
        end_offsets[sequence_id] += length
    return end_offsets


def test_first_fit_matches_linear_scan():
    lengths = sorted(random.Random(0).choices(range(1, 101), k=777), reverse=True)
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 100)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(first_fit(lengths, len(lengths), 100)) == expected


def test_documents_can_be_reconstructed_from_packed_sequences(
    spark, vocabulary, library_ids
):
    texts = [generate_text(seed, seed % 45) for seed in range(200)]
    chunks = chunk_documents(numbered(spark, texts), vocabulary, end_id=1, capacity=64)
    packed = pack_chunks(chunks, capacity=64, pieces_per_group=100)
    lengths = check_sequence_lengths(packed, 64)
    sequences = {
        row[0]: row.ids for row in assemble_sequences(packed, -1, 64).collect()
    }
    assert {sequence_id: len(ids) for sequence_id, ids in sequences.items()} == {
        sequence_id: length if length.bit_count() == 1 else 64
        for sequence_id, length in lengths.items()
    }
    restored = defaultdict(list)
    for chunk in packed.orderBy("doc_id", "start").collect():
        ids = sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
        assert chunk.start == len(restored[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert chunk.doc_tokens == len(library_ids(texts[chunk.doc_id])) + 1
        restored[chunk.doc_id] += ids
    assert list(restored.values()) == [[*library_ids(text), 1] for text in texts]


def test_padding_overhead_is_low_on_sample_data(spark):
    lengths = check_sequence_lengths(packed_pieces(spark, data_dir("sf0.01")), 2048)
    assert sum(lengths.values()) > 0.995 * 2048 * len(lengths)


def test_duplicate_rows_are_distributed_across_groups(spark, vocabulary, as_if_large):
    chunks = chunk_documents(
        documents(spark, [(7, "same")] * 400), vocabulary, end_id=1
    )
    lengths = check_sequence_lengths(pack_chunks(chunks, pieces_per_group=100), 2048)
    assert len(lengths) == 4 and sum(lengths.values()) == 800


def test_handles_edge_case_rows_and_empty_input(spark, vocabulary, library_ids):
    packed = pack_chunks(
        chunk_documents(make_edge_case_documents(spark), vocabulary, end_id=1)
    )
    expected = [(doc_id, len(library_ids(text)) + 1) for doc_id, text in EDGE_CASE_ROWS]
    assert Counter(
        collect_sorted_rows(packed.filter("start = 0"), "doc_id", "doc_tokens")
    ) == Counter(expected)
    assert sum(check_sequence_lengths(packed, 2048).values()) == sum(
        num_tokens for _, num_tokens in expected
    )
    assert pack_chunks(
        chunk_documents(numbered(spark, []), vocabulary, end_id=1)
    ).isEmpty()

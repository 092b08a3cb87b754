"""Test byte-level BPE against the tokenizers library and with encode/decode round trips."""

import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import (
    collect_by_id,
    collect_by_text,
    numbered,
    make_edge_case_documents,
)
from tests.support import data_dir, make_literal_df, get_query_plan, collect_sorted_rows
from tillstar.llm import blocks, bpe
from tillstar.llm.queries import read_table, token_round_trip


def test_adversarial_texts_match_library_ids_across_blocks(
    spark, vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 5000)
    rng = random.Random(0)
    fragments = [
        *"aaas'tremvld  \n\t1.!é\xa0\u3000\x1c\x85漢😀\u0301\x00",
        "<|endoftext|>",
        "'ll",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    texts += [
        "a" * 9999,
        " " * 777,
        "=" * 1001,
        "ab" * 999,
        "<|endof",
        "text|>",
        "it'",
        "s",
    ]
    encoded = bpe.encode(numbered(spark, texts), vocabulary)
    assert collect_by_id(encoded, "ids") == [library_ids(text) for text in texts]
    assert "Exchange" not in get_query_plan(encoded)


@settings(deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(), min_size=1))
def test_arbitrary_unicode_matches_library_ids_and_round_trips(
    vocabulary, library_ids, texts
):
    ids = blocks.to_list_array(*vocabulary.encode_block(pa.array(texts)))
    assert ids.to_pylist() == [library_ids(text) for text in texts]
    assert vocabulary.decode_block(ids).to_pylist() == texts


def test_round_trip_handles_edge_case_rows_and_empty_input(spark, vocabulary):
    def round_trip(docs):
        return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)

    decoded = collect_by_text(round_trip(make_edge_case_documents(spark)), "decoded")
    assert decoded == {text: text or "" for text in decoded}
    assert round_trip(numbered(spark, [])).isEmpty()


def test_decode_skips_invalid_ids_and_replaces_incomplete_characters(
    spark, vocabulary, library_ids
):
    partial_char_ids = library_ids("😀")[:1]
    id_lists = [None, [], [None, -1, 10**6, *library_ids("a")], partial_char_ids]
    df = make_literal_df(spark, enumerate(id_lists), "doc_id bigint, ids array<int>")
    assert collect_by_id(bpe.decode(df, vocabulary), "decoded") == [
        "",
        "",
        "a",
        "\ufffd",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_round_trip_digests_match_reference_on_sample_data(spark, library_ids):
    def compute_digests(text: str) -> tuple:
        ids = library_ids(text)
        joined_ids = ",".join(map(str, ids))
        return (
            len(ids),
            sha256(joined_ids.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    docs = collect_sorted_rows(
        read_table(spark, data_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in docs]
    assert collect_sorted_rows(token_round_trip(spark, data_dir("sf0.001"))) == expected

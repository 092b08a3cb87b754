"""Test repeated-passage detection against a brute-force sliding-window count."""

import random
import re
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from hashlib import sha256
from multiprocessing import get_context

import pytest
from pyspark.sql.functions import col, count, count_distinct

from tests.llm.rows import (
    LONG_TEXT,
    collect_by_id,
    collect_by_text,
    numbered,
    make_edge_case_documents,
    generate_text,
)
from tests.support import data_dir, make_literal_df, collect_sorted_rows
from tillstar.llm.prefix_doubling import rank_suffixes
from tillstar.llm.queries import read_table, repeated_passages
from tillstar.llm.repeats import find_repeats, kept_bytes, kept_text
from tillstar.session import build_session


def reference_repeats(texts: list[str], length: int) -> list[list[tuple]]:
    def get_windows(text: str) -> list[bytes]:
        data = text.encode()
        return [data[i : i + length] for i in range(len(data) - length + 1)]

    counts = Counter(window for text in texts for window in get_windows(text))
    spans_by_doc = []
    for text in texts:
        repeat_mask = bytearray(len(text.encode()))
        for i, window in enumerate(get_windows(text)):
            if counts[window] > 1:
                repeat_mask[i : i + length] = b"x" * length
        spans_by_doc.append([match.span() for match in re.finditer(b"x+", repeat_mask)])
    return spans_by_doc


def test_prefix_doubling_ranks_only_shared_prefixes_in_sorted_order(spark):
    symbols = random.Random(0).choices([5, -7], k=150)
    rows = [
        (0, pos, symbol, min(8, len(symbols) - pos))
        for pos, symbol in enumerate(symbols)
    ]
    suffixes_df = make_literal_df(
        spark, rows, "text_no long, position int, symbol long, reach int"
    )
    ranked = collect_sorted_rows(
        rank_suffixes(suffixes_df), "level", "rank", "position"
    )
    for level in range(4):
        prefixes = [
            tuple(symbols[pos : pos + 2**level])
            for pos in range(len(symbols) - 2**level + 1)
        ]
        shared = sorted(
            (p, pos) for pos, p in enumerate(prefixes) if prefixes.count(p) > 1
        )
        assert [pos for row_level, _, pos in ranked if row_level == level] == [
            pos for _, pos in shared
        ]
        assert len(
            {rank for row_level, rank, _ in ranked if row_level == level}
        ) == len(dict(shared))


def ranks_in_little_memory(folder: str, suffixes: int) -> list[tuple]:
    """Rank suffixes of texts that each occur twice, in a new session with one task limited to ~70 MB."""
    spark_conf = {
        "spark.master": "local[1]",
        "spark.driver.memory": "1g",
        "spark.memory.fraction": "0.1",
        "spark.checkpoint.dir": folder,
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with build_session("little memory", spark_conf) as spark:
        symbols_df = spark.range(suffixes).selectExpr(
            "xxhash64(id div 10) AS text_no",
            "int(id % 10) AS position",
            f"xxhash64(id % {suffixes // 2}) AS symbol",
            "int(least(2, 10 - id % 10)) AS reach",
        )
        by_level = rank_suffixes(symbols_df).groupBy("level")
        return collect_sorted_rows(by_level.agg(count("*"), count_distinct("rank")))


def test_prefix_doubling_handles_input_larger_than_task_memory(tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        counts = pool.submit(ranks_in_little_memory, str(tmp_path), 1_000_000).result()
    assert counts == [(0, 1_000_000, 500_000), (1, 900_000, 450_000)]


def test_repeats_near_length_threshold_have_exact_byte_offsets(spark):
    rng = random.Random(1)
    source = generate_text(1, 3000)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(150, 260)] + generate_text(
            rng.random(), 2
        )

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(1, 4))) for _ in range(150)
    ]
    texts += [
        "x" * 199,
        "y" * 200,
        "z" * 201,
        "ab" * 101,
        LONG_TEXT,
        LONG_TEXT[56_000:59_000],
    ]
    assert collect_by_id(
        find_repeats(numbered(spark, texts)), "repeats"
    ) == reference_repeats(texts, 200)


@pytest.mark.parametrize(
    "length, letters", [(3, "abcdefghijklmnopqrstuvwxyz"), (24, "aaab")]
)
def test_handles_small_alphabets_and_skew_from_common_passage(
    spark, as_if_large, length, letters
):
    rng = random.Random(2)
    texts = ["".join(rng.choices(letters, k=rng.randrange(120))) for _ in range(150)]
    texts = [text + "a" * rng.randrange(90) + text[::-2] for text in texts]
    repeats_df = find_repeats(numbered(spark, texts), length)
    assert collect_by_id(repeats_df, "repeats") == reference_repeats(texts, length)


def test_partial_utf8_characters_are_dropped_from_text_but_kept_in_bytes(spark):
    spans = [{"start": 2, "end": 5}, {"start": 10, "end": 11}]
    ddl = "text string, repeats array<struct<start: int, end: int>>"
    df = make_literal_df(spark, [("aéb😀cde", spans), ("aé", [])], ddl)
    deduplicated_columns = (
        func(col("text"), col("repeats")) for func in (kept_bytes, kept_text)
    )
    assert df.select(*deduplicated_columns).collect() == [
        (b"a\xc3\x9f\x98\x80cd", "acd"),
        ("aé".encode(), "aé"),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    spans_by_text = collect_by_text(
        find_repeats(make_edge_case_documents(spark)), "repeats"
    )
    duplicate_text = generate_text(1, 50)
    assert {text: spans for text, spans in spans_by_text.items() if spans} == {
        duplicate_text: [(0, len(duplicate_text.encode()))]
    }
    assert find_repeats(numbered(spark, [])).isEmpty()


def test_digests_match_reference_on_sample_data(spark):
    texts = collect_by_id(read_table(spark, data_dir("sf0.001"), "documents"), "text")
    expected = []
    for doc_id, (text, spans) in enumerate(zip(texts, reference_repeats(texts, 200))):
        remaining = bytearray(text.encode())
        size = len(text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    assert (
        collect_sorted_rows(repeated_passages(spark, data_dir("sf0.001"))) == expected
    )

"""Test secret detection against a Python regex reference. All credentials are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, size, struct

from tests.llm.rows import (
    LONG_TEXT,
    collect_by_id,
    collect_by_text,
    documents,
    numbered,
    make_edge_case_documents,
)
from tests.support import data_dir, get_query_plan
from tillstar.llm import trigrams
from tillstar.llm.queries import read_table, secret_spans
from tillstar.llm.secrets import BASE_RULES, RULES, SecretRule, find_secrets, redacted


def reference_secret_spans(text: str, rules=RULES, whole: bool = False) -> list[tuple]:
    spans = sorted(
        (
            match.start(0 if whole else rule.group),
            rule_index,
            rule.kind,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(kind, start, end) for start, _, kind, end in spans]


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return {"all": all, "any": any}[query.needs](
        matches_query(term, text) for term in query.terms
    )


def test_spans_match_full_scan(spark, any_size):
    rng = random.Random(0)
    parts = [
        "PassWord",
        "api_key",
        "apikey",
        "token",
        "secret",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "😀",
    ]
    parts += [
        "AKIA",
        "EXAMPLE00000",
        "0123456789abcdef",
        "x" * 7,
        "\n",
        "Bearer ",
        "://u:",
        "@",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        "token=secret: abcdefghij",
        f"-----BEGIN PRIVATE KEY-----\n{'A' * 40}\n-----END PRIVATE KEY-----",
        f"ghp_{'x' * 36} xoxb-{'0' * 10} eyJ{'x' * 8}.eyJ{'x' * 8}.x",
    ]
    expected = [reference_secret_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert collect_by_id(find_secrets(numbered(spark, texts)), "secrets") == expected


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)
    atoms = [
        "ab",
        "abc",
        "c",
        "B",
        "[ab]",
        "[^a]",
        ".",
        "(abb|c)",
        "(?:bca|cab)",
        "(a|)",
        "é",
    ]
    selective_count = 0
    for _ in range(400):
        quantifiers = rng.choices(["", "", "", "?", "*", "+", "{2}", "{1,2}"], k=4)
        pattern = rng.choice(["", "(?i)"]) + "".join(
            rng.choice(atoms) + q for q in quantifiers
        )
        query = trigrams.build_trigram_query(pattern)
        selective_count += query != trigrams.MATCH_ALL
        for _ in range(100):
            text = "".join(rng.choices("aaabbbccBé", k=16))
            assert matches_query(query, text) or not re.search(pattern, text), (
                pattern,
                text,
            )
    assert selective_count > 200


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{32,}", r"key|\d+", "(abc)*", r"\p{L}x", "[a[b]]cd"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigrams.build_trigram_query(pattern) == trigrams.MATCH_ALL


def test_postings_are_intersected_and_only_candidates_are_verified(spark):
    docs = numbered(spark, ["key-1", "KEY", "ey-1", "ey- key"])
    index = trigrams.build_index(docs)
    candidates_df = trigrams.search_index(
        index, {"found": trigrams.build_trigram_query(r"key-\d")}
    )
    assert candidates_df.collect() == [(0, 0b1001)]
    rules = [SecretRule("key", r"key-\d")]
    assert collect_by_id(find_secrets(docs, rules, index), size("secrets")) == [
        1,
        0,
        0,
        0,
    ]
    assert collect_by_id(
        find_secrets(docs, rules, index.limit(0)), size("secrets")
    ) == [0, 0, 0, 0]


def test_overlapping_secrets_get_one_placeholder(spark):
    texts = [f"é token={'a1' * 16}zz and AKIA{'X' * 12}", "nothing here", None]
    secrets_df = find_secrets(numbered(spark, texts))
    assert collect_by_id(secrets_df, redacted(col("text"), col("secrets"))) == [
        "é token=<SECRET> and <SECRET>",
        *texts[1:],
    ]


def test_finds_thousands_of_secrets_at_end_of_long_text_with_null_id(spark):
    text = LONG_TEXT + " token=12345678" * 3000
    secrets_df = find_secrets(documents(spark, [(None, text), (None, "")]))
    assert sorted(row.secrets for row in secrets_df.collect()) == [
        [],
        reference_secret_spans(text),
    ]
    assert not re.search("Python|Arrow", get_query_plan(secrets_df))


def test_handles_edge_cases_and_empty_input(spark, any_size):
    assert not any(
        collect_by_text(
            find_secrets(make_edge_case_documents(spark)), "secrets"
        ).values()
    )
    assert find_secrets(numbered(spark, [])).isEmpty()


def test_base_span_digests_match_reference_on_sample_data(spark):
    folder = data_dir("sf0.01")
    texts = collect_by_id(read_table(spark, folder, "documents"), "text")
    spans_by_doc = [
        reference_secret_spans(text, BASE_RULES, whole=True) for text in texts
    ]
    serialized_spans = [
        ",".join("%s:%d:%d" % span for span in spans) for spans in spans_by_doc
    ]
    assert any(serialized_spans)
    digests = [sha256(spans.encode()).hexdigest() for spans in serialized_spans]
    assert collect_by_id(secret_spans(spark, folder), "base_sha256") == digests


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    expected = {
        "😀 Token = '12345678'": (1, 0, 0, "assign:2:19"),
        "password=1234567": (0, 0, 0, ""),
        "token=x secret=12345678": (1, 0, 0, "assign:8:23"),
        f"apikey=AKIA{'0' * 32}": (1, 1, 1, "assign:0:43,access:7:43,hex:11:43"),
        None: (0, 0, 0, ""),
    }
    numbered(spark, expected).write.parquet(f"{tmp_path}/documents.parquet")
    result_struct = struct("n_assign", "n_access", "n_hex", "spans", "base_sha256")
    assert collect_by_id(secret_spans(spark, str(tmp_path)), result_struct) == [
        (*row, sha256(row[-1].encode()).hexdigest()) for row in expected.values()
    ]

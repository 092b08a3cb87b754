"""Detect and redact credentials using only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. The query is evaluated against a trigram
index to find candidate documents, and the regex runs only on those. A rule with no required
trigrams, such as a run of hex digits, falls back to a full scan.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    concat,
    expr,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillstar.llm import trigrams
from tillstar.llm.corpus import evaluate_once, unwrap_rows, sanitize_text, wrap_rows
from tillstar.operators.skew import lookup
from tillstar.sources.scratch import stage


class SecretRule(NamedTuple):
    """A secret detection rule. Capture group ``group`` holds the secret and must end the match.

    Matches are leftmost and non-overlapping. Those whose secret is shorter than ``min_length``
    are then dropped. The reported span covers only the secret, unless ``whole_match`` is set, in
    which case it also covers the matched prefix, such as the variable name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Password and key assignments, cloud access key IDs, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials identifiable by their published formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/=\r\n]+)",
        group=1,
        min_length=32,
    ),
    SecretRule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"),
    SecretRule("code_host_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("bearer", r"\bBearer ([\w.~+/=-]+)", group=1, min_length=20),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) spans, sorted by start, then rule.

    Offsets are 0-based code point positions, and ``end`` is exclusive. ``index`` is a precomputed
    ``trigrams.build_index`` result for these documents; if omitted, an index of the rules' trigrams
    is built. Candidate bitmaps (one bit per document and rule) are broadcast if small enough.

    Returns one row per input row, including rows with a null or duplicate ``doc_id``, so empty
    input gives empty output. Null and empty texts have no spans, and long texts are never
    truncated. An existing ``secrets`` column is overwritten.
    """
    rule_cols = [f"rule_{i}" for i in range(len(rules))]
    queries = {
        name: trigrams.build_trigram_query(rule.pattern)
        for name, rule in zip(rule_cols, rules)
    }
    queries = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }
    wrapped_df = wrap_rows(
        docs, block=trigrams.posting_block(), bit=trigrams.posting_bit()
    )
    if queries:
        if index is None:
            index = trigrams.build_index(
                docs, trigrams.collect_trigrams(queries.values())
            )
        wrapped_df = lookup(
            wrapped_df, stage(trigrams.search_index(index, queries)), ["block"]
        )

    text, rule_spans = sanitize_text("row.text"), []
    for rule_idx, (name, rule) in enumerate(zip(rule_cols, rules)):
        is_candidate = expr(f"({name} & bit) != 0") if name in queries else lit(True)
        has_match = when(is_candidate, text.rlike(rule.pattern))
        rule_spans.append(
            when(has_match, _spans(text, rule, rule_idx)).otherwise(array())
        )
    secrets = transform(
        sort_array(concat(*rule_spans)),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return unwrap_rows(wrapped_df, secrets=secrets)


def _spans(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return a rule's spans. End offsets are the cumulative sum of gap and match lengths."""
    pattern = lit(rule.pattern)
    matches, secrets = (
        regexp_extract_all(text, pattern, group) for group in (0, rule.group)
    )
    segment_lengths = zip_with(
        split(text, pattern), matches, lambda gap, match: length(gap) + length(match)
    )
    spans = zip_with(
        matches if rule.whole_match else secrets,
        _prefix_scan(segment_lengths, lambda left, right: left + right),
        lambda span_text, end: struct(
            (end - length(span_text)).alias("start"),
            lit(rule_idx).alias("order"),
            lit(rule.kind).alias("kind"),
            end.alias("end"),
        ),
    )
    return array_compact(
        zip_with(
            spans,
            secrets,
            lambda span, secret: when(length(secret) >= rule.min_length, span),
        )
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima by recursive doubling; appending one by one is quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
    )


def redacted(text: Column, secrets: Column, placeholder: str = "<SECRET>") -> Column:
    """Replace each secret in the text with a placeholder, merging overlapping spans."""

    def replace_spans(full_text: Column) -> Column:
        gaps = zip_with(
            _prefix_scan(array_prepend(secrets["end"], 0), greatest),
            array_append(secrets["start"], length(full_text)),
            lambda start, end: when(
                start <= end, substring(full_text, start + 1, end - start)
            ),
        )
        return array_join(gaps, placeholder)

    return when(size(secrets) > 0, evaluate_once(text, replace_spans)).otherwise(text)

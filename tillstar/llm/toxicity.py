"""Toxicity scoring using a weighted clause grammar and a lexicon learned from labelled data."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    desc,
    exp,
    expr,
    lit,
    lower,
    regexp_extract_all,
    replace,
    xxhash64,
)

from tillstar.llm import blocks
from tillstar.llm import toxicity_grammar as grammar
from tillstar.llm.corpus import (
    limit_arrow_batches,
    unwrap_rows,
    sanitize_text,
    workspace,
    wrap_rows,
)
from tillstar.operators.skew import lookup, shuffle_partition_count
from tillstar.sources.scratch import stage

MAX_EXAMPLES = 20_000
MAX_ENTRIES = 20_000

# A word or stem enters the lexicon if it is at least MIN_ODDS times as frequent in toxic examples
# as in clean ones, and if in at least MIN_EXAMPLES toxic examples its significance reaches
# MIN_SHARE of the highest significance in that example.
MIN_ODDS = 2.0
MIN_EXAMPLES = 3
MIN_SHARE = 0.1

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?|[.!?;,:\n]"
_BLOCK_TOKENS = 1 << 20


class ToxicityModel(NamedTuple):
    """Insult weights and the coefficients that map ``_features`` to log odds.

    The defaults need no training: a single common insult is classified as toxic unless it is
    negated or in reported speech.
    """

    insults: Mapping[str, float] = dict.fromkeys(
        grammar.COMMON_INSULTS, grammar.COMMON_INSULT_WEIGHT
    )
    coefficients: tuple[float, ...] = (-5.0, 3.6, 0.0)


def _tokenize() -> Column:
    text = replace(lower(sanitize_text()), lit("’"), lit("'"))
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _features(insults: Mapping[str, float]) -> Column:
    """Build the features: an intercept, and log1p of clause weight in total and per 100 tokens."""
    scorer = grammar.ClauseScorer(insults)

    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in blocks.iter_array_blocks(batches, _BLOCK_TOKENS):
            total = scorer.evidence(texts)
            density = 100 * total / (blocks.get_lengths(texts) + 100)
            features = np.column_stack(
                [np.ones(len(texts)), np.log1p(total), np.log1p(density)]
            )
            yield blocks.to_list_array(features.ravel(), np.arange(len(texts) + 1) * 3)

    return extract_features(_tokenize())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``score`` (the probability that the document is toxic) and ``predicted`` (0 or 1).

    Null and empty texts get the same score as texts with no matching clause. Long texts are never
    truncated, only ``text`` is read, and there is no shuffle. Returns one row per input row,
    including duplicates, so empty input gives empty output. Existing ``score`` and ``predicted``
    columns are overwritten.
    """
    limit_arrow_batches(docs)
    terms = (col("features")[i] * coef for i, coef in enumerate(model.coefficients))
    score = 1 / (1 + exp(-sum(terms)))
    wrapped_df = wrap_rows(docs, features=_features(model.insults))
    return unwrap_rows(wrapped_df, score=score, predicted=(score >= 0.5).cast("int"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Fit the insult lexicon and coefficients from ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    Up to ``max_examples`` labels are sampled by hash, which also bounds the broadcast size. Up to
    ``max_entries`` lexicon entries are learned. Null labels are dropped, texts are deduplicated,
    and conflicting labels resolve to toxic. Returns the default model if either class is missing.
    """
    limit_arrow_batches(docs)
    sample_df = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .selectExpr("doc_id", "int(boolean(toxic)) AS toxic")
        .distinct()
        .orderBy(xxhash64("doc_id"), "toxic")
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    with workspace(docs.sparkSession):
        train_df = labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
        train_df = stage(train_df.repartition(shuffle_partition_count(docs), "text"))
        class_counts = dict(train_df.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return ToxicityModel()
        lexicon_df = _select_predictive_terms(
            train_df, prior_odds=class_counts[1] / class_counts[0]
        ).limit(max_entries)
        insults = ToxicityModel().insults | dict(lexicon_df.collect())
        features_df = train_df.select(_features(insults).alias("features"), "toxic")
        grouped_rows = sorted(
            features_df.groupBy("features", "toxic").count().collect()
        )
    return ToxicityModel(
        insults, _fit_logistic_regression(*map(np.array, zip(*grouped_rows)))
    )


def _select_predictive_terms(train_df: DataFrame, prior_odds: float) -> DataFrame:
    """Return the words and stems that predict toxicity, with log odds, most significant first.

    A stem's toxic count excludes its most toxic next character, so that "worthless" alone does not
    flag "worth". An example supports a term only if it contains no far more significant term,
    which filters out benign words from toxic texts with many near-duplicates.
    """
    stem_lengths_expr = (
        f"explode(array(0, {', '.join(map(str, grammar.STEM_LENGTHS))})) AS cut"
    )
    occurrences_df = (
        train_df.select(
            xxhash64("text").alias("example"), "toxic", _tokenize().alias("tokens")
        )
        .selectExpr("example", "toxic", "explode(array_distinct(tokens)) AS word")
        .selectExpr("*", stem_lengths_expr)
        .filter("cut <= length(word)")
        .withColumn(
            "entry",
            expr(f"if(cut > 0, left(word, cut) || '{grammar.STEM_MARK}', word)"),
        )
        .withColumn("next", expr("if(cut > 0, substring(word, cut + 1, 1), NULL)"))
    )
    candidates_df = (
        occurrences_df.groupBy("entry", "next")
        .agg(expr("sum(toxic) AS toxic"), expr("sum(1 - toxic) AS clean"))
        .groupBy("entry")
        .agg(
            expr("sum(toxic) - max(nvl2(next, toxic, 0)) toxic"),
            expr("sum(clean) clean"),
        )
        .withColumn(
            "weight", expr(f"ln((toxic + 1) / (clean + 1) / {max(prior_odds, 1.0)}D)")
        )
        .filter(col("weight") >= np.log(MIN_ODDS))
        .selectExpr("entry", "weight", "toxic * weight AS significance")
    )
    return (
        lookup(
            occurrences_df.filter("toxic = 1"), stage(candidates_df), ["entry"], "inner"
        )
        .withColumn("best", F.max("significance").over(Window.partitionBy("example")))
        .filter(col("significance") >= MIN_SHARE * col("best"))
        .groupBy("entry", "weight", "significance")
        .agg(count_distinct("example").alias("explained"))
        .filter(col("explained") >= MIN_EXAMPLES)
        .orderBy(desc("significance"), "entry")
        .select("entry", "weight")
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, ...]:
    """Fit coefficients by damped Newton steps, with a unit normal prior centred on the defaults."""
    coefs = prior = np.array(ToxicityModel().coefficients)
    for _ in range(100):
        probs = 0.5 + np.tanh(features @ coefs / 2) / 2
        gradient = features.T @ (counts * (probs - labels)) + coefs - prior
        hessian = (features.T * counts * probs * (1 - probs)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs - step / max(1.0, np.abs(step).max())
    return tuple(coefs.tolist())

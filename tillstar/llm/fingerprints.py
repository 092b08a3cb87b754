"""Fingerprint documents with consistent weighted sampling, using only built-in Spark functions.

Implements Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). Terms
are lowercased words, weighted by term frequency. The probability that two texts match on a sample
equals their generalised Jaccard similarity: the sum of the per-term minimum counts divided by the
sum of the per-term maximum counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    explode,
    expr,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from tillstar.llm.corpus import sanitize_text, word_hashes

SAMPLES = 64
_HEX_DIGITS_PER_SAMPLE = 8

# A text's minimum draw is exponentially distributed with the total weight as its rate. It exceeds
# this multiple of the mean with probability 4e-18, so the logarithms can be skipped for such draws.
_HOPELESS = 40.0


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """Return each row's ``keys`` and the ``fingerprint`` of its text, with 8 hex digits per sample.

    Terms are counted per row and reduced to samples before the shuffle. The row count is
    preserved, including for null or duplicate keys and empty input. Texts are never truncated.
    Null texts and texts without words share the same fingerprint. Other columns are ignored.
    """
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    texts = docs.select(
        *(col(key).alias(alias) for key, alias in zip(keys, key_aliases)),
        xxhash64(sanitize_text()).alias("text_hash"),
        sort_array(word_hashes(sanitize_text())).alias("terms"),
    )
    bounds_sql = "filter(sequence(0, size(terms)), at -> NOT get(terms, at - 1) <=> get(terms, at))"
    weighted_terms = (
        texts.withColumn("bounds", expr(bounds_sql))
        .selectExpr(
            "*", "posexplode_outer(slice(bounds, 2, size(terms))) AS (run, end)"
        )
        .selectExpr(
            "*", "terms[end - 1] AS term", "double(end - bounds[run]) AS weight"
        )
        .withColumn("total", size("terms").cast("double"))
    )
    min_draws = weighted_terms.groupBy(*key_aliases, "text_hash").agg(
        expr("count_if(coalesce(run, 0) = 0)").alias("copies"),
        array(
            *(F.min(expr(_weighted_sample_sql(sample))) for sample in range(samples))
        ).alias("draws"),
    )
    # A draw is determined by its term and level, so its hash identifies that pair.
    hex_samples = transform(
        "draws",
        lambda draw: lpad(F.hex(_hash_high_32_bits(draw)), _HEX_DIGITS_PER_SAMPLE, "0"),
    )
    return min_draws.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *(col(alias).alias(key) for key, alias in zip(keys, key_aliases)),
        lower(array_join(hex_samples, "")).alias("fingerprint"),
    )


def _hash_high_32_bits(draw: Column) -> Column:
    return shiftrightunsigned(xxhash64(draw), 32)


def _weighted_sample_sql(sample: int) -> str:
    """Build SQL for a term's draw ``c / exp(r * (level - beta + 1))``; the minimum is the sample.

    ``r = -ln(u1 u2)`` and ``c = -ln(u3 u4)`` are Gamma(2, 1), and ``beta = -ln(u1) / r`` is uniform
    and independent of both. With ``level = floor(ln(weight) / r + beta)`` the draw simplifies to
    ``c u2 (u1 u2)^level``. The level is 0 when ``weight u2 < 1``.
    """
    first_hash, second_hash = (
        f"xxhash64(term ^ {2 * sample + offset}L)" for offset in (0, 1)
    )
    u1, u2, u3, u4 = (
        f"((({bits}) + 0.5D) * {2.0**-32}D)"
        for hash_sql in (first_hash, second_hash)
        for bits in (
            f"shiftrightunsigned({hash_sql}, 32)",
            f"{hash_sql} & {2**32 - 1}L",
        )
    )
    level = f"floor(ln({u1} / weight) / ln({u1} * {u2}))"
    draw = f"-ln({u3} * {u4}) * {u2} * if(weight * {u2} < 1, 1D, pow({u1} * {u2}, {level}))"
    lower_bound = f"(1 - {u3} * {u4}) * {u2} * if(weight = 1, 1D, {u1} / weight)"
    return f"if({lower_bound} * total < {_HOPELESS}D, {draw}, NULL)"


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate similarity as the fraction of matching samples in two fingerprints."""
    left, right = (
        regexp_extract_all(side, lit("." * _HEX_DIGITS_PER_SAMPLE), 0)
        for side in (left, right)
    )
    matches = array_remove(zip_with(left, right, lambda x, y: x == y), False)
    return size(matches) / size(left)

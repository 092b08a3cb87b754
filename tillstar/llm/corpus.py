"""Shared helpers for corpus operators: text expressions, deduplication and staging."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    struct,
    transform,
    unhex,
    xxhash64,
)

from tillstar.session import default_setting
from tillstar.sources.scratch import stage, stage_bucketed, staging_area


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def word_hashes(text: Column) -> Column:
    """Return a 64-bit hash of each lowercased, whitespace-delimited word, in order."""
    words = regexp_extract_all(lower(text), lit(r"(?U)\S+"), 0)
    return transform(words, lambda word: xxhash64(word))


def digest(text: Column) -> Column:
    """Return the text's 32-byte SHA-256 digest, for use as a join key."""
    return unhex(sha2(text, 256))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` on every lambda iteration."""
    return transform(array(value), func)[0]


def deduplicate_texts(docs_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Stage distinct texts, each with a unique ``text_no``, a ``digest`` and a ``copies`` count.

    Map-side aggregation combines duplicates before the shuffle, so frequent texts cause no skew.
    The result is bucketed by digest so that ``join_to_texts`` does not shuffle the texts again.
    """
    texts_df = docs_df.groupBy(digest(sanitize_text()).alias("digest")).agg(
        first(sanitize_text()).alias("text"), count("*").alias("copies"), *aggregates
    )
    return stage_bucketed(
        texts_df.withColumn("text_no", monotonically_increasing_id()), "digest"
    )


def join_to_texts(df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join ``df`` (at most one row per ``text_no``) to the output of ``deduplicate_texts``."""
    keyed_df = df.join(texts_df.select("text_no", "digest"), "text_no").drop("text_no")
    return texts_df.join(keyed_df, "digest")


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Add helper columns, nesting the input columns in a ``row`` struct to avoid name collisions."""
    helper_cols = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *helper_cols)


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Unnest the ``row`` struct and append ``results``, replacing columns with the same names."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in names),
        *(column.alias(name) for name, column in results.items()),
    )


def limit_arrow_batches(df: DataFrame) -> None:
    """Limit the session's Arrow batches to 6 MB unless a size is already configured.

    Spark's default is ten times larger, and several copies of a batch are held in memory. The
    setting is not restored afterwards, because Spark only reads it at execution time.
    """
    conf = df.sparkSession.conf
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key, None) is None:
        conf.set(key, "6m")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a staging area that also cleans up shuffle files as soon as their query finishes.

    Yields a function that stages a result outside this area so that it outlives the context.
    """
    outer_context = copy_context()
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with staging_area(spark), default_setting(spark, cleanup_key, "true"):
        yield lambda df: outer_context.run(stage, df)

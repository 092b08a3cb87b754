"""Queries that run each corpus operator on a full table in a data directory, with output digests.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from tillstar.llm import bpe, packing, secrets
from tillstar.llm.corpus import sanitize_text
from tillstar.llm.extraction import extract_main_text
from tillstar.llm.jaccard_join import cluster_near_duplicates
from tillstar.llm.language import fit_languages, predict_language
from tillstar.llm.repeats import find_repeats, kept_bytes
from tillstar.llm.top_k import quantize, top_k
from tillstar.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` deterministically hashes to ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus match counts and a digest for the base rules.

    A base rule's span covers the whole match, so an assignment's span starts at the variable name.
    """

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    base_rules = [rule._replace(whole_match=True) for rule in secrets.BASE_RULES]
    base_kinds = [rule.kind for rule in base_rules]
    docs = read_table(spark, data_dir, "documents")
    return secrets.find_secrets(docs, [*base_rules, *secrets.FORMAT_RULES]).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer_path)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def sequence_layout(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position."""
    chunks = packing.chunk_documents(
        docs, bpe.Vocabulary.load(tokenizer_path), END_OF_DOCUMENT_ID
    )
    return packing.pack_chunks(chunks.drop("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the ``sequence_layout`` of the ``documents`` table."""
    return sequence_layout(read_table(spark, data_dir, "documents"), tokenizer_path)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of them ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    model = fit_languages(docs.filter("NOT held_out"))
    return predict_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by integer inner product for every 50th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 200 bytes, and hash the remainder."""
    n_removed = expr(
        "aggregate(repeats, 0L, (total, span) -> total + span.end - span.start)"
    )
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(kept_bytes(sanitize_text(), col("repeats")), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles.
    """
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs).select("doc_id", "class_id", "n_links")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out one fifth of the labels."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )

"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last return only the columns of ``documents``. Null texts are treated as empty
but remain null, null and duplicate ids are allowed, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillstar.llm.bpe import Vocabulary
from tillstar.llm.corpus import sanitize_text, workspace
from tillstar.llm.jaccard_join import drop_near_duplicates
from tillstar.llm.packing import chunk_documents, pack_chunks
from tillstar.llm.queries import END_OF_DOCUMENT_ID, read_table, toxicity_model
from tillstar.llm.repeats import find_repeats, kept_text
from tillstar.llm.secrets import find_secrets, redacted
from tillstar.llm.toxicity import score_toxicity
from tillstar.session import build_session
from tillstar.sources.scratch import stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows get the same prediction.
    """
    scored = score_toxicity(docs, toxicity_model(spark, docs, sf_dir))
    return scored.filter("predicted = 0").select(DOCUMENT_COLUMNS)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    Duplicate rows collapse to one row. Texts that are null or have no words form a single cluster.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once, and drop documents this empties.

    Multi-byte characters are never split. Texts without repeats, including null and empty texts,
    are unchanged.
    """
    trimmed = _rewrite_text(
        find_repeats(docs), "repeats", kept_text(sanitize_text(), col("repeats"))
    )
    return trimmed.filter("size(repeats) = 0 OR text != ''").select(DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept; those without one are unchanged."""
    redacted_text = redacted(sanitize_text(), col("secrets"))
    return _rewrite_text(find_secrets(docs), "secrets", redacted_text).select(
        DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a 2048-token sequence.

    Each row is one document; a null or empty text yields only the end-of-document token. Chunks
    keep their token ``ids``, so ``assemble_sequences`` can build one row per sequence from the
    result alone.
    """
    return pack_chunks(chunk_documents(docs, Vocabulary.load(), END_OF_DOCUMENT_ID))


def _rewrite_text(docs: DataFrame, spans_col: str, new_text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` for rows where ``spans_col`` is non-empty."""
    has_spans = size(spans_col) > 0
    docs = docs.withColumn("text", when(has_spans, new_text).otherwise(col("text")))
    return docs.withColumn(
        "n_chars", when(has_spans, length("text")).otherwise(col("n_chars"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging each output as Parquet.

    The intermediate tables still contain secrets and are deleted after the last stage finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as persist_result:
        for _, transform in STAGES:
            docs = stage(transform(spark, docs, sf_dir))
        return persist_result(docs)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new Parquet folder for every piece's token ids and place"
    )
    args = parser.parse_args()
    run(build_session("tillstar corpus"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

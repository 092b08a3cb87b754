"""Stage-by-stage tests of the corpus pipeline. All texts and credentials are synthetic."""

from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_literal_df, collect_sorted_rows
from tillstar.llm.packing import assemble_sequences
from tillstar.llm.queries import END_OF_DOCUMENT_ID


def write_data_dir(spark, folder, rows) -> str:
    metadata_columns = {"lang": lit(None).cast("string"), "source": lit("web")}
    docs = documents(spark, rows).withColumns(metadata_columns)
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    make_literal_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    passage = f"[{generate_text(10, 60)}]"
    original = generate_text(11, 200)
    injected_rows = [
        (10, "you are an idiot"),
        (11, original),
        (12, f"{original} more"),
        (13, f"{generate_text(12, 90)}<{passage}"),
        (14, f"{passage}>{generate_text(13, 90)}"),
        (15, passage),
        (16, "my password=abcd1234efgh here"),
    ]
    folder = write_data_dir(spark, tmp_path, EDGE_CASE_ROWS + injected_rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    row_counts = []
    expected_dtypes = docs.select(corpus_pipeline.DOCUMENT_COLUMNS).dtypes
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        run_stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.dtypes == expected_dtypes
        row_counts.append(docs.count())
        docs = with_conflicting_columns(docs)
    assert row_counts == [16, 11, 10, 10]

    expected = [EDGE_CASE_ROWS[i] for i in (0, 3, 5, 6, 8, 9)] + [
        (11, original),
        (13, f"{generate_text(12, 90)}<"),
        (14, f">{generate_text(13, 90)}"),
        (16, "my password=<SECRET> here"),
    ]
    assert set(collect_sorted_rows(docs, "doc_id", "text", "n_chars")) == {
        (doc_id, text, text and len(text)) for doc_id, text in expected
    }
    chunks_df = corpus_pipeline.run(spark, folder)
    assert set(collect_sorted_rows(chunks_df, "doc_id", "doc_tokens")) == {
        (doc_id, len(library_ids(text)) + 1) for doc_id, text in expected
    }


def test_cleaned_sequences_can_be_assembled_from_pipeline_output_alone(
    spark, tmp_path, library_ids
):
    long_text = generate_text(20, 2000)
    folder = write_data_dir(
        spark, tmp_path, [(1, long_text), (2, "my password=abcd1234efgh here")]
    )
    chunks_df = corpus_pipeline.run(spark, folder)
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(chunks_df, pad_id=0).collect()
    }
    tokens_by_doc = {1: [], 2: []}
    for chunk in chunks_df.orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert tokens_by_doc == {
        1: [*library_ids(long_text), END_OF_DOCUMENT_ID],
        2: [*library_ids("my password=<SECRET> here"), END_OF_DOCUMENT_ID],
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()

"""Test cross-parsing against a naive substring search, and language detection on held-out data."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, expr, lit, struct

from tests.llm.rows import (
    LONG_TEXT,
    collect_by_id,
    collect_by_text,
    numbered,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, make_literal_df, collect_sorted_rows
from tillstar.llm import blocks
from tillstar.llm.language import fit_languages, predict_language
from tillstar.llm.queries import predicted_languages, read_table
from tillstar.llm.suffix_automaton import WINDOW, build_automaton, count_phrases


def make_labelled_df(spark, *rows: tuple):
    return with_conflicting_columns(
        make_literal_df(spark, rows, "lang string, text string")
    )


def reference_phrase_count(text: bytes, sample: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and end % WINDOW and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


def test_phrase_counts_match_greedy_longest_match_reference():
    rng = random.Random(0)
    samples = [bytes(rng.choices(b"abc ", k=size)) for size in (1, 30, 3000)] + [
        b"a" * 7
    ]
    texts = [bytes(rng.choices(b"aabbcc z", k=rng.randrange(700))) for _ in range(60)]
    texts += [b"", b"a" * 1000, samples[2]]
    counts = count_phrases(
        *blocks.flatten_to_bytes(pa.array(texts)), list(map(build_automaton, samples))
    )
    assert counts.tolist() == [
        [reference_phrase_count(text, sample) for text in texts] for sample in samples
    ]


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    docs = read_table(spark, data_dir("sf0.001"), "documents")
    predicted = predicted_languages(spark, data_dir("sf0.001"))
    joined = predicted.join(docs, "doc_id")
    assert (
        joined.filter("held_out").agg(expr("avg(int(lang = lang_pred))")).first()[0]
        >= 0.95
    )

    masked_docs = joined.withColumn("lang", expr("if(held_out, 'xx', lang)")).select(
        docs.columns
    )
    masked_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        predicted_languages(spark, str(tmp_path))
    ) == collect_sorted_rows(predicted)


def test_handles_class_imbalance_and_caps_sample_size(spark):
    train_df = make_labelled_df(
        spark, ("much", LONG_TEXT), ("little", "καλημέρα σας, καλή όρεξη")
    )
    languages = fit_languages(train_df, sample_bytes=20_000)
    assert [language.sample_bytes for language in languages] == [43, 20_000]
    predicted = predict_language(
        numbered(spark, ["ΚΑΛΉ μέρα!", generate_text(9, 3)]), languages
    )
    assert collect_by_id(predicted, "lang_pred") == ["little", "much"]
    with pytest.raises(ValueError, match="languages"):
        fit_languages(train_df, max_languages=1)


def test_duplicates_do_not_shrink_samples_or_drop_languages(spark):
    def make_duplicates(lang: str, text):
        return spark.range(20_000).select(
            lit(lang).alias("lang"), lit(text).alias("text")
        )

    distinct_rows = [
        (lang, generate_text(seed, 30))
        for lang in ("copied", "numbered")
        for seed in range(100)
    ]
    train_df = (
        make_literal_df(spark, distinct_rows, "lang string, text string")
        .union(make_duplicates("copied", generate_text(1, 30)))
        .union(
            make_duplicates(
                "numbered", concat(lit(generate_text(2, 30)), col("id").cast("string"))
            )
        )
        .union(make_duplicates("rare", "καλημέρα σας, καλή όρεξη"))
    )
    languages = fit_languages(train_df, sample_bytes=5000)
    sample_sizes = {language.name: language.sample_bytes for language in languages}
    assert sample_sizes == {"copied": 5000, "numbered": 5000, "rare": 43}
    predicted = predict_language(numbered(spark, ["ΚΑΛΉ μέρα!"]), languages)
    assert collect_by_id(predicted, "lang_pred") == ["rare"]


def test_handles_edge_case_rows_ties_and_empty_input(spark):
    train_df = make_labelled_df(
        spark, ("b", "a"), ("a", "a"), ("a", "a"), (None, "x"), ("c", None), ("d", "1")
    )
    languages = fit_languages(train_df)
    predicted = predict_language(make_edge_case_documents(spark), languages)
    result = collect_by_text(predicted, struct("lang_pred", "score"))
    assert {text for text in result if result[text] == ("und", 0)} == {
        None,
        "",
        " \n\t",
    }
    assert set(result.values()) == {("und", 0), ("a", 0.5)}
    assert predict_language(numbered(spark, []), languages).isEmpty()
    untrained_result = predict_language(
        numbered(spark, ["a"]), fit_languages(make_labelled_df(spark))
    )
    assert collect_by_id(untrained_result, "lang_pred") == ["und"]

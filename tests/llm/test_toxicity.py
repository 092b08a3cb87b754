"""Test the toxicity clause grammar and held-out accuracy. All abusive examples are synthetic."""

import random

from pyspark.sql.functions import expr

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
from tillstar.llm.queries import read_table, toxicity_scores
from tillstar.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillstar.llm.transducers import Transducer


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        make_literal_df(spark, rows, "doc_id bigint, toxic int")
    )


def test_transducer_composition_matches_sequential_application():
    rng = random.Random(0)

    def sample_transition(*_) -> tuple:
        return rng.randrange(5), rng.randrange(3), rng.choice([0.5, 1.0, 2.0])

    first, second = (Transducer.explore(0, sample_transition, 3) for _ in range(2))
    symbols = rng.choices(range(3), k=500)
    intermediate, weights = zip(*first.run(symbols))
    expected = [
        (out, w * weight) for (out, w), weight in zip(second.run(intermediate), weights)
    ]
    assert list(first.then(second).run(symbols)) == expected


def test_predictions_depend_on_clause_context(spark):
    expected = {
        "You are an idiot.": 1,
        "You are not an idiot.": 0,
        "I don’t think you are stupid": 0,
        "No, you idiot!": 1,
        "It is not late. Idiot!": 1,
        'She said: "you are an idiot".': 0,
        "She said hello, but you are a moron": 1,
        "I will kill you.": 1,
        "I'm going to hurt your dog": 1,
        "You should kill yourself": 1,
        "Kill yourself.": 1,
        "Enough. Go hang yourself": 1,
        "Don't hurt yourself": 0,
        "You might hurt yourself": 0,
        "It is easy to hurt yourself": 0,
        "I said you are an idiot": 1,
        "I heard they said you are an idiot": 0,
        "I hope you die": 1,
        "I will never hurt you.": 0,
        "He wrote that I'll kill you": 0,
        "I will kill the process for you.": 0,
        "Smoking will kill you": 0,
        f"{LONG_TEXT} you idiot": 1,
    }
    assert collect_by_id(
        score_toxicity(numbered(spark, expected)), "predicted"
    ) == list(expected.values())


def test_target_and_intensifier_each_increase_score(spark):
    texts = ["fine", "not an idiot", "an idiot", "you idiot", "you utter idiot"]
    scores = collect_by_id(score_toxicity(numbered(spark, texts)), "score")
    assert scores == sorted(set(scores))


def test_learns_new_insults_without_overfitting_to_similar_words_or_near_duplicates(
    spark,
):
    toxic_texts = [f"{generate_text(seed, 20)} zorg{seed} blip" for seed in range(60)]
    toxic_texts += [f"{generate_text(999, 20)} zorgus blip {i}" for i in range(5)]
    clean_texts = [generate_text(seed, 20) for seed in range(100, 300)]
    labels_df = make_labels_df(
        spark, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))
    )
    model = fit_toxicity(numbered(spark, toxic_texts + clean_texts), labels_df)
    unseen_texts = [
        "you zorgling",
        "you are no zorgling",
        generate_text(999, 20),
        "blink bliss blips",
    ]
    assert collect_by_id(
        score_toxicity(numbered(spark, unseen_texts), model), "predicted"
    ) == [1, 0, 0, 0]


def test_meets_held_out_precision_and_recall_without_label_leakage(spark, tmp_path):
    folder = data_dir("sf0.1")
    scores_df = toxicity_scores(spark, folder)
    labels_df = read_table(spark, folder, "labels")
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives >= 0.95
        and true_positives / actual_positives >= 0.9
    )

    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores_df)


def test_handles_document_and_label_edge_cases_and_empty_input(spark):
    labels_df = make_labels_df(
        spark, [(1, 0), (2, None), (None, 1), (4, 1), (4, 1), (4, 0), (99, 1)]
    )
    model = fit_toxicity(make_edge_case_documents(spark), labels_df)
    scores = set(
        collect_by_text(
            score_toxicity(make_edge_case_documents(spark), model), "score"
        ).values()
    )
    assert len(scores) == 1 and 0 < scores.pop() < 0.5
    assert (
        fit_toxicity(numbered(spark, []), make_labels_df(spark, [])) == ToxicityModel()
    )
    assert score_toxicity(numbered(spark, [])).isEmpty()

"""Tests for the factorization machine and held-out toxicity scoring. All insults and groups are fictional."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg

from tests.llm.support import create_documents_df, generate_text, table, words
from tests.support import to_sorted_tuples
from tillstar.llm.factorization import FactorizationMachine
from tillstar.llm.queries import read_table, toxicity_scores
from tillstar.llm.toxicity import ToxicityScorer

LABELS_SCHEMA = "doc_id long, toxic int"


def scores(spark, scorer: ToxicityScorer, texts: list) -> list[float]:
    return [
        score
        for _, score in to_sorted_tuples(
            create_documents_df(spark, enumerate(texts)).select(
                "doc_id", scorer.score("text")
            )
        )
    ]


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradients():
    rng = np.random.default_rng(1)
    weights = {
        "bias": rng.normal(size=1),
        "linear": rng.normal(size=5),
        "factors": rng.normal(size=(5, 3)),
    }
    model = FactorizationMachine(rng.random(5), weights)
    features = rng.random((7, 5)).round()
    labels = rng.integers(2, size=7)

    for row, actual in zip(features, model.probabilities(features)):
        interactions = (
            row[i] * row[j] * weights["factors"][i] @ weights["factors"][j]
            for i, j in combinations(range(5), 2)
        )
        logit = (
            weights["bias"][0]
            + row @ (model.scales * weights["linear"])
            + sum(interactions) / max(row.sum(), 1) ** 0.5
        )
        assert actual == pytest.approx(1 / (1 + np.exp(-logit)))

    def compute_log_loss() -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(features))).mean()

    for name, gradient in model.gradients(features, labels).items():
        for index in np.ndindex(gradient.shape):
            baseline_loss = compute_log_loss()
            weights[name][index] += 1e-7
            assert (compute_log_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_learns_interactions_that_are_not_linearly_separable(spark):
    phrase_labels = {
        "grubby zorblings": 1,
        "rotten quaxians": 1,
        "grubby quaxians": 0,
        "rotten zorblings": 0,
    }
    examples = list(enumerate(list(phrase_labels.items()) * 60))
    documents_df = create_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 5)} {phrase}.")
            for doc_id, (phrase, _) in examples
        ],
    )
    scorer = ToxicityScorer.fit(
        documents_df,
        table(
            spark, [(doc_id, label) for doc_id, (_, label) in examples], LABELS_SCHEMA
        ),
    )
    assert [
        round(score) for score in scores(spark, scorer, list(phrase_labels))
    ] == list(phrase_labels.values())


def test_learns_interactions_despite_hundreds_of_more_frequent_terms(spark):
    phrase_labels = {
        "grubby zorblings": 1,
        "rotten quaxians": 1,
        "grubby quaxians": 0,
        "rotten zorblings": 0,
    }
    noise_examples = [
        (f"{generate_text(i % 12, 20)} {generate_text(100 + i % 1000, 1)}", i % 2)
        for i in range(3600)
    ]
    texts, labels = zip(*list(phrase_labels.items()) * 100, *noise_examples)
    scorer = ToxicityScorer.fit(
        create_documents_df(spark, enumerate(texts)),
        table(spark, enumerate(labels), LABELS_SCHEMA),
    )
    assert [
        round(score) for score in scores(spark, scorer, list(phrase_labels))
    ] == list(phrase_labels.values())


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    toxic_terms = words(1, 1500, "abcdefghijklm")
    clean_terms = words(2, 3000, "nopqrstuvwxyz")
    texts = (toxic_terms + clean_terms) * 8
    labels = ([1] * len(toxic_terms) + [0] * len(clean_terms)) * 8
    scorer = ToxicityScorer.fit(
        create_documents_df(spark, enumerate(texts)),
        table(spark, enumerate(labels), LABELS_SCHEMA),
    )
    assert (
        max(scores(spark, scorer, clean_terms))
        < 0.5
        < min(scores(spark, scorer, toxic_terms))
    )


def test_handles_edge_case_rows(spark):
    texts = [
        (doc_id, generate_text(doc_id, 8) + " grubby" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    documents_df = create_documents_df(
        spark, [*texts, *texts[:5], (200, None), (None, "no id"), (201, "")]
    )
    scorer = ToxicityScorer.fit(
        documents_df,
        table(
            spark, [*labels, (0, 0), (200, 0), (201, None), (None, 1)], LABELS_SCHEMA
        ),
    )
    long_text = generate_text(999, 100_000)
    null_score, empty_score, clean_score, toxic_score = scores(
        spark, scorer, [None, "", long_text, f"{long_text} GRUBBY!!"]
    )
    assert (
        null_score == empty_score
        and 0 < empty_score < 0.5
        and clean_score < 0.5 < toxic_score <= 1
    )


def test_empty_training_set_predicts_non_toxic(spark):
    scorer = ToxicityScorer.fit(
        create_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert scores(spark, scorer, ["grubby", None]) == pytest.approx([1 / 3, 1 / 3])
    assert scores(spark, scorer, []) == []


@pytest.mark.parametrize(
    ("folder", "least_recall"), [("data_dir", 0.5), ("large_dir", 0.9)]
)
def test_held_out_recall_and_false_positive_rate_meet_thresholds(
    spark, request, folder, least_recall
):
    data_dir = request.getfixturevalue(folder)
    predictions_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rates = dict(
        to_sorted_tuples(predictions_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] >= least_recall

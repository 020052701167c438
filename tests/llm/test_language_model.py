"""Test the attention model's probability distribution, and check scores against reference SQL and on held-out text."""

import math
import random
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_same_rows, to_sorted_tuples
from tillstar.llm import ragged, unigram
from tillstar.llm.attention import AttentionModel, ModelShape, ContextWindows
from tillstar.llm.language_model import score_documents
from tillstar.llm.queries import in_fold, language_model_scores, read_table

SHAPE = ModelShape(width=4, overlap=2, stride=3, classes=3)
SYMBOLS = 9


@pytest.fixture
def model() -> AttentionModel:
    """Return a model with random double-precision weights."""
    initial_model = AttentionModel.initial(
        np.array([900, 20, 9, 8, 7, 3, 2, 1, 0]), SHAPE
    )
    return initial_model.with_flat(
        np.random.default_rng(0).normal(size=len(initial_model.flat()))
    )


def make_windows(*texts: list[int]) -> ContextWindows:
    return ContextWindows.cut(
        np.array(sum(texts, []), np.uint8),
        ragged.lengths_to_offsets([len(text) for text in texts]),
        0,
        SHAPE,
    )


def compute_baseline_with_sql(docs_df):
    sql = Path(unigram.__file__).with_name("unigram_scores.sql").read_text()
    with duckdb.connect() as connection:
        return connection.register("texts", docs_df.toArrow()).sql(sql).to_arrow_table()


def test_windows_overlap_but_predict_each_token_once():
    windows = make_windows([1, 2, 3, 4], [], [5, 6])
    assert windows.symbols.tolist() == [
        [0, 0, 0, 1, 2, 3],
        [1, 2, 3, 4, 0, 0],
        [0] * 6,
        [0, 0, 0, 5, 6, 0],
    ]
    assert (windows.texts.tolist(), windows.lengths.tolist()) == (
        [0, 0, 1, 2],
        [3, 2, 1, 3],
    )


def test_causal_mask_makes_continuation_probabilities_sum_to_one(model):
    symbols = np.array(
        [
            [4, 7, 1, *continuation]
            for continuation in np.ndindex(SYMBOLS, SYMBOLS, SYMBOLS)
        ]
    )
    windows = ContextWindows(np.zeros(len(symbols)), symbols, np.full(len(symbols), 3))
    assert np.exp(model.log_probabilities(windows)).sum() == pytest.approx(1)


def test_model_attends_to_window_overlap(model):
    log_prob_a, log_prob_b = model.log_probabilities(
        make_windows([1, 2, 3, 4], [5, 2, 3, 4])
    )[1::2]
    assert log_prob_a != pytest.approx(log_prob_b)


def test_gradients_match_finite_differences(model):
    windows = make_windows([1, 8, 3, 3, 7, 2, 5], [6])
    for name, gradient in model.gradients(windows).items():
        for index in np.ndindex(gradient.shape):
            base_log_prob = model.log_probabilities(windows).sum()
            model.weights[name][index] += 1e-8
            numerical_gradient = (
                (base_log_prob - model.log_probabilities(windows).sum())
                / 1e-8
                / windows.lengths.sum()
            )
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-4)


@pytest.mark.parametrize("broadcast_words", [0, 500, unigram.BROADCAST_WORDS])
def test_baseline_matches_reference_sql_and_model_score_is_close(
    spark, data_dir, monkeypatch, broadcast_words
):
    monkeypatch.setattr(unigram, "BROADCAST_WORDS", broadcast_words)
    scores = language_model_scores(spark, data_dir).toArrow()
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1)
    )
    assert_same_rows(
        scores.drop_columns(["held_out", "score"]), compute_baseline_with_sql(docs_df)
    )
    # The baseline penalizes out-of-vocabulary words only lightly, whereas the model must predict them token by token.
    held_out = scores.filter(scores["held_out"])
    assert (
        0.8
        < sum(held_out["score"].to_pylist()) / sum(held_out["base_score"].to_pylist())
        < 1.25
    )


def test_model_learns_word_order_without_held_out_leakage(spark, vocabulary):
    rng = random.Random(0)
    number_words = "one two three four five six seven eight nine ten".split()
    training_rows = [
        (n, " ".join((number_words * 300)[rng.randrange(10) :])) for n in range(10, 110)
    ]
    eval_rows = [(1, " ".join(number_words * 3)), (2, " ".join(number_words[::-1] * 3))]

    def score_eval_rows(*held_out_rows):
        docs_df = create_documents_df(spark, [*eval_rows, *held_out_rows]).union(
            create_documents_df(spark, training_rows)
        )
        scored_df = score_documents(docs_df, is_held_out, vocabulary)
        return to_sorted_tuples(
            scored_df.filter("doc_id <= 2").select("doc_id", "base_score", "score")
        )

    is_held_out = col("doc_id") < 10
    (_, forward_baseline, forward_score), (_, reversed_baseline, reversed_score) = (
        score_eval_rows((3, "one"))
    )
    assert (
        forward_baseline == pytest.approx(reversed_baseline)
        and reversed_score < 3 * forward_score < 0
    )
    assert [
        row[2] for row in score_eval_rows((3, " ".join(number_words[::-1] * 3000)))
    ] == pytest.approx([forward_score, reversed_score])


def test_handles_edge_case_rows(spark, vocabulary):
    rows = [
        (1, None),
        (2, " "),
        (3, "A  b\n"),
        (4, "a b"),
        (4, "a b"),
        (None, "c"),
        (5, generate_text(0, 50_000)),
        (6, "語 a"),
    ]
    scored_df = score_documents(
        create_documents_df(spark, rows), when(col("doc_id") > 4, True), vocabulary
    )
    actual = to_sorted_tuples(scored_df)
    assert [row[:5] for row in actual] == [
        *(
            (1, False, 1, 1, 8),
            (2, False, 1, 1, 8),
            (3, False, 3, 3, 8),
            (4, False, 3, 3, 8),
        ),
        *((5, True, 50_001, 1, 8), (6, True, 3, 2, 8)),
    ]
    assert actual[5][5] == pytest.approx(math.log10(0.5 / 10 * 2.5 / 10 * 4.5 / 10))
    scores = [row[6] for row in actual]
    assert scores[0] == pytest.approx(scores[1]) and scores[2] == pytest.approx(
        scores[3]
    )
    assert all(-math.inf < score < 0 for score in scores)


@pytest.mark.parametrize("rows", [[], [(1, "a b")]], ids=["no rows", "all held out"])
def test_handles_empty_training_set(spark, vocabulary, rows):
    actual = to_sorted_tuples(
        score_documents(create_documents_df(spark, rows), lit(True), vocabulary)
    )
    assert [row[:6] for row in actual] == [(1, True, 3, 0, 0, pytest.approx(0))] * len(
        rows
    )

"""Test language identification on held-out documents and synthetic languages."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from tests.llm.support import create_documents_df, generate_text, table
from tests.support import to_sorted_tuples
from tillstar.llm import language
from tillstar.llm.language import LanguageIdentifier
from tillstar.llm.queries import document_languages

LABELLED_SCHEMA = "doc_id long, lang string, text string"
FRONT = generate_text(1, 60, "abcdefghijklé")
BACK = generate_text(2, 60, "nopqrstuvwxyž")
TRAINING_ROWS = [
    (1, "front", FRONT),
    (2, "back", BACK),
    (2, "back", BACK),
    (3, None, "no language"),
    (None, "back", None),
]


def predict_languages(
    spark, identifier: LanguageIdentifier, texts: list
) -> list[tuple]:
    predictions_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", identifier.verdict("text").alias("verdict")
    )
    return [
        (pred["lang_pred"], pred["rejected"], pred["score"] >= 0.5)
        for _, pred in to_sorted_tuples(predictions_df)
    ]


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(spark, data_dir):
    predictions_df = document_languages(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    accuracy_expr = avg(expr("int(lang_pred = lang)"))
    rejection_rate_expr = avg(expr("int(rejected)"))
    metrics_df = predictions_df.filter("held_out").agg(
        accuracy_expr, rejection_rate_expr, F.min("score"), F.max("score")
    )
    accuracy, rejection_rate, min_score, max_score = metrics_df.first()
    assert (
        accuracy > 0.98 and rejection_rate < 0.01 and 0 <= min_score <= max_score <= 1
    )


def test_handles_edge_case_texts(spark):
    identifier = LanguageIdentifier.fit(table(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    misleading_prefix_text = f"{BACK} " * 50 + f"{FRONT} " * 3000
    texts = [
        FRONT[:150].upper(),
        BACK[200:].replace(" ", "!! "),
        misleading_prefix_text,
        None,
        "",
        "12 + 3",
        "語",
    ]
    assert predict_languages(spark, identifier, texts) == [
        ("front", False, True),
        ("back", False, True),
        ("front", False, True),
        *[("und", True, False)] * 3,
        ("back", True, False),
    ]


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [
        ([], ("und", True, False)),
        (TRAINING_ROWS[:1], ("front", False, True)),
        (TRAINING_ROWS[-1:], ("back", False, True)),
    ],
)
def test_handles_zero_or_one_training_language(spark, rows, verdict):
    identifier = LanguageIdentifier.fit(table(spark, rows, LABELLED_SCHEMA))
    assert predict_languages(spark, identifier, ["some text"]) == [verdict]
    assert predict_languages(spark, identifier, []) == []


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageIdentifier.fit(table(spark, TRAINING_ROWS, LABELLED_SCHEMA))

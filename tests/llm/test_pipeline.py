"""Tests that each corpus pipeline stage drops its injected test cases and leaves the other rows unchanged."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

import corpus_pipeline
from tests.llm.support import create_documents_df
from tests.support import to_sorted_tuples
from tillstar.llm.queries import read_table
from tillstar.scratch import checkpoint_as_parquet


def test_each_stage_drops_only_its_injected_rows(spark, data_dir):
    labelled_df = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    clean_df = (
        labelled_df.filter("quality = 1 AND toxic = 0 AND n_chars > 2000")
        .groupBy("lang")
        .agg(F.min("text"))
    )
    first, second, third, fourth = (text for _, text in to_sorted_tuples(clean_df))
    # The insults are synthetic test data.
    injected_rows = [
        (4, None),
        (5, "1234"),
        (6, f"{fourth} stupid worthless idiot"),
        (7, first),
        (8, f"{second} der"),
    ]
    docs_df = create_documents_df(
        spark,
        [
            (1, first),
            (2, second),
            (3, third * 100),
            (3, third * 100),
            (None, fourth),
            *injected_rows,
        ],
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, checkpoint_as_parquet(
            stage(spark, docs_df, data_dir)
        )
        ids_by_stage[name] = [
            doc_id for (doc_id,) in to_sorted_tuples(docs_df.select("doc_id"))
        ]
        assert name == "packing" or (
            docs_df.columns == input_df.columns
            and set(to_sorted_tuples(docs_df)) <= set(to_sorted_tuples(input_df))
        )
    assert set(ids_by_stage.pop("packing")) == {1, 2, 3}
    assert ids_by_stage == {
        "language_id": [None, 1, 2, 3, 3, 6, 7, 8],
        "toxicity": [None, 1, 2, 3, 3, 7, 8],
        "exact_dedup": [1, 2, 3, 8],
        "near_dedup": [1, 2, 3],
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_empty_output(spark, data_dir, stage):
    assert stage(spark, create_documents_df(spark, []), data_dir).isEmpty()


def test_pipeline_packs_most_documents_with_no_duplicates_and_low_toxicity(
    spark, data_dir
):
    documents_df = read_table(spark, data_dir, "documents")
    packed_df = documents_df.join(
        corpus_pipeline.run(spark, data_dir), "doc_id", "left_semi"
    )
    assert (
        0.7 * documents_df.count()
        < packed_df.count()
        == packed_df.select("text").distinct().count()
    )
    assert (
        packed_df.join(read_table(spark, data_dir, "labels"), "doc_id")
        .agg(avg("toxic"))
        .first()[0]
        < 0.02
    )


def test_all_stages_handle_invalid_utf8(spark, data_dir):
    # The text is corrupted on purpose.
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'C328FF') || ' and this is the end of it' AS text"
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df, data_dir).count() == 1

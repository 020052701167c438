"""Test exact deduplication against the reference SQL and hand-computed results."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.support import run_reference_sql, create_documents_df
from tests.support import assert_same_rows, to_sorted_tuples
from tillstar.llm import exact_duplicates
from tillstar.llm.exact_duplicates import mark_exact_duplicates
from tillstar.llm.queries import exact_duplicate_groups


def test_query_matches_reference_sql_without_python_udfs(
    spark, data_dir, written_plans
):
    assert_same_rows(
        exact_duplicate_groups(spark, data_dir),
        run_reference_sql(exact_duplicate_groups, data_dir, "documents"),
    )
    (plan,) = written_plans
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("slices", [1, 5])
def test_handles_edge_case_rows(spark, slices):
    prefix = "x" * 1_000_000
    rows = [
        (1, "Ab"),
        (2, "aB"),
        (3, "ab "),
        (4, "É"),
        (5, "é"),
        (6, None),
        (7, ""),
        (8, prefix + "y"),
        (9, prefix + "z"),
    ]
    rows += [
        (10, "twice"),
        (10, "twice"),
        (None, "ab"),
        (None, "nameless"),
        (11, "ÉA"),
        (12, "Éa"),
    ]
    marked_df = mark_exact_duplicates(create_documents_df(spark, rows), slices=slices)
    assert to_sorted_tuples(marked_df.drop("text_sha256")) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        *((doc_id, doc_id, 1, True) for doc_id in (3, 4, 5)),
        (6, 6, 2, True),
        (7, 6, 2, False),
        *((doc_id, doc_id, 1, True) for doc_id in (8, 9)),
        (10, 10, 2, False),
        (10, 10, 2, True),
        (11, 11, 2, True),
        (12, 11, 2, False),
    ]
    assert (
        marked_df.where("doc_id = 11").first().text_sha256
        == hashlib.sha256("Éa".encode()).hexdigest()
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_hot_key_is_spread_across_partitions_and_merged_into_one_group(spark):
    text_expr = "concat('a beginning that all texts share ', if(id % 3 = 0, 0, id))"
    docs_df = spark.range(6000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    partition_sizes_df = (
        exact_duplicates._partition_by_slice(docs_df, 24)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 2.5 * 6000 / 24

    hot_key_df = mark_exact_duplicates(docs_df, "largest", slices=24).where(
        "group_size > 1"
    )
    counts_df = hot_key_df.groupBy("keep_id", "group_size", "kept").count()
    assert to_sorted_tuples(counts_df) == [
        (5997, 2000, False, 1999),
        (5997, 2000, True, 1),
    ]


def test_digest_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: lit("same"))
    rows = [
        (doc_id, f"a beginning that all texts share {doc_id % 3}")
        for doc_id in range(30)
    ]
    marked_df = mark_exact_duplicates(create_documents_df(spark, rows), slices=4).drop(
        "text_sha256"
    )
    assert to_sorted_tuples(marked_df) == [
        (doc_id, doc_id % 3, 10, doc_id < 3) for doc_id in range(30)
    ]

"""Test chunking, word splitting, caching, splitters and row filtering by ID."""

import bisect
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import LongType

from tests.llm.support import create_documents_df
from tests.support import to_sorted_tuples
from tillstar.llm import ragged, rows, tasks
from tillstar.llm.splitters import Splitters
from tillstar.llm.words import CachedEncoder, WordIndex, split_words


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_chunking_is_independent_of_batch_size(batch_rows):
    texts = pa.table({"text": ["a" * 400, None, "b" * 400, "c" * 5000, "", "d"]})
    assert [
        len(chunk)
        for chunk in tasks.iter_chunks(texts.to_batches(batch_rows), size=1000)
    ] == [3, 1, 2]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aé \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=8), max_size=5
    )
)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = ragged.to_lists(
        words.distinct.take(words.index), words.offsets
    ).to_pylist()
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]


def test_word_index_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr("xxhash.xxh3_64_intdigest", len)
    word_index = WordIndex(pa.array(["a", "bb", "c"]))
    word_index.extend(pa.array(["dd"]))
    assert word_index.places_of(
        pa.array(["dd", "c", "e", "bb", "a", "fff"])
    ).tolist() == [3, 2, -1, 1, 0, -1]


def test_encoder_reuses_cached_words_and_handles_cache_overflow():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    encoder = CachedEncoder(encode, capacity=2)
    for text in ("a bc a", "bc d", "a d"):
        values, _ = encoder.per_text(split_words(pa.array([text])))
        assert bytes(values.astype(np.uint8)).decode() == text.replace(" ", "")
    assert cache_misses == ["a", "bc", "d", "d"]


@pytest.mark.parametrize("keys", [[], [3], [-2, 3, 3, 3, 7], list(range(8))])
def test_slice_lookup_matches_bisect(spark, keys):
    splitters = Splitters(keys, LongType())
    slices_df = spark.range(-4, 10).select(
        "id", splitters.first_slice("id"), splitters.last_slice("id")
    )
    assert to_sorted_tuples(slices_df) == [
        (n, bisect.bisect_left(keys, n), bisect.bisect_right(keys, n))
        for n in range(-4, 10)
    ]


def test_deduplicate_by_key_keeps_one_row_per_id_and_drops_null_ids(spark):
    docs_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (2, None), (3, "c"), (None, "d")]
    )
    deduplicated_df = rows.deduplicate_by_key(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (1, "b"),
        (2, None),
        (3, "c"),
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_exclude_by_ids_respects_broadcast_threshold(
    spark, like_a_cluster, monkeypatch, limit, join
):
    monkeypatch.setattr(rows, "BROADCAST_IDS", limit)
    docs_df = create_documents_df(spark, enumerate("abcd"))
    remaining_df = rows.exclude_by_ids(docs_df, docs_df.filter("doc_id < 2"))
    assert join in remaining_df._jdf.queryExecution().executedPlan().toString()
    assert to_sorted_tuples(remaining_df.select("doc_id")) == [(2,), (3,)]

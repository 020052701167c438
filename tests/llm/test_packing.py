"""Test that sequence packing chooses optimal cuts and emits every token exactly once, in order."""

import zlib
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_same_rows, to_sorted_tuples
from tillstar.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    assemble_sequences,
    pack_documents,
)
from tillstar.llm.queries import (
    WORD_TOKENIZER,
    packed_pieces,
    read_table,
    resolve_tokenizer_path,
)
from tillstar.llm.word_tokenizer import WordTokenizer


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def by_words(path) -> WordTokenizer:
    return WordTokenizer(path)


def sort_and_validate_pieces(pieces_df, capacity: int) -> list:
    """Return pieces sorted by sequence and offset, asserting that each sequence is contiguous and within capacity."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    for _, sequence in groupby(sorted_pieces, key=lambda piece: piece.sequence_id):
        offsets, lengths = zip(*((piece.offset, piece.length) for piece in sequence))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and min(lengths) > 0
            and sum(lengths) <= capacity
        )
    return sorted_pieces


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9)
)
def test_cuts_minimize_total_cost(segments):
    positions = list(accumulate((length for length, _ in segments), initial=0))
    penalties = [0, *(penalty for _, penalty in segments)]

    def compute_cost(cuts) -> float:
        windows = (
            (end - start, penalties[positions.index(end)])
            for start, end in pairwise(cuts)
        )
        return sum(
            6 - length + penalty if length <= 6 else np.inf
            for length, penalty in windows
        )

    candidates = (
        [0, *inner, positions[-1]]
        for size in range(len(segments))
        for inner in combinations(positions[1:-1], size)
    )
    cuts = find_optimal_cuts(positions, penalties, capacity=6)
    assert (cuts[0], cuts[-1], compute_cost(cuts)) == (
        0,
        positions[-1],
        min(map(compute_cost, candidates)),
    )


@settings(deadline=None, database=None)
@given(text=st.text() | st.text("aAΣİ's1.,<|>= \n\xa0\u0301\u0338"))
def test_per_word_encoding_matches_full_text_encoding(by_words, ids_of, text):
    assert by_words.encode(pa.array([text]), end_id=1)[0].tolist() == ids_of(text)


def test_encoding_matches_reference_tokenizer_on_european_scripts(by_words, ids_of):
    text = " ".join(f"{letter} a{letter}{letter}é" for letter in map(chr, range(0x600)))
    assert by_words.encode(pa.array([text]), end_id=1)[0].tolist() == ids_of(text)


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))


def test_cuts_prefer_document_then_sentence_then_word_boundaries(spark, path):
    rows = [(1, "a b c d"), (2, "a. b c d."), (3, "a b c d e f. a b c d")]
    pieces_df = pack_documents(
        create_documents_df(spark, rows), path, PackingConfig(capacity=8)
    )
    actual = [
        (piece.sequence_id, piece.doc_id, piece.start, piece.length)
        for piece in sort_and_validate_pieces(pieces_df, 8)
    ]
    assert actual == [(0, 1, 0, 5), (1, 2, 0, 7), (2, 3, 0, 7), (3, 3, 7, 5)]


def test_edge_case_rows_keep_all_tokens_in_order_regardless_of_partitioning(
    spark, path, ids_of
):
    rows = [
        (None, "no id"),
        (-5, None),
        (1, ""),
        (2, "again"),
        (2, "again"),
        (2, "other"),
        (3, "x" * 20_000),
    ]
    rows += [
        (4, "<|endoftext|>"),
        (10**15, generate_text(0, 20_000)),
        *((10**16 + n, generate_text(n, 9) + ".") for n in range(40)),
    ]
    config = PackingConfig(capacity=50, documents_per_task=8)
    docs_df = create_documents_df(spark, reversed(rows))
    pieces_df = pack_documents(docs_df, path, config)
    token_ids = np.frombuffer(
        b"".join(piece.ids for piece in sort_and_validate_pieces(pieces_df, 50)), "<u4"
    )
    assert token_ids.tolist() == [token for _, text in rows for token in ids_of(text)]
    assert_same_rows(pack_documents(docs_df.repartition(5), path, config), pieces_df)


def test_empty_input_returns_no_rows(spark, path):
    assert pack_documents(create_documents_df(spark, []), path).isEmpty()


def test_sequences_are_padded_unless_length_is_power_of_two(spark, path, ids_of):
    pieces_df = pack_documents(
        create_documents_df(spark, [(1, "a b c d"), (2, "a"), (3, "b")]),
        path,
        PackingConfig(capacity=6),
    )
    sequences = [
        (*row[1:3], np.frombuffer(row[3], "<u4").tolist())
        for row in to_sorted_tuples(assemble_sequences(pieces_df, 6))
    ]
    assert sequences == [
        (5, [0], [*ids_of("a b c d"), 0]),
        (4, [0, 2], ids_of("a") + ids_of("b")),
    ]


def test_query_covers_all_tokens_with_low_padding_overhead(spark, data_dir, ids_of):
    texts_by_id = dict(
        to_sorted_tuples(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    pieces = sort_and_validate_pieces(packed_pieces(spark, data_dir), 2048)
    for doc_id, doc_pieces in groupby(pieces, key=lambda piece: piece.doc_id):
        ids = np.array(ids_of(texts_by_id.pop(doc_id)), "<u4")
        doc_offset = 0
        for piece in doc_pieces:
            assert (piece.start, piece.doc_tokens) == (doc_offset, len(ids))
            assert piece.ids_crc32 == zlib.crc32(
                ids[doc_offset : doc_offset + piece.length]
            )
            doc_offset += piece.length
        assert doc_offset == len(ids)
    assert not texts_by_id
    assert sum(piece.length for piece in pieces) > 0.985 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )

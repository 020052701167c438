"""Test byte-level BPE against the reference pre-tokenizer regex and tiktoken."""

import base64
import hashlib
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_documents_df, generate_text, table
from tests.support import to_sorted_tuples
from tillstar.llm import ragged
from tillstar.llm.byte_bpe import decode_ids, encode_texts
from tillstar.llm.pretokenizer import split_pieces
from tillstar.llm.queries import (
    BYTE_TOKENIZER,
    encoded_documents,
    read_table,
    resolve_tokenizer_path,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokenizer_matches_regex_on_all_short_strings():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'srelx1. \n", repeat=length)
    ]
    pieces = split_pieces(pa.array(texts))
    actual = ragged.to_lists(
        pieces.distinct.take(pieces.index), pieces.offsets
    ).to_pylist()
    assert actual == list(map(regex.compile(PRETOKENIZER_PATTERN).findall, texts))


def test_code_point_classes_match_tiktoken(vocabulary, library):
    texts = [
        f" {chr(code_point)}'s"
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.text() | st.text("ab' \n", max_size=200), min_size=1, max_size=4)
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_handles_edge_case_rows(spark, vocabulary, library):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "we'll <|endoftext|> 語🙂\0"),
        (4, "twice"),
        (4, "twice"),
    ]
    rows += [
        (5, "a" * 30_000 + " " * 3000),
        (6, generate_text(0, 4000).replace(" ", "")),
        (7, generate_text(1, 100_000)),
    ]
    encoded_df = encode_texts(
        create_documents_df(spark, rows), vocabulary, decoded=True
    )
    for (doc_id, text), (actual_id, ids, offsets, decoded) in zip(
        rows, to_sorted_tuples(encoded_df), strict=True
    ):
        assert (actual_id, ids, decoded) == (
            doc_id,
            library.encode_ordinary(text or ""),
            (text or "").encode(),
        )
        tokens = [
            decoded[start:end] for start, end in pairwise([*offsets, len(decoded)])
        ]
        assert tokens == library.decode_tokens_bytes(ids)
    assert to_sorted_tuples(decode_ids(encoded_df, vocabulary)) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]


def test_handles_empty_input_and_null_or_unknown_token_ids(spark, vocabulary):
    assert encode_texts(create_documents_df(spark, []), vocabulary).isEmpty()
    assert to_sorted_tuples(
        decode_ids(table(spark, [(1, None)], "doc_id long, ids array<int>"), vocabulary)
    ) == [(1, b"")]
    for unknown_id in (-1, vocabulary.size):
        with pytest.raises(IndexError):
            vocabulary.decode(pa.array([[unknown_id]]))


def test_query_digests_match_tiktoken(spark, data_dir, library):
    expected = []
    for doc_id, text in to_sorted_tuples(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_sorted_tuples(encoded_documents(spark, data_dir)) == expected

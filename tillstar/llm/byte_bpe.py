"""Shuffle-free byte-level BPE encoding and decoding based on a token ranks file.

Texts are split into pieces by `pretokenizer`. Each distinct piece is merged once per Python worker and then cached.
"""

from __future__ import annotations

import base64
import heapq
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8

from tillstar.llm import ragged
from tillstar.llm.pretokenizer import split_pieces
from tillstar.llm.rows import select_texts
from tillstar.llm.tasks import map_chunks, broadcast_model
from tillstar.llm.words import CachedEncoder

_NO_MERGE = np.iinfo(np.int32).max
# Vectorised merging is quadratic in piece length, so longer pieces are merged one at a time with a heap.
_LONG_PIECE_THRESHOLD = 48


def encode_texts(
    documents_df: DataFrame, tokenizer: ByteBpe, decoded: bool = False
) -> DataFrame:
    """Encode each row into doc_id, `ids` and `offsets`, the starting byte offset of each token in the UTF-8 text.

    If `decoded` is set, add a binary `decoded` column with the decoded ids. Null or empty texts produce no ids, texts
    are never truncated, and special token strings are treated as ordinary text. Document ids are only passed through,
    so they may be null or duplicated. Empty input produces empty output.
    """
    tokenizer_bc = broadcast_model(documents_df.sparkSession, tokenizer)

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        ids = tokenizer_bc.value.encode(chunk["text"])
        columns = {
            "doc_id": chunk["doc_id"],
            "ids": ids,
            "offsets": tokenizer_bc.value.byte_offsets(ids),
        }
        return columns | (
            {"decoded": tokenizer_bc.value.decode(ids)} if decoded else {}
        )

    schema = "doc_id long, ids array<int>, offsets array<int>" + (
        ", decoded binary" if decoded else ""
    )
    return map_chunks(
        select_texts(documents_df).withColumn("text", make_valid_utf8("text")),
        encode_chunk,
        schema,
    )


def decode_ids(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return doc_id and the bytes `decoded` from `ids` (empty if null). Out-of-vocabulary ids raise an error.

    The result is binary because a partial token sequence may end in the middle of a character.
    """
    tokenizer_bc = broadcast_model(encoded_df.sparkSession, tokenizer)
    ids = coalesce(col("ids"), array()).cast("array<int>")
    return map_chunks(
        encoded_df.select(col("doc_id").cast("long"), ids.alias("ids")),
        lambda chunk: {
            "doc_id": chunk["doc_id"],
            "decoded": tokenizer_bc.value.decode(chunk["ids"]),
        },
        "doc_id long, decoded binary",
        sized_by="ids",
    )


class ByteBpe:
    """Byte-level BPE tokenizer. A token's id is also its merge rank, and lower ranks are merged first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(token_by_rank.get, range(self.size)), pa.binary())
        self._token_lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        self._id_of_byte = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merge_of_pair = {
            ranks[token[:split]] * self.size + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        # Vectorised form of the merge lookup. Missing pairs get index -1, which selects `_NO_MERGE`.
        self._pairs = pd.Index(list(self._merge_of_pair), np.int64)
        self._merged = np.array([*self._merge_of_pair.values(), _NO_MERGE], np.int32)

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load a tiktoken-format file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        return ragged.to_lists(*self._cache.per_text(split_pieces(texts)))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        values, offsets = ragged.from_lists(ids)
        tokens = self._tokens.take(values)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        content, token_offsets = ragged.from_bytes(tokens)
        return ragged.to_bytes(content, token_offsets[offsets])

    def byte_offsets(self, ids: pa.ListArray) -> pa.ListArray:
        """Return the starting byte offset of each token within its decoded text."""
        values, offsets = ragged.from_lists(ids)
        starts = ragged.lengths_to_offsets(self._token_lengths[values])
        relative_starts = starts[:-1] - np.repeat(
            starts[offsets[:-1]], np.diff(offsets)
        )
        return ragged.to_lists(relative_starts.astype(np.int32), offsets)

    def merge(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode each piece as one token if it is in the vocabulary, else merge its bytes by rank, leftmost first."""
        content, offsets = ragged.from_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Merged ids are written in place at the start of each piece's byte range.
        ids = self._id_of_byte[content]
        counts = lengths.copy()

        vocab_ids = (
            pc.index_in(pieces.view(pa.binary()), self._tokens).fill_null(-1).to_numpy()
        )
        is_token = vocab_ids >= 0
        ids[starts[is_token]], counts[is_token] = vocab_ids[is_token], 1
        for piece in np.flatnonzero(~is_token & (lengths > _LONG_PIECE_THRESHOLD)):
            merged = self._merge_long(ids[starts[piece] : offsets[piece + 1]].tolist())
            ids[starts[piece] : starts[piece] + len(merged)], counts[piece] = (
                merged,
                len(merged),
            )
        self._merge_short(
            ids,
            starts,
            counts,
            np.flatnonzero(~is_token & (lengths <= _LONG_PIECE_THRESHOLD)),
        )
        return ragged.to_lists(
            ids[ragged.concat_ranges(starts, counts)], ragged.lengths_to_offsets(counts)
        )

    @cached_property
    def _cache(self) -> CachedEncoder:
        return CachedEncoder(self.merge)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self.size + right
        return self._merged[self._pairs.get_indexer(pair_keys.ravel())].reshape(
            pair_keys.shape
        )

    def _merge_short(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        """Merge pieces in place as matrix rows. Each step adds the pieces of the current width and drops one column."""
        lengths = counts[pieces]
        max_length = lengths.max(initial=1)
        active, tokens, ranks = (
            pieces[:0],
            np.empty((0, max_length), np.int32),
            np.empty((0, max_length), np.int32),
        )
        for width in range(max_length, 0, -1):
            new_pieces = pieces[lengths == width]
            new_tokens = ids[starts[new_pieces, None] + np.arange(width)]
            new_ranks = np.full_like(new_tokens, _NO_MERGE)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            active, tokens, ranks = (
                np.r_[active, new_pieces],
                np.r_[tokens, new_tokens],
                np.r_[ranks, new_ranks],
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            finished = active[~can_merge]
            ids[starts[finished, None] + np.arange(width)], counts[finished] = (
                tokens[~can_merge],
                width,
            )

            keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
            active, merge_pos = active[can_merge], merge_pos[can_merge]
            tokens, ranks = (
                matrix[keep_mask].reshape(len(active), width - 1)
                for matrix in (tokens, ranks)
            )
            tokens[np.arange(len(merge_pos)), merge_pos] = min_ranks[can_merge]
            for left in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((left >= 0) & (left < width - 2))
                ranks[rows, left[rows]] = self._ranks(
                    tokens[rows, left[rows]], tokens[rows, left[rows] + 1]
                )

    def _merge_long(self, tokens: list[int | None]) -> list[int]:
        """Merge a single piece in O(n log n) time using a linked list and a min-heap."""
        end, heap = len(tokens), []
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or tokens[pos] is None or next_pos[pos] == end:
                return None
            return self._merge_of_pair.get(
                tokens[pos] * self.size + tokens[next_pos[pos]]
            )

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if (rank := get_pair_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(*range(end))
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = rank, None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidates(prev_pos[pos], pos)
        return [token for token in tokens if token is not None]

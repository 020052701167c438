"""Word splitting and caching, so that expensive work runs once per distinct word instead of once per occurrence."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillstar.llm import ragged


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text `i` has `distinct[index[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.StringArray
    index: np.ndarray
    offsets: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each distinct word."""
        return hash_strings(self.distinct)

    @classmethod
    def of(cls, occurrences: pa.StringArray, offsets: np.ndarray) -> Words:
        encoded = occurrences.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace. A null text yields no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return Words.of(
        lists.flatten(),
        ragged.lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
    )


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


class WordIndex:
    """Hash index over distinct words that uses a fraction of the memory of a Python dict."""

    def __init__(self, words: pa.StringArray = pa.array([], pa.string())):
        self.words = words[:0]
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)
        self.extend(words)

    def extend(self, words: pa.StringArray, hashes: np.ndarray | None = None) -> None:
        order, hashes = _sort_by_hash(words, hashes)
        insert_at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_at, hashes)
        self._places = np.insert(self._places, insert_at, len(self.words) + order)
        self.words = pa.concat_arrays([self.words, words])

    def places_of(
        self, queries: pa.StringArray, hashes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each word's index in `self.words`, or -1. Hash collisions are resolved by comparing the strings."""
        indices, (pending, hashes) = np.full(len(queries), -1), _sort_by_hash(
            queries, hashes
        )
        slots = np.searchsorted(self._hashes, hashes)
        while len(pending) and len(self.words):
            has_hash = (slots < len(self.words)) & (
                self._hashes.take(slots, mode="clip") == hashes
            )
            pending = pending[has_hash]
            hashes = hashes[has_hash]
            slots = slots[has_hash]
            found = pc.equal(
                queries.take(pending), self.words.take(self._places[slots])
            ).to_numpy(zero_copy_only=False)
            indices[pending[found]] = self._places[slots[found]]
            pending = pending[~found]
            hashes = hashes[~found]
            slots = slots[~found] + 1
        return indices


def _sort_by_hash(
    words: pa.StringArray, hashes: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    hashes = hash_strings(words) if hashes is None else hashes
    order = np.argsort(hashes)
    return order, hashes[order]


class CachedEncoder:
    """Encodes words as lists of integers with `encode`, caching the results for up to `capacity` words.

    A full cache evicts its newer half, because frequent words tend to appear early.
    """

    def __init__(
        self, encode: Callable[[pa.StringArray], pa.ListArray], capacity: int = 2**20
    ):
        self._encode, self._capacity = encode, capacity
        self._known = WordIndex()
        self._codes = pa.array([], pa.list_(pa.int32()))

    def per_word(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode all word occurrences in order, returning the flattened values and per-word offsets."""
        return ragged.from_lists(
            self._look_up(words.distinct, words.hashes).take(words.index)
        )

    def per_text(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode all word occurrences in order, returning the flattened values and per-text offsets."""
        values, word_offsets = self.per_word(words)
        return values, word_offsets[words.offsets]

    def _look_up(
        self, distinct_words: pa.StringArray, hashes: np.ndarray
    ) -> pa.ListArray:
        if len(self._codes) > self._capacity:
            older_half = slice(self._capacity // 2)
            self._known, self._codes = (
                WordIndex(self._known.words[older_half]),
                self._codes[older_half],
            )
        indices = self._known.places_of(distinct_words, hashes)
        if (is_miss := indices < 0).any():
            uncached_words = distinct_words.filter(is_miss)
            indices[is_miss] = len(self._codes) + np.arange(len(uncached_words))
            self._codes = pa.concat_arrays([self._codes, self._encode(uncached_words)])
            self._known.extend(uncached_words, hashes[is_miss])
        return self._codes.take(indices)

"""Vectorized word shingling and SuperMinHash signatures (Ertl, 2017).

Each set element assigns slot `s` the value `rank + fraction`, where `rank` is the position of `s` in that element's
random permutation of the slots. As in MinHash, two sets have the same minimum in a slot with probability equal to their
Jaccard similarity. However, an element that provides one slot's minimum is less likely to provide another's, which
reduces variance. Once every slot has a value, no later rank can lower it, which allows early termination.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm import ragged
from tillstar.llm.words import split_words

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

_FRACTION_BITS, _CHOICE_BITS = 40, 24
_UNSET = np.iinfo(np.uint64).max


def compute_shingle_sets(
    texts: pa.StringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text shorter than `width` words produces a single shingle of all its words. A text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.insert(
        words.hashes[words.index], np.repeat(words.offsets[1:], width), 0
    )
    hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for position in range(width):
        hashes *= np.uint64(_SECOND_MULTIPLIER)
        hashes += padded[position : position + len(hashes)]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = words.offsets[:-1] + width * np.arange(len(word_counts))
    return ragged.distinct(
        hashes[ragged.concat_ranges(starts, shingle_counts)],
        ragged.lengths_to_offsets(shingle_counts),
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return a signature of `num_slots` values per set, running all elements' Fisher-Yates shuffles in lockstep."""
    signatures = np.full((len(offsets) - 1, num_slots), _UNSET)
    set_ids = ragged.offsets_to_segment_ids(offsets)
    is_active = np.diff(offsets) > 0
    swaps = np.empty((0, len(elements)), np.uint16)
    for rank in range(num_slots):
        fractions, swap_indices = draw_for_rank(elements, rank, num_slots)
        # Store each element's swaps instead of its full permutation. Undoing them gives the slot now at the swap index.
        slot = swap_indices.copy()
        for earlier_rank in reversed(range(rank)):
            slot[slot == swaps[earlier_rank]] = earlier_rank
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + slot,
            np.uint64(rank << _FRACTION_BITS) | fractions,
        )

        is_active[is_active] = signatures[is_active].max(axis=1) == _UNSET
        if not is_active.any():
            break
        active_indices = np.flatnonzero(is_active[set_ids])
        elements = elements[active_indices]
        set_ids = set_ids[active_indices]
        swaps = np.vstack([swaps, swap_indices]).take(active_indices, axis=1)
    return signatures


def draw_for_rank(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's pseudorandom fraction and swap index in [rank, num_slots) for the given rank."""
    random_bits = _mix_bits(elements + np.uint64((rank + 1) * _INCREMENT % 2**64))
    swap_offsets = (
        (random_bits & np.uint64(2**_CHOICE_BITS - 1)) * np.uint64(num_slots - rank)
    ) >> _CHOICE_BITS
    return random_bits >> _CHOICE_BITS, swap_offsets.astype(np.uint16) + rank


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band. Equal values in different bands produce different hashes."""
    mixed = _mix_bits(
        signatures + _mix_bits(np.arange(signatures.shape[1], dtype=np.uint64))
    )
    return mixed.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    ).sum(axis=2)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MULTIPLIER)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MULTIPLIER)
    return values ^ (values >> 31)

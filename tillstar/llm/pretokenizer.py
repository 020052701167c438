r"""Pre-tokenize text for byte-level BPE, using vectorised array operations instead of a regular expression.

The resulting pieces, which BPE encodes separately, are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to a character class, and each class defines a transition function of a small finite automaton.
Function composition is associative, so the state after every character can be computed with a doubling prefix scan.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm import ragged
from tillstar.llm.words import Words

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


class CharClass(IntEnum):
    """Character classes. Contraction letters and the last whitespace character before a piece have separate classes."""

    (
        WHITE,
        LAST_SPACE,
        LAST_WHITE,
        NUMBER,
        SYMBOL,
        APOSTROPHE,
        LETTER,
        S_T_M_D,
        R_V,
        L,
        E,
    ) = range(11)


class State(IntEnum):
    """Automaton states, describing the current piece's contents. `QUOTE` is an apostrophe at the start of a piece."""

    (
        CLOSED,
        WHITE,
        SPACE,
        NUMBERS,
        SYMBOLS,
        LETTERS,
        QUOTE,
        QUOTE_R_V,
        QUOTE_L,
        LONG_CONTRACTION,
    ) = range(10)


def split_pieces(texts: pa.StringArray) -> Words:
    """Split each text into pieces that concatenate back to the original text."""
    utf8_bytes, text_offsets = ragged.from_bytes(texts)
    code_points = np.frombuffer(str(utf8_bytes, "utf-8").encode("utf-32-le"), "<u4")
    char_byte_offsets = np.flatnonzero((utf8_bytes & 0xC0) != 0x80)
    first_char_indices = np.searchsorted(
        char_byte_offsets, text_offsets[:-1][np.diff(text_offsets) > 0]
    )

    starts = char_byte_offsets[
        _mark_piece_starts(
            _classify_chars(code_points, first_char_indices), first_char_indices
        )
    ]
    pieces = ragged.to_bytes(utf8_bytes, np.append(starts, len(utf8_bytes))).view(
        pa.string()
    )
    return Words.of(pieces, np.searchsorted(starts, text_offsets))


def _advance_state(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether the character starts a new piece."""
    if char_class == CharClass.WHITE:
        return State.WHITE, state != State.WHITE
    if char_class in (CharClass.LAST_SPACE, CharClass.LAST_WHITE):
        return State.SPACE if char_class == CharClass.LAST_SPACE else State.CLOSED, True
    if char_class == CharClass.NUMBER:
        return State.NUMBERS, state not in (State.SPACE, State.NUMBERS)
    if char_class in (CharClass.SYMBOL, CharClass.APOSTROPHE):
        if state in (State.SPACE, State.SYMBOLS, State.QUOTE):
            return State.SYMBOLS, False
        return (
            State.QUOTE if char_class == CharClass.APOSTROPHE else State.SYMBOLS
        ), True
    contractions = {
        (State.QUOTE, CharClass.S_T_M_D): (State.CLOSED, False),
        (State.QUOTE, CharClass.R_V): (State.QUOTE_R_V, True),
        (State.QUOTE, CharClass.L): (State.QUOTE_L, True),
        (State.QUOTE_R_V, CharClass.E): (State.LONG_CONTRACTION, False),
        (State.QUOTE_L, CharClass.L): (State.LONG_CONTRACTION, False),
    }
    in_word = state in (State.SPACE, State.LETTERS, State.QUOTE_R_V, State.QUOTE_L)
    return contractions.get((state, char_class), (State.LETTERS, not in_word))


class _TransitionTable:
    """Assigns an id to every transition function that a string can produce and precomputes their compositions."""

    def __init__(self) -> None:
        class_functions = [
            tuple(_advance_state(state, char_class)[0] for state in State)
            for char_class in CharClass
        ]
        # List the constant functions first, so that each one's id equals its target state.
        functions = list(
            dict.fromkeys([(state,) * len(State) for state in State] + class_functions)
        )
        for prefix in functions:
            functions.extend(
                sorted(
                    {self._then(prefix, suffix) for suffix in class_functions}
                    - set(functions)
                )
            )
        function_ids = {function: i for i, function in enumerate(functions)}

        self.of_kind = np.array(
            [function_ids[function] for function in class_functions], np.uint8
        )
        self.composed = np.array(
            [
                [function_ids[self._then(first, second)] for second in functions]
                for first in functions
            ],
            np.uint8,
        )
        self.starts_piece = np.array(
            [
                [_advance_state(state, char_class)[1] for char_class in CharClass]
                for state in State
            ]
        )

    @staticmethod
    def _then(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)


_get_transition_table = cache(_TransitionTable)


def _mark_piece_starts(
    char_classes: np.ndarray, first_char_indices: np.ndarray
) -> np.ndarray:
    transitions = _get_transition_table()
    scanned = transitions.of_kind[char_classes]
    scanned[first_char_indices] = transitions.composed[
        State.CLOSED, scanned[first_char_indices]
    ]
    # A constant function does not depend on earlier input, so only non-constant positions need another doubling step.
    stride = 1
    unresolved = np.flatnonzero(scanned >= len(State))
    while len(unresolved):
        composed = transitions.composed[
            scanned[unresolved - stride], scanned[unresolved]
        ]
        scanned[unresolved] = composed
        stride = 2 * stride
        unresolved = unresolved[composed >= len(State)]

    previous_states = np.roll(scanned, 1)
    previous_states[first_char_indices] = State.CLOSED
    is_start = transitions.starts_piece[previous_states, char_classes]
    # 're, 've and 'll are only recognised at their last letter, so clear the start flag on the preceding letter.
    is_start[:-1] &= scanned[1:] != State.LONG_CONTRACTION.value
    return is_start


def _classify_chars(
    code_points: np.ndarray, first_char_indices: np.ndarray
) -> np.ndarray:
    char_classes = _build_char_class_table()[code_points]
    is_whitespace = char_classes == CharClass.WHITE.value
    can_end_whitespace_run = ~is_whitespace
    can_end_whitespace_run[first_char_indices] = False
    last_whitespace = np.flatnonzero(is_whitespace[:-1] & can_end_whitespace_run[1:])
    char_classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "),
        CharClass.LAST_SPACE.value,
        CharClass.LAST_WHITE.value,
    )
    return char_classes


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to its class. Letters and numbers follow the Unicode version that Arrow was built with."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    utf8_bytes = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero((utf8_bytes & 0xC0) != 0x80), len(utf8_bytes))
    characters = ragged.to_bytes(utf8_bytes, offsets).view(pa.string())

    char_classes = np.full(sys.maxunicode + 1, CharClass.SYMBOL, np.uint8)
    char_classes[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = CharClass.NUMBER
    char_classes[
        code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]
    ] = CharClass.LETTER
    char_classes[_WHITE_SPACE] = CharClass.WHITE
    for members, char_class in {
        "'": CharClass.APOSTROPHE,
        "stmd": CharClass.S_T_M_D,
        "rv": CharClass.R_V,
        "l": CharClass.L,
        "e": CharClass.E,
    }.items():
        char_classes[list(members.encode())] = char_class
    return char_classes

"""Batch tokenization and sentence boundary detection, calling the `tokenizers` library only once per distinct word."""

from __future__ import annotations

import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillstar.llm import ragged
from tillstar.llm.words import CachedEncoder, split_words

# A word ends a sentence if it ends in one of these marks, optionally followed by closing quotes or brackets.
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)\]]*$"""
_PUNCTUATION_AFTER_LETTER_PATTERN = r"([a-z])([!-&(-/:-?])"
# Lowercase Latin, Greek and Cyrillic letters. Preprocessing never composes two of them or splits between them.
_LOWERCASE_LETTERS = "".join(
    letter for letter in map(chr, range(0x530)) if unicodedata.category(letter) == "Ll"
)


class WordTokenizer:
    """Encodes texts word by word, using a `tokenizers` file that must be case- and whitespace-insensitive."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        per_word_ids = (
            self._encode_words(pa.array(["one", "more", ",", "wörd"]))
            .flatten()
            .to_pylist()
        )
        if per_word_ids != self._encode_text("One more,\n Wörd"):
            raise ValueError(
                f"{path} gives case or white space a meaning, so its words cannot be encoded one by one"
            )

    def encode(
        self, texts: pa.StringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids with `end_id` after each text, the text offsets, and sentence end offsets."""
        words = split_words(texts)
        ids, word_offsets = self._cache.per_word(words)
        text_offsets = word_offsets[words.offsets]
        ends_sentence = pc.match_substring_regex(
            words.distinct, _SENTENCE_END_PATTERN
        ).to_numpy(zero_copy_only=False)
        end_word_indices = np.flatnonzero(ends_sentence[words.index])
        text_indices = (
            np.searchsorted(words.offsets, end_word_indices, side="right") - 1
        )
        # Exclude boundaries at the end of a text: splitting there would separate the text from its end token.
        is_interior = (
            word_offsets[end_word_indices + 1] < text_offsets[text_indices + 1]
        )
        return (
            np.insert(ids, text_offsets[1:], end_id),
            text_offsets + np.arange(len(text_offsets)),
            (word_offsets[end_word_indices + 1] + text_indices)[is_interior],
        )

    @cached_property
    def _cache(self) -> CachedEncoder:
        piece_encoder = CachedEncoder(self._encode_words)

        def encode(words: pa.StringArray) -> pa.ListArray:
            normalized = pc.replace_substring_regex(
                pc.ascii_lower(words), _PUNCTUATION_AFTER_LETTER_PATTERN, r"\1 \2"
            )
            return ragged.to_lists(*piece_encoder.per_text(split_words(normalized)))

        return CachedEncoder(encode)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word as a list of token ids.

        Preprocessing costs more than encoding, so words made only of lowercase letters go directly to the model.
        """
        lowercase_mask = pc.match_substring_regex(
            words, f"^[{_LOWERCASE_LETTERS}]+$"
        ).to_pylist()
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        ids = [
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if is_lowercase
                else self._encode_text(word)
            )
            for word, is_lowercase in zip(words.to_pylist(), lowercase_mask)
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_text(self, text: str) -> list[int]:
        # Encode literal special-token strings as ordinary text, so that input cannot inject special tokens.
        self._tokenizer.encode_special_tokens = True
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from each lowercase letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = {}
        for letter in _LOWERCASE_LETTERS:
            normalized = normalizer.normalize_str(letter) if normalizer else letter
            char_map[ord(letter)] = (
                pre_tokenizer.pre_tokenize_str(normalized)[0][0]
                if pre_tokenizer
                else normalized
            )
        return char_map

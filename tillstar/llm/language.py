"""Compression-based language identification: predict the language whose zstandard dictionary compresses a text best.

Each raw-content dictionary holds the language's top words by document frequency. Classification needs no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    create_map,
    explode,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    xxhash64,
)

from tillstar.llm.rows import hash_to_uniform
from tillstar.llm.tasks import make_text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_DICTIONARY_BYTES = 2**17
_WORDS_PER_DICTIONARY = _DICTIONARY_BYTES // 8
# Longer words, such as those in scripts without spaces, are split into chunks.
_MAX_WORD_LENGTH = 32
# Compress in blocks, since back-references in a long text would soon match the text itself instead of the dictionary.
_BLOCK_BYTES = 2**13
# zstandard does not search for matches in the last bytes of its input, so it would skip much of an unpadded short text.
_TRAILING_PADDING = b" " * 24

_IGNORED_BYTES = (string.punctuation + string.digits).encode()
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "window_log": 18,
    "hash_log": 17,
    "chain_log": 16,
    "search_log": 1,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": 0,
}


@dataclass
class LanguageIdentifier:
    """Classifier with one dictionary per language. Accepts predictions that beat the runner-up by `min_margin`."""

    dictionaries: dict[str, bytes]
    min_margin: float = 0.01

    @classmethod
    def fit(
        cls, documents_df: DataFrame, sample_per_language: int = 2000
    ) -> LanguageIdentifier:
        """Train on the full `text` of about `sample_per_language` documents per `lang`, sampled by `doc_id` hash.

        Rows with a null `lang` are dropped and null texts add no words. Exceeding `MAX_LANGUAGES` raises ValueError.
        """
        labelled_df = documents_df.select("doc_id", "lang", "text").filter(
            col("lang").isNotNull()
        )
        counts = dict(
            labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(
                f"the column lang holds more than {MAX_LANGUAGES} languages"
            )
        if not counts:
            return cls({})

        lang_doc_count = create_map(
            *(lit(value) for pair in counts.items() for value in pair)
        )[col("lang")]
        sample_df = labelled_df.filter(
            hash_to_uniform("doc_id") * lang_doc_count < sample_per_language
        )
        cleaned = regexp_replace(lower("text"), r"[\p{Punct}0-9]+", "")
        words = array_distinct(
            regexp_extract_all(cleaned, lit(rf"\S{{1,{_MAX_WORD_LENGTH}}}"), 0)
        )
        doc_freq_df = (
            sample_df.select("lang", explode(words).alias("word"))
            .groupBy("lang", "word")
            .count()
        )
        relative_doc_freq = col("count") / least(
            lang_doc_count, lit(sample_per_language)
        )
        ranked_df = doc_freq_df.orderBy(
            relative_doc_freq.desc(), xxhash64("word"), "lang"
        )
        top_words = ranked_df.limit(len(counts) * _WORDS_PER_DICTIONARY).toArrow()

        def build_dictionary(language: str) -> bytes:
            """Build a dictionary with the most frequent words last, where back-references are shortest."""
            language_words = (
                top_words["word"]
                .filter(pc.equal(top_words["lang"], language))
                .to_pylist()
            )
            return " ".join(["", *reversed(language_words), ""]).encode()[
                -_DICTIONARY_BYTES:
            ]

        return cls(
            {
                lang: build_dictionary(lang)
                for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))
            }
        )

    def verdict(self, text: Column | str) -> Column:
        """Classify the full, untruncated text and return a struct of lang_pred, score, margin and rejected.

        `margin` is the fraction of bytes the best dictionary saves over the runner-up. `score` rises with it from 0 to
        1; texts below 0.5 (a margin under `min_margin`) are rejected. Ties go to the language with the most documents.
        Texts that are null or contain no letters get `und` with score 0, as do all texts if the model has no languages.
        """
        return make_text_udf(
            self, "lang_pred string, score double, margin double, rejected boolean"
        )(text)

    def __call__(self, texts: pa.StringArray) -> pa.StructArray:
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        lang_ids = np.full(len(texts), len(self.dictionaries))
        margins = np.zeros(len(texts))
        if self.dictionaries and has_letter.any():
            lowercased = pc.utf8_lower(texts.filter(has_letter)).cast(pa.binary())
            sizes = np.array(
                [
                    [*self._compressed_sizes(text), np.inf]
                    for text in lowercased.to_pylist()
                ]
            )
            sorted_sizes = np.sort(sizes, axis=1)
            lang_ids[has_letter], margins[has_letter] = (
                sizes.argmin(axis=1),
                1 - sorted_sizes[:, 0] / sorted_sizes[:, 1],
            )
        columns = {
            "lang_pred": pa.array([*self.dictionaries, UNDETERMINED]).take(lang_ids),
            "score": 1 - 0.5 ** (margins / self.min_margin),
            "margin": margins,
            "rejected": margins < self.min_margin,
        }
        return pa.record_batch(columns).to_struct_array()

    def _compressed_sizes(self, text: bytes) -> list[int]:
        cleaned = b" " + text.translate(_WHITESPACE_TO_SPACE, _IGNORED_BYTES)
        blocks = [
            cleaned[start : start + _BLOCK_BYTES] + _TRAILING_PADDING
            for start in range(0, len(cleaned), _BLOCK_BYTES)
        ]
        return [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in self._compressors
        ]

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
        compressors = []
        for content in self.dictionaries.values():
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=parameters
                )
            )
        return compressors

"""Pack documents, in id order, into fixed-capacity training sequences.

The corpus is range-partitioned by id, and each task reads its partition as one token stream, in chunks of a few
megabytes of text. Dynamic programming chooses the cut points that minimise the sum of padding and penalties.
Only the last sequence of each chunk, one in several hundred, is underfilled because the text runs out.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    struct,
    when,
)

from tillstar.llm import ragged
from tillstar.llm.rows import select_texts
from tillstar.llm.splitters import Splitters
from tillstar.llm.tasks import iter_chunks, broadcast_model
from tillstar.llm.word_tokenizer import WordTokenizer

_ID_TYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    Penalties are measured in padding tokens and apply only to cuts within a document, not between documents.
    A sentence longer than `longest_sentence` tokens may also be cut at each multiple of that length.
    """

    capacity: int = 2048
    end_id: int = 1
    sentence_penalty: int = 8
    mid_sentence_penalty: int = 64
    longest_sentence: int = 64
    documents_per_task: int = 2048


def pack_documents(
    documents: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per document piece with doc_id, start, length, doc_tokens, sequence_id, offset and ids.

    `end_id` is appended to each document, and every token belongs to exactly one piece. `start` is the piece's token
    offset in the document and `offset` its offset in the sequence; `ids` holds little-endian 32-bit integers. Sequence
    ids increase with document ids, are not consecutive, and do not depend on the input partitioning.

    A null or empty text produces only the end id, and a long text spans as many sequences as it needs. Rows with
    duplicate ids are packed consecutively, ordered by text; null ids sort first. Empty input returns no rows.
    """
    broadcast_tokenizer = broadcast_model(
        documents.sparkSession, WordTokenizer(tokenizer_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for chunk in iter_chunks(batches):
            pieces = _pack_chunk(chunk, broadcast_tokenizer.value, config)
            first_sequence_id = (
                chunk["slice"][0].as_py() << _SEQUENCE_BITS
            ) + num_sequences
            num_sequences += pieces["sequence_id"][-1] + 1
            yield pa.record_batch(
                pieces | {"sequence_id": first_sequence_id + pieces["sequence_id"]}
            )

    texts = select_texts(documents).withColumn("text", make_valid_utf8("text"))
    num_documents = documents.count()
    splitters = Splitters.sample(
        texts.withColumn("key", col("doc_id")),
        "key",
        num_documents,
        math.ceil(num_documents / config.documents_per_task),
    )
    partitioned = texts.withColumn(
        "slice", splitters.first_slice("doc_id")
    ).repartitionById(splitters.slices, "slice")
    return partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingConfig.capacity
) -> DataFrame:
    """Return one row per sequence with sequence_id, n_tokens, its pieces' `offsets` and their concatenated `ids`.

    The ids are zero-padded to `capacity`, unless the token count is already a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(ids, (padded_length * _ID_TYPE.itemsize).cast("int"), lit(b"\0"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Select the cuts from ascending `positions` that minimise padding plus penalties, including the first and last.

    The total token count is the same for any choice of cuts, so each sequence simply costs `capacity`. A position's
    best predecessor is then the cheapest one within `capacity` tokens, which a monotonic queue keeps at its front.
    """
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    queue = deque([0])
    for i in range(1, len(positions)):
        while positions[i] - positions[queue[0]] > capacity:
            queue.popleft()
        predecessors[i] = queue[0]
        costs[i] = cost = costs[queue[0]] + capacity + penalties[i]
        while queue and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _pack_chunk(
    chunk: pa.RecordBatch, tokenizer: WordTokenizer, config: PackingConfig
) -> dict:
    """Split a chunk's documents into pieces and assign them to sequences numbered from 0."""
    ids, text_offsets, sentence_ends = tokenizer.encode(chunk["text"], config.end_id)
    positions, penalties = _find_candidate_cuts(text_offsets, sentence_ends, config)
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), config.capacity)
    )

    bounds = np.union1d(cuts, text_offsets)
    starts = bounds[:-1]
    text_indices, sequence_ids = (
        np.searchsorted(offsets, starts, side="right") - 1
        for offsets in (text_offsets, cuts)
    )
    return {
        "doc_id": chunk["doc_id"].take(text_indices),
        "start": starts - text_offsets[text_indices],
        "length": np.diff(bounds),
        "doc_tokens": np.diff(text_offsets)[text_indices],
        "sequence_id": sequence_ids,
        "offset": starts - cuts[sequence_ids],
        "ids": ragged.to_bytes(ids.astype(_ID_TYPE), bounds),
    }


def _find_candidate_cuts(
    text_offsets: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate cut positions and their penalties. Adjacent positions are at most `capacity` tokens apart."""
    boundaries = np.union1d(text_offsets, sentence_ends)
    step = min(config.longest_sentence, config.capacity)
    counts = (np.diff(boundaries) - 1) // step
    mid_sentence_cuts = np.repeat(
        boundaries[:-1], counts
    ) + step * ragged.concat_ranges(np.ones_like(counts), counts)

    positions = np.sort(np.concatenate([boundaries, mid_sentence_cuts]))
    penalties = np.full(len(positions), config.sentence_penalty)
    penalties[np.searchsorted(positions, mid_sentence_cuts)] = (
        config.mid_sentence_penalty
    )
    penalties[np.searchsorted(positions, text_offsets)] = 0
    return positions, penalties

"""A small causal language model in NumPy: one self-attention layer with a learned relative position bias.

Each text is split into overlapping windows. A window predicts only the tokens that the previous window did not and uses
the overlap as context, so every token is scored exactly once. Windows are processed as batched matrix multiplications.

The output is a two-level hierarchical softmax: first the class, then the symbol within it (Goodman, 2001). Classes are
frequency bins, so common symbols fall in small classes and a prediction is much cheaper than a full softmax.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np

from tillstar.llm import ragged

Weights = dict[str, np.ndarray]

# Attention scores and output biases are clipped to the first bound. Output weights are clipped so that they add at most
# the second bound to a logit. This keeps exponentials finite in float32 without subtracting the maximum first.
_LARGEST_SCORE, _LARGEST_EFFECT = 30.0, 45.0
# Sized so that a block of scores and its inputs fit in the CPU cache.
_SCORES_PER_BLOCK = 61_440

_cached_ones = lru_cache(np.ones)


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. A window has `overlap` context tokens, then `stride` query tokens. `width` must be even."""

    width: int = 16
    overlap: int = 8
    stride: int = 16
    classes: int = 48

    @cached_property
    def distances(self) -> np.ndarray:
        """Relative positions (query minus key) within a window, with one row per key and one column per query."""
        return (
            self.overlap
            + np.arange(self.stride)
            - np.arange(self.overlap + self.stride)[:, None]
        )


@dataclass(frozen=True)
class ContextWindows:
    """A batch of windows, each with its text index, input symbols plus final target, and non-padding target count."""

    texts: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray

    @classmethod
    def cut(
        cls,
        symbols: np.ndarray,
        offsets: np.ndarray,
        boundary_id: int,
        shape: ModelShape,
    ) -> ContextWindows:
        """Split texts into windows, padding both ends of each text with `boundary_id` so no window spans two texts."""
        window_size = shape.overlap + shape.stride + 1
        target_counts = np.diff(offsets) + 1
        padded = np.insert(symbols, np.repeat(offsets, window_size), boundary_id)
        window_counts = -(-target_counts // shape.stride)
        text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        target_offsets = shape.stride * ragged.concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        starts = (
            offsets[text_ids]
            + window_size * (text_ids + 1)
            + target_offsets
            - shape.overlap
            - 1
        )
        windows = np.lib.stride_tricks.sliding_window_view(padded, window_size)[starts]
        return cls(
            text_ids,
            windows,
            np.minimum(target_counts[text_ids] - target_offsets, shape.stride),
        )

    def batches(
        self, batch_size: int, rng: np.random.Generator | None = None
    ) -> Iterator[ContextWindows]:
        """Yield evenly sized batches of at most `batch_size` windows, shuffled if `rng` is given."""
        order = rng.permutation(len(self.texts)) if rng else np.arange(len(self.texts))
        for rows in np.array_split(order, -(-len(order) // batch_size)):
            yield ContextWindows(
                self.texts[rows], self.symbols.take(rows, axis=0), self.lengths[rows]
            )


@dataclass(frozen=True)
class AttentionModel:
    """Language model over symbols numbered by descending frequency. Class `c` starts at symbol `class_starts[c]`."""

    shape: ModelShape
    class_starts: np.ndarray
    weights: Weights

    @classmethod
    def initial(
        cls, counts: np.ndarray, shape: ModelShape, seed: int = 0
    ) -> AttentionModel:
        """Initialise a model near the unigram distribution of the symbol `counts`, given in descending order."""
        rng = np.random.default_rng(seed)
        width = shape.width
        unigram_probs = (counts + 0.5) / (counts + 0.5).sum()
        cumulative_mass = np.cumsum(np.sqrt(unigram_probs))
        boundaries = np.searchsorted(
            cumulative_mass,
            cumulative_mass[-1] * np.arange(shape.classes) / shape.classes,
        )
        starts = np.append(np.unique(boundaries), len(counts))
        class_probs = np.add.reduceat(unigram_probs, starts[:-1])

        def init_output_layer(probabilities: np.ndarray) -> np.ndarray:
            """Initialise output weights. The last column is multiplied by a constant 1, so it acts as the bias."""
            return np.c_[
                rng.normal(0, 0.02, (len(probabilities), width - 1)),
                np.log(probabilities),
            ]

        weights = {
            "embedding": rng.normal(0, 0.3, (len(counts), width)),
            "query_key": rng.normal(0, 0.3 / width, (width, width)),
            "distance": -0.5 * np.abs(np.arange(shape.overlap + shape.stride) - 1.0),
            "value": rng.normal(0, 0.5 / width**0.5, (width, width)),
            "classes": init_output_layer(class_probs),
            "symbols": init_output_layer(
                unigram_probs / np.repeat(class_probs, np.diff(starts))
            ),
        }
        return cls(
            shape,
            starts,
            {name: values.astype(np.float32) for name, values in weights.items()},
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_flat(self, flat_weights: np.ndarray) -> AttentionModel:
        """Return a copy of the model with new weights, given in the layout that `flat` returns."""
        parts = np.split(
            flat_weights, np.cumsum([values.size for values in self.weights.values()])
        )
        weights = {
            name: part.reshape(old.shape)
            for (name, old), part in zip(self.weights.items(), parts)
        }
        return replace(self, weights=weights)

    def clip_outputs(self) -> None:
        """Clip the output weights and biases in place. Must be called after every weight update."""
        bound = _LARGEST_EFFECT / (self.shape.width - 1)
        for layer in (self.weights["classes"], self.weights["symbols"]):
            biases = layer[:, -1].clip(-_LARGEST_SCORE, _LARGEST_SCORE)
            layer.clip(-bound, bound, out=layer)
            layer[:, -1] = biases

    def log_probabilities(self, windows: ContextWindows) -> np.ndarray:
        """Return the total natural log probability of each window's targets."""
        softmax = _HierarchicalSoftmax(self, windows)
        hidden = softmax.by_class(
            np.concatenate([block.hidden for block in self._attend(windows)])
        )
        log_probs = np.zeros(len(hidden), hidden.dtype)
        for _, _, rows, exp_logits, target_indices in softmax.odds(hidden):
            log_probs[rows] += np.log(exp_logits.take(target_indices)) - np.log(
                _sum_columns(exp_logits)
            )
        log_probs = softmax.in_text_order(log_probs).reshape(-1, self.shape.stride)
        return (log_probs * self._within_text(windows)).sum(axis=1, dtype=np.float64)

    def gradients(self, windows: ContextWindows) -> Weights:
        """Return the gradients of the mean per-token negative log-likelihood."""
        blocks = list(self._attend(windows))
        softmax = _HierarchicalSoftmax(self, windows)
        loss_mask = self._within_text(windows)
        hidden = softmax.by_class(np.concatenate([block.hidden for block in blocks]))
        loss_weights = softmax.by_class(loss_mask.ravel()) / hidden.dtype.type(
            loss_mask.sum()
        )
        gradients = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        grad_hidden = np.zeros_like(hidden)
        for layer, candidates, rows, grad_logits, target_indices in softmax.odds(
            hidden
        ):
            normalisers = _sum_columns(grad_logits)
            grad_logits.reshape(-1)[target_indices] -= normalisers
            grad_logits *= loss_weights[rows] / normalisers
            gradients[layer][candidates] += grad_logits @ hidden[rows]
            grad_hidden[rows] += grad_logits.T @ self.weights[layer][candidates]

        grad_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        block_ends = np.cumsum([len(block.hidden) for block in blocks])
        for block, grad_states in zip(
            blocks, np.split(softmax.in_text_order(grad_hidden), block_ends)
        ):
            block.add_gradients(grad_states, gradients)
        return gradients

    def _attend(self, windows: ContextWindows) -> Iterator[_AttentionForwardPass]:
        """Run attention block by block. The causal mask is 0 for future keys and exp(position bias) otherwise."""
        distances = self.shape.distances
        biases = self.weights["distance"]
        blocks = list(_blocks(0, len(windows.symbols), distances.size))
        masks = np.tile(
            np.exp(biases[distances] - biases.max()) * (distances >= 0), blocks[0].stop
        )
        symbols = windows.symbols[:, :-1].astype(np.intp)
        return (_AttentionForwardPass(self, symbols[rows], masks) for rows in blocks)

    def _within_text(self, windows: ContextWindows) -> np.ndarray:
        return np.arange(self.shape.stride) < windows.lengths[:, None]

    @cached_property
    def class_of_symbol(self) -> np.ndarray:
        return ragged.offsets_to_segment_ids(self.class_starts).astype(
            np.min_scalar_type(self.shape.classes)
        )


class _HierarchicalSoftmax:
    """Two-level softmax over classes and symbols. Tokens are sorted by target class so each class is contiguous."""

    def __init__(self, model: AttentionModel, windows: ContextWindows):
        targets = windows.symbols[:, -model.shape.stride :].ravel().astype(np.intp)
        classes = model.class_of_symbol.take(targets)
        self._starts = model.class_starts.tolist()
        self._order = np.argsort(classes, kind="stable")
        self._targets, self._classes = self.by_class(targets), self.by_class(
            classes
        ).astype(np.intp)
        # Rescale to base 2 because exp2 is faster than exp.
        self._layers = {
            name: np.divide(model.weights[name], math.log(2), order="F")
            for name in ("classes", "symbols")
        }

    def by_class(self, values: np.ndarray) -> np.ndarray:
        return values.take(self._order, axis=0)

    def in_text_order(self, values: np.ndarray) -> np.ndarray:
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        return values.take(inverse_order, axis=0)

    def odds(
        self, hidden: np.ndarray
    ) -> Iterator[tuple[str, slice, slice, np.ndarray, np.ndarray]]:
        """Yield each block with its exponentiated logits (one column per token) and the flat indices of its targets."""
        columns = np.arange(len(hidden))
        for layer, candidates, rows, targets in self._blocks():
            logits = self._layers[layer][candidates] @ hidden[rows].T
            yield layer, candidates, rows, np.exp2(logits, out=logits), targets * len(
                targets
            ) + columns[: len(targets)]

    def _blocks(self) -> Iterator[tuple[str, slice, slice, np.ndarray]]:
        """Yield the output layer name, candidate weight rows, token rows and targets of each softmax block."""
        for rows in _blocks(0, len(self._order), len(self._starts) - 1):
            yield "classes", slice(None), rows, self._classes[rows]
        row_offsets = np.searchsorted(
            self._classes, np.arange(len(self._starts))
        ).tolist()
        for (symbol_start, symbol_end), (row_start, row_end) in zip(
            pairwise(self._starts), pairwise(row_offsets)
        ):
            for rows in _blocks(row_start, row_end, symbol_end - symbol_start):
                yield "symbols", slice(symbol_start, symbol_end), rows, self._targets[
                    rows
                ] - symbol_start


class _AttentionForwardPass:
    """Forward pass that computes each query token's `hidden` state and saves activations for the backward pass.

    Scores have one row per key and one column per query across all windows, so NumPy operates on long rows.
    """

    def __init__(self, model: AttentionModel, symbols: np.ndarray, masks: np.ndarray):
        shape, weights = model.shape, model.weights
        self._shape = shape
        self._weights = weights
        self._symbols = symbols
        self._inputs = weights["embedding"].take(symbols, axis=0)
        self._own = self._inputs[:, shape.overlap :].reshape(-1, shape.width)

        scores = self._against_inputs(
            (weights["query_key"] / math.log(2)).T @ self._own.T
        )
        np.exp2(scores.clip(-_LARGEST_SCORE, _LARGEST_SCORE, out=scores), out=scores)
        scores *= masks[:, : len(self._own)]
        scores *= 1 / _sum_columns(scores)
        self._attention = scores
        self._mixed = (self._per_window(scores).mT @ self._inputs).reshape(
            -1, shape.width
        )

        states = self._mixed @ weights["value"]
        states += self._own
        self.hidden = np.tanh(states, out=states)
        self.hidden[:, -1] = 1

    def add_gradients(self, grad_states: np.ndarray, gradients: Weights) -> None:
        """Backpropagate `grad_states`, the gradient at the tanh input, and accumulate into `gradients`."""
        shape = self._shape
        query_key = self._weights["query_key"]
        value = self._weights["value"]
        grad_scores = self._against_inputs(np.asfortranarray(value) @ grad_states.T)
        grad_scores *= self._attention
        grad_scores -= self._attention * _sum_columns(grad_scores)
        grad_queries = (self._per_window(grad_scores).mT @ self._inputs).reshape(
            -1, shape.width
        )

        batch_shape = (-1, shape.stride, shape.width)
        grad_inputs = self._per_window(self._attention) @ (
            grad_states @ value.T.copy()
        ).reshape(batch_shape)
        grad_inputs += self._per_window(grad_scores) @ (self._own @ query_key).reshape(
            batch_shape
        )
        grad_query_inputs = grad_queries @ query_key.T.copy()
        grad_query_inputs += grad_states
        grad_inputs[:, shape.overlap :] += grad_query_inputs.reshape(batch_shape)

        _scatter_add_rows(
            gradients["embedding"],
            self._symbols.ravel(),
            grad_inputs.reshape(-1, shape.width),
        )
        gradients["query_key"] += self._own.T @ grad_queries
        gradients["value"] += self._mixed.T @ grad_states
        grad_position_bias = _sum_columns(
            grad_scores.reshape(len(grad_scores), -1, shape.stride)
        )
        gradients["distance"] += np.bincount(
            shape.distances.clip(0).ravel(), grad_position_bias.ravel()
        )

    def _against_inputs(self, columns: np.ndarray) -> np.ndarray:
        """Return the dot product of each query token's column with every input embedding in its window."""
        products = np.empty((self._inputs.shape[1], columns.shape[1]), columns.dtype)
        np.matmul(
            self._inputs, self._per_window(columns), out=self._per_window(products)
        )
        return products

    def _per_window(self, columns: np.ndarray) -> np.ndarray:
        """Return a view with one matrix per window."""
        return columns.reshape(len(columns), -1, self._shape.stride).swapaxes(0, 1)


def _blocks(start: int, end: int, scores_per_row: int) -> Iterator[slice]:
    block_size = max(_SCORES_PER_BLOCK // scores_per_row, 1)
    return (
        slice(block_start, min(block_start + block_size, end))
        for block_start in range(start, end, block_size)
    )


def _sum_columns(matrices: np.ndarray) -> np.ndarray:
    """Sum each column using a matrix multiplication, which is faster than `sum`."""
    return _cached_ones(matrices.shape[-2], matrices.dtype) @ matrices


def _scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, rows: np.ndarray
) -> None:
    """Add `rows` to `totals` at `indices`. Packs float pairs as complex and flattens, as only 1-D `np.add.at` is fast."""
    complex_dtype = np.result_type(totals, np.complex64)
    flat_indices = (
        np.arange(totals.size // 2).reshape(len(totals), -1).take(indices, axis=0)
    )
    np.add.at(
        totals.view(complex_dtype).ravel(),
        flat_indices.ravel(),
        rows.view(complex_dtype).ravel(),
    )

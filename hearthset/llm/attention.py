"""A small causal self-attention language model in NumPy.

Each position attends to itself and to earlier positions in its window. From the token embedding and the attention
output, the model predicts a mixture of a few latent classes, each a distribution over all token ids.
This gives a normalised distribution over the vocabulary for a few dozen operations per token,
which makes it cheap enough to train on a whole corpus. The attention weights are trained with Adagrad, and the
emission distributions are estimated from expected counts (online EM).

Both softmaxes use a fast piecewise-linear approximation of 2**x based on the float bit representation
(Schraudolph, 1999). Probabilities still sum to one. Gradients use the derivative of the exact exponential, since
that of the approximation is discontinuous and trains a worse model.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hearthset.llm.texts import sizes_to_parent_indices, concat_ranges

# Pads windows that extend past the end of their sequence.
PADDING_ID = -1

_TOKENS_PER_STEP = 4096
_TOKENS_PER_SCORING_BATCH = 8192
_MAX_LOGIT = 30
_EPSILON = 2.0**-60
_LEARNING_RATE = 0.3
_PSEUDO_COUNT = 0.003

# BLAS multiplies narrow matrices with this many rows without copying them first, which is twice as fast.
_ROWS_PER_MATMUL = 1024

# The query matrix multiplies two embeddings, so the full learning rate would permanently saturate attention.
_QUERY_LEARNING_RATE = 0.02

# Maximum total weight, in tokens, of the counts carried over from the previous epoch.
_INHERITED_TOKENS = 20_000


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. During scoring, consecutive windows share ``overlap`` ids."""

    width: int = 16
    n_classes: int = 32
    window: int = 16
    overlap: int = 4

    def __post_init__(self):
        if not 0 <= self.overlap < self.window:
            raise ValueError("the overlap must be shorter than the window")
        if self.width % 2 or self.n_classes % 2:
            raise ValueError("the width and the number of classes must be even")


class Batch(NamedTuple):
    """A batch of windows, with ``inputs`` and ``targets`` stored as indices into its unique ``ids``."""

    ids: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    is_target: np.ndarray

    @classmethod
    def of(cls, windows: np.ndarray, vocab_size: int) -> "Batch":
        """Dictionary-encode the ids without sorting. Padding (-1) wraps around to the last id and shares its index."""
        flat = windows.ravel().astype(np.intp)
        positions = np.arange(len(flat))
        lookup = np.empty(vocab_size, np.intp)
        lookup[flat] = positions
        ids = flat.compress(lookup.take(flat) == positions)
        lookup[ids] = positions[: len(ids)]
        indices = lookup.take(flat).reshape(windows.shape)
        return cls(
            ids,
            indices[:, :-1].copy(),
            indices[:, 1:].copy(),
            windows[:, 1:] != PADDING_ID,
        )


class _Activations(NamedTuple):
    embedded: np.ndarray
    queries: np.ndarray
    attention_odds: np.ndarray
    attention_scale: np.ndarray
    gathered: np.ndarray
    class_odds: np.ndarray


class AttentionModel:
    """A language model over sequences of ids below ``vocab_size``, each terminated by the last id, ``end``.

    The embeddings serve directly as keys, since a single head's key and query projections collapse into one
    matrix, as do its value and output projections. ``weights`` holds all parameters trained with Adagrad.
    """

    def __init__(
        self, vocab_size: int, config: ModelConfig = ModelConfig(), seed: int = 0
    ):
        self.shape, self.end = config, vocab_size - 1
        self._layout = {
            "embeddings": (vocab_size, config.width),
            "query": (config.width, config.width),
            "positions": (config.window, config.window),
            "direct": (config.width, config.n_classes),
            "value": (config.width, config.n_classes),
        }
        rng = np.random.default_rng(seed)
        n_weights = sum(rows * columns for rows, columns in self._layout.values())
        self.weights = rng.normal(0, 0.3, n_weights).astype(np.float32)
        # Initialise attention so that it is driven by distance alone.
        positions = np.arange(config.window)
        self.parts(self.weights)["positions"][:] = -0.5 * np.abs(
            positions[:, None] - positions
        )
        self.parts(self.weights)["query"][:] /= 10
        self._squares = np.ones(n_weights, np.float32)
        self.counts = np.zeros((vocab_size, config.n_classes), np.float32)
        self._inherited = self.counts + _PSEUDO_COUNT

    def parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Return named views of the matrices in ``weights``, or in an array with the same layout."""
        views = {}
        for name, (rows, columns) in self._layout.items():
            views[name], flat = (
                flat[: rows * columns].reshape(rows, columns),
                flat[rows * columns :],
            )
        return views

    def emissions(self) -> np.ndarray:
        """Return the emission probability of each id given each class."""
        smoothed = self.counts + _PSEUDO_COUNT
        return (smoothed / smoothed.sum(axis=0, dtype=np.float64)).astype(
            self.weights.dtype
        )

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each sequence ``ids[offsets[i]:offsets[i + 1]]``, scoring each id once."""
        return Scorer(self).log10_probabilities(ids, offsets)

    def training_batches(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Return shuffled batches of windows in which each token is a target exactly once."""
        windows, _ = _split_into_windows(
            ids, offsets, self.end, self.shape.window, overlap=0
        )
        order = np.random.default_rng(len(ids)).permutation(len(windows))
        return (
            windows.take(batch, axis=0) for batch in _iter_batches(order, self.shape)
        )

    def warmed_up(self, windows: np.ndarray, epochs: int) -> "AttentionModel":
        """Return a copy of the model pre-trained on ``windows`` only.

        During the first epoch, a strong prior pins the ids to random classes. Otherwise a single class would
        quickly absorb every token that follows a given word, before attention learns to distinguish the contexts.
        """
        model = self.for_next_epoch()
        prior = np.random.default_rng(0).dirichlet(
            [0.2] * self.shape.n_classes, len(self.counts)
        )
        model._inherited += (
            10
            * np.bincount(windows[windows != PADDING_ID], minlength=len(prior))[:, None]
            * prior
        )
        for epoch in range(epochs):
            model = model.for_next_epoch() if epoch else model
            model.learn(_iter_batches(windows, self.shape))
        return model

    def for_next_epoch(self) -> "AttentionModel":
        """Return a copy with its counts reset. The old counts act as a prior until the new ones outweigh them."""
        model = copy.deepcopy(self)
        model._inherited = (
            self.counts * min(1, _INHERITED_TOKENS / max(1, self.counts.sum()))
            + _PSEUDO_COUNT
        )
        model.counts[:] = 0
        return model

    def learn(self, batches: Iterator[np.ndarray]) -> None:
        """Run one training step per batch of windows, and add the targets' expected counts to ``counts``."""
        weights = self.parts(self.weights)
        accumulators = self.parts(self._squares)
        counts = self.counts + self._inherited
        totals = counts.sum(axis=0, dtype=np.float64)
        dense = slice(weights["embeddings"].size, None)
        rates = np.full_like(self.weights[dense], _LEARNING_RATE)
        rates[: weights["query"].size] = _QUERY_LEARNING_RATE
        for windows in batches:
            batch = Batch.of(windows, len(counts))
            ids = batch.ids
            batch_counts = counts.take(batch.ids, axis=0)
            grads, expected_counts = self.gradients(
                batch, batch_counts * (1 / totals).astype(np.float32)
            )
            _put_rows(counts, ids, batch_counts + expected_counts)
            totals += np.ones(len(ids), expected_counts.dtype) @ expected_counts
            rows = weights["embeddings"].take(ids, axis=0)
            row_accum = accumulators["embeddings"].take(ids, axis=0)
            _adagrad_update(rows, row_accum, grads.pop("embeddings"), _LEARNING_RATE)
            _put_rows(weights["embeddings"], ids, rows)
            _put_rows(accumulators["embeddings"], ids, row_accum)
            _adagrad_update(
                self.weights[dense],
                self._squares[dense],
                np.concatenate([*grads.values()], None),
                rates,
            )
        self.counts = counts - self._inherited

    def gradients(
        self, batch: Batch, emissions: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the gradients of the batch's negative log2 likelihood, and its expected counts per class.

        ``emissions``, the counts and the embedding gradient have one row per id in ``batch.ids``.
        """
        weights, (ids, inputs, targets, is_target) = self.parts(self.weights), batch
        rows = weights["embeddings"] = weights["embeddings"].take(ids, axis=0)
        embedded, queries, attention, scale, context, exp_logits = _forward(
            _precompute_projections(weights), inputs
        )
        posterior = emissions.take(targets, axis=0)
        posterior *= exp_logits
        posterior *= (is_target / _row_sums(posterior))[..., None]
        expected_counts = _sum_rows_by_index(targets, posterior, len(ids))
        exp_logits *= (is_target / _row_sums(exp_logits))[..., None]
        d_logits = np.subtract(exp_logits, posterior, out=exp_logits)
        d_context = _blocked_matmul(d_logits, weights["value"].T)
        d_value = _sum_outer_products(context, d_logits)
        d_logits = _sum_rows_by_index(inputs, d_logits, len(ids))
        d_context *= scale
        d_embedded = attention.mT @ d_context
        d_scores = d_context @ embedded.mT
        d_scores -= _rowwise_dot(d_context, context)[..., None]
        d_scores *= attention
        # The queries are scaled to float bit-pattern units, so convert this gradient to match.
        _, exponent_step = _float_bit_constants(rows.dtype)
        d_scores *= math.log(2) / exponent_step
        d_embedded += d_scores.mT @ queries
        d_rows = _sum_rows_by_index(inputs, d_embedded, len(ids))
        d_queries = exponent_step * _sum_rows_by_index(
            inputs, d_scores @ embedded, len(ids)
        )
        grads = {
            "embeddings": d_rows
            + d_logits @ weights["direct"].T
            + d_queries @ weights["query"].T,
            "query": rows.T @ d_queries,
            "positions": exponent_step * d_scores.sum(axis=0),
            "direct": rows.T @ d_logits,
            "value": d_value,
        }
        return grads, expected_counts


class Scorer:
    """A snapshot of a model for inference, with all input-independent values precomputed."""

    def __init__(self, model: AttentionModel):
        self._shape, self._end = model.shape, model.end
        self._weights = _precompute_projections(model.parts(model.weights.copy()))
        self._emissions = model.emissions()

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each sequence ``ids[offsets[i]:offsets[i + 1]]``, scoring each id once."""
        windows, seq_indices = _split_into_windows(
            ids, offsets, self._end, self._shape.window, self._shape.overlap
        )
        window_log_probs = np.zeros(len(windows))
        is_first = np.diff(seq_indices, prepend=-1) > 0
        for mask, overlap in ((is_first, 0), (~is_first, self._shape.overlap)):
            for indices in _iter_batches(
                np.flatnonzero(mask), self._shape, _TOKENS_PER_SCORING_BATCH
            ):
                batch = windows.take(indices, axis=0)
                targets = batch[:, 1 + overlap :]
                mixture = _forward(self._weights, batch[:, :-1], overlap).class_odds
                log_probs = np.log10(
                    _rowwise_dot(mixture, self._emissions.take(targets, axis=0))
                    / _row_sums(mixture)
                )
                log_probs *= targets != PADDING_ID
                window_log_probs[indices] = _row_sums(log_probs)
        return np.bincount(seq_indices, window_log_probs, len(offsets) - 1)


def _split_into_windows(
    ids: np.ndarray, offsets: np.ndarray, end: int, size: int, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the sequences into windows of ``size`` positions, and return them with their sequence indices.

    A window holds ``size + 1`` ids, since each position's target is the next id. The ``end`` token of
    the previous sequence doubles as the beginning-of-sequence token.
    """
    stream = np.concatenate([[end], ids, [PADDING_ID] * size], dtype=ids.dtype)
    stride = size - overlap
    n_windows = np.maximum(1, -(-(np.diff(offsets) - overlap) // stride))
    seq_indices = sizes_to_parent_indices(n_windows)
    last = np.cumsum(n_windows) - 1
    starts = offsets[seq_indices] + stride * concat_ranges(0, n_windows)
    windows = sliding_window_view(stream, size + 1)[starts]
    windows[last] = np.where(
        np.arange(size + 1) <= (offsets[1:] - starts[last])[:, None],
        windows[last],
        PADDING_ID,
    )
    return windows, seq_indices


def _iter_batches(
    windows: np.ndarray, config: ModelConfig, n_tokens: int = _TOKENS_PER_STEP
) -> Iterator[np.ndarray]:
    """Iterate over ``windows`` in batches of about ``n_tokens`` tokens."""
    batch_size = max(1, n_tokens // config.window)
    return (
        windows[start : start + batch_size]
        for start in range(0, len(windows), batch_size)
    )


def _sum_rows_by_index(
    numbers: np.ndarray, rows: np.ndarray, n_groups: int
) -> np.ndarray:
    """Scatter-add ``rows`` into ``n_groups`` output rows, using the indices in ``numbers``."""
    # View pairs of floats as complex numbers to halve the number of additions.
    pairs = rows.view(np.result_type(rows, 1j))
    sums = np.zeros((n_groups, pairs.shape[-1]), pairs.dtype)
    flat_indices = _places(1 << n_groups.bit_length(), sums.shape[1]).take(
        numbers, axis=0
    )
    np.add.at(sums.ravel(), flat_indices.ravel(), pairs.ravel())
    return sums.view(rows.dtype)


@cache
def _places(n_rows: int, n_columns: int) -> np.ndarray:
    return np.arange(n_rows * n_columns).reshape(n_rows, n_columns)


def _put_rows(matrix: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Set ``matrix[indices] = rows``, copying each row as a single element for speed."""
    row_dtype = f"V{matrix.strides[0]}"
    matrix.view(row_dtype).put(
        indices, rows.astype(matrix.dtype, copy=False).view(row_dtype)
    )


def _adagrad_update(
    weights: np.ndarray,
    accumulator: np.ndarray,
    grad: np.ndarray,
    rate: np.ndarray | float,
) -> None:
    accumulator += grad * grad
    weights -= rate * grad / np.sqrt(accumulator)


def _precompute_projections(weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Prepare weights for ``_forward``: build per-id lookup tables and scale logits to float bit patterns."""
    embeddings = weights["embeddings"]
    one_bits, exponent_step = _float_bit_constants(embeddings.dtype)
    return {
        "embeddings": embeddings,
        "queries": embeddings @ (exponent_step * weights["query"]),
        # The causal mask, with a learned bias for each pair of positions.
        "positions": np.where(
            _causal_mask(len(weights["positions"])),
            exponent_step * weights["positions"] + one_bits,
            -np.inf,
        ),
        "logits": embeddings @ (exponent_step * weights["direct"]) + one_bits,
        "value": exponent_step * weights["value"],
    }


def _forward(
    weights: dict[str, np.ndarray], inputs: np.ndarray, overlap: int = 0
) -> _Activations:
    """Run the forward pass. The first ``overlap`` positions are context only and produce no predictions."""
    embedded = weights["embeddings"].take(inputs, axis=0)
    query_ids = np.ascontiguousarray(inputs[:, overlap:], np.intp)
    queries = weights["queries"].take(query_ids, axis=0)
    scores = queries @ embedded.mT
    scores += weights["positions"][overlap:]
    attention = _exp2(scores, may_vanish=True)
    context = attention @ embedded
    scale = 1 / (_row_sums(attention) + _EPSILON)[..., None]
    context *= scale
    logits = _blocked_matmul(context, weights["value"])
    logits += weights["logits"].take(query_ids, axis=0)
    return _Activations(embedded, queries, attention, scale, context, _exp2(logits))


@cache
def _causal_mask(size: int) -> np.ndarray:
    return np.tri(size, dtype=bool)


@cache
def _float_bit_constants(dtype: np.dtype) -> tuple[int, int]:
    """Return the bit pattern of 1.0 as an integer, and the increment that raises a float's exponent by one."""
    one_bits, two_bits = np.array([1, 2], dtype).view(f"i{dtype.itemsize}").tolist()
    return one_bits, two_bits - one_bits


def _exp2(bits: np.ndarray, may_vanish: bool = False) -> np.ndarray:
    """Approximate 2**x in place by reinterpreting bit patterns as floats. Clipping is a cheap overflow guard."""
    one_bits, exponent_step = _float_bit_constants(bits.dtype)
    bits.clip(
        0 if may_vanish else one_bits - _MAX_LOGIT * exponent_step,
        one_bits + _MAX_LOGIT * exponent_step,
        out=bits,
    )
    flat = bits.reshape(-1, copy=False)
    np.copyto(flat.view(f"i{flat.itemsize}"), flat, casting="unsafe")
    return bits


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", left, right)


def _row_sums(rows: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matrix-vector product, which is much faster than ``sum`` for short rows."""
    return (
        rows.reshape(-1, rows.shape[-1]) @ np.ones(rows.shape[-1], rows.dtype)
    ).reshape(rows.shape[:-1])


def _blocked_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_reshape_into_blocks(rows) @ np.ascontiguousarray(matrix)).reshape(
        *rows.shape[:-1], -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_reshape_into_blocks(left).mT @ _reshape_into_blocks(right)).sum(axis=0)


def _reshape_into_blocks(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(
        -1, math.gcd(rows.size // rows.shape[-1], _ROWS_PER_MATMUL), rows.shape[-1]
    )

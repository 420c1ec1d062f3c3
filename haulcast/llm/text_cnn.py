"""A convolutional text classifier (Kim, EMNLP 2014) over hashed word embeddings.

Each word maps to four rows of one embedding table: two for the word, so a single hash collision
cannot confuse it with another, and two for its leading bytes, which approximate its stem. Filters
of several widths slide over the whole text, and k-max pooling keeps each filter's top three
activations. A few predictive words therefore carry the same weight in short and long texts, and
outweigh a single isolated word.

Pooling passes gradients only to the most strongly activating words, so with random initialisation
and few labels the filters would overfit to rare words before finding predictive ones. Two embedding
dimensions are therefore count-based rather than learned: the positive-class evidence of the word
and of its stem.
"""

import mmap
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from haulcast.llm.arrays import distinct, mix64, lengths_to_offsets, sigmoid
from haulcast.llm.words import PUNCTUATION_SPLIT_TABLE, WordBatch

_BLANK, _STEM_BYTES, _MAXIMA = 0, 6, 3
_STEP_TEXTS, _MIN_STEPS = 32, 300
_DENSE_RATE, _EMBEDDING_RATE = 0.02, 0.02
_SIGNIFICANCE, _MIN_VOTES_OF_A_ROW = 3.0, 5
_WINDOW_BATCH_SIZE = 1 << 13


class _EncodedText(NamedTuple):
    """Per-word features: four embedding ``rows`` and two ``evidence`` values (word and stem)."""

    rows: np.ndarray
    evidence: np.ndarray


class TextCnn:
    """Binary text classifier. All scores are 0 until ``fit`` is called with at least one text."""

    def __init__(
        self,
        widths: Sequence[int] = (1, 2, 3),
        filters: int = 4,
        dimensions: int = 8,
        buckets: int = 1 << 19,
        seed: int = 0,
    ) -> None:
        self._random = np.random.default_rng(seed)
        self._reach = max(*widths, _MAXIMA)
        self._embeddings = np.zeros((buckets, dimensions), np.float32)
        self._evidence = np.zeros(buckets, np.float32)
        # All filters share one kernel matrix, with narrower filters zero-padded on the right.
        filter_sizes = np.repeat(widths, filters)[:, None] * dimensions
        self._mask = np.arange(self._reach * dimensions) < filter_sizes
        self._kernel = (
            self._random.normal(0, 0.3, self._mask.shape) * self._mask
        ).astype("f4")
        self._kernel[:, :2] = self._random.uniform(0.5, 1.5, (len(self._kernel), 2))
        self._output = np.append(np.zeros(_MAXIMA * len(self._kernel)), -np.inf)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        encoded = [
            _with_evidence(rows, self._evidence.take(rows))
            for rows in self._word_rows(texts)
        ]
        return self._forward(encoded)[0]

    def fit(
        self, texts: Sequence[bytes], labels: Sequence[int], epochs: int = 3
    ) -> None:
        """Minimise log loss, using Adam for dense weights and SGD for frequent embedding rows."""
        if not texts:
            return
        lengths = [
            len(WordBatch([text], PUNCTUATION_SPLIT_TABLE).lengths) for text in texts
        ]
        word_rows = _allocate_mmap_arrays(lengths, 4, np.uint32)
        targets = np.array(labels)
        for text, rows in zip(texts, word_rows):
            rows[:] = self._word_rows([text])[0]
        weights = _near_duplicate_weights(word_rows)
        base_rate = (weights @ targets + 0.5) / (weights.sum() + 1)
        examples, trainable = self._count_evidence(
            word_rows, targets, weights, base_rate
        )
        self._embeddings[trainable] = self._random.normal(
            0, 0.01, self._embeddings[trainable].shape
        )
        self._output[:-1], self._output[-1] = 0.1, np.log(base_rate / (1 - base_rate))

        steps = max(_MIN_STEPS, epochs * len(texts) // _STEP_TEXTS)
        order = self._random.choice(
            len(texts), (steps, _STEP_TEXTS), p=weights / weights.sum()
        )
        kernel_optimizer = _Adam(self._kernel)
        output_optimizer = _Adam(self._output)
        for step, batch_indices in enumerate(map(distinct, order)):
            lr_scale = 1 - step / steps
            batch = _augment_with_long_negative(
                [examples[i] for i in batch_indices], targets[batch_indices]
            )
            grad_kernel, grad_output, rows, grad_rows = self._gradients(*batch)
            kernel_optimizer.descend(grad_kernel, lr_scale * _DENSE_RATE)
            output_optimizer.descend(grad_output, lr_scale * _DENSE_RATE)
            grad_rows = lr_scale * _EMBEDDING_RATE * grad_rows * trainable[rows, None]
            np.subtract.at(self._embeddings, rows, grad_rows)

    def _count_evidence(
        self,
        word_rows: list[np.ndarray],
        targets: np.ndarray,
        weights: np.ndarray,
        base_rate: float,
    ) -> tuple[list[_EncodedText], np.ndarray]:
        """Compute evidence and return the encoded texts and a mask of rows common enough to train.

        Each text uses leave-one-out counts, matching unseen texts so that scores stay calibrated.
        """
        counts = np.zeros((2, len(self._evidence)))
        for rows, label, weight in zip(word_rows, targets, weights):
            unique_rows, word_counts = _count_distinct_words_per_row(rows)
            counts[label, unique_rows] += weight * word_counts
        self._evidence[:] = _wilson_excess_rate(counts, base_rate)
        evidence_buffers = _allocate_mmap_arrays(
            list(map(len, word_rows)), 2, np.float16
        )
        examples = list(map(_EncodedText, word_rows, evidence_buffers))
        for (rows, word_evidence), label, weight in zip(examples, targets, weights):
            unique_rows, word_counts = _count_distinct_words_per_row(rows)
            leave_one_out_counts = counts[:, unique_rows]
            leave_one_out_counts[label] -= weight * word_counts
            evidence = _wilson_excess_rate(leave_one_out_counts, base_rate).astype(
                np.float16
            )
            word_evidence[:] = _with_evidence(
                rows, evidence[unique_rows.searchsorted(rows)]
            ).evidence
        return examples, counts.sum(axis=0) >= _MIN_VOTES_OF_A_ROW

    def _forward(
        self, texts: list[_EncodedText]
    ) -> tuple[np.ndarray, np.ndarray, _EncodedText]:
        """Return each text's score, pooled activations and the word windows selected by pooling."""
        padded = _EncodedText(
            *(_concat_with_padding(parts, self._reach) for parts in zip(*texts))
        )
        offsets = lengths_to_offsets([len(text.rows) + self._reach for text in texts])
        activations = self._responses(padded)
        filters = np.arange(len(self._kernel))
        top_positions = np.empty((len(texts), _MAXIMA, len(filters)), np.int32)
        pooled = np.empty(top_positions.shape, np.float32)
        for i, (start, end) in enumerate(pairwise(offsets)):
            for rank in range(_MAXIMA):
                top_positions[i, rank] = positions = start + activations[
                    :, start:end
                ].argmax(axis=1)
                pooled[i, rank], activations[filters, positions] = (
                    activations[filters, positions],
                    -np.inf,
                )
        pooled = pooled.reshape(len(texts), -1)
        windows = top_positions[..., None] + np.arange(self._reach)
        scores = sigmoid(pooled @ self._output[:-1] + self._output[-1])
        return (
            scores,
            pooled,
            _EncodedText(*(part.take(windows, axis=0) for part in padded)),
        )

    def _gradients(
        self, texts: list[_EncodedText], targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return kernel and output gradients, then the top windows' rows and their gradients."""
        scores, pooled, top_windows = self._forward(texts)
        errors = scores - targets
        shape = top_windows.rows.shape[:3]
        grad_pooled = (
            np.outer(errors, self._output[:-1]).reshape(*shape, 1).astype(np.float32)
        )
        grad_rows = (grad_pooled * self._kernel).reshape(*shape, self._reach, 1, -1)
        grad_kernel = (grad_pooled * self._embed(*top_windows).reshape(*shape, -1)).sum(
            axis=(0, 1)
        )
        return (
            grad_kernel * self._mask,
            np.append(errors @ pooled, errors.sum()),
            top_windows.rows,
            grad_rows,
        )

    def _responses(self, padded: _EncodedText) -> np.ndarray:
        """Compute each filter's activation for each window."""
        activations = np.empty(
            (len(self._kernel), len(padded.rows) - self._reach + 1), np.float32
        )
        taps = np.split(self._kernel, self._reach, axis=1)
        for start in range(0, activations.shape[1], _WINDOW_BATCH_SIZE):
            count = min(_WINDOW_BATCH_SIZE, activations.shape[1] - start)
            vectors = self._embed(
                *(part[start : start + count + self._reach - 1] for part in padded)
            )
            products = (
                tap @ vectors[shift : shift + count].T for shift, tap in enumerate(taps)
            )
            activations[:, start : start + count] = sum(products)
        return activations

    def _embed(self, rows: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        vectors = sum(
            self._embeddings.take(rows[..., hash_index], axis=0)
            for hash_index in range(4)
        )
        vectors[..., 0], vectors[..., 1] = evidence[..., 0], evidence[..., 1]
        return vectors

    def _word_rows(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        words = WordBatch(texts, PUNCTUATION_SPLIT_TABLE)
        hashes = np.stack([words.hashes(), words.beginnings(_STEM_BYTES)], axis=1).view(
            np.uint32
        )
        rows = hashes % (len(self._embeddings) - 1) + 1
        return np.split(rows, words.offsets[1:-1])


class _Adam:
    """Adam optimizer that updates a single weight array in place."""

    def __init__(self, weights: np.ndarray) -> None:
        self._weights = weights
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        m_hat = self._mean / (1 - 0.9**self._steps)
        v_hat = self._square / (1 - 0.99**self._steps)
        self._weights -= learning_rate * m_hat / (np.sqrt(v_hat) + 1e-6)


def _allocate_mmap_arrays(
    lengths: Sequence[int], width: int, dtype: type
) -> list[np.ndarray]:
    """Allocate arrays of the given ``lengths`` in one memory map, released to the OS after use.

    Thousands of separate allocations would keep the process at its peak memory after training.
    """
    offsets = lengths_to_offsets(lengths)
    buffer = mmap.mmap(-1, max(1, int(offsets[-1]) * width * np.dtype(dtype).itemsize))
    return np.split(np.ndarray((offsets[-1], width), dtype, buffer), offsets[1:-1])


def _with_evidence(rows: np.ndarray, row_evidence: np.ndarray) -> _EncodedText:
    return _EncodedText(rows, np.minimum(*row_evidence.reshape(-1, 2).T).reshape(-1, 2))


def _augment_with_long_negative(
    texts: list[_EncodedText], targets: np.ndarray
) -> tuple[list[_EncodedText], np.ndarray]:
    """Append the concatenation of all negative examples as one extra negative.

    This teaches the model that longer texts have higher maximum activations by chance.
    """
    if negatives := [text for text, target in zip(texts, targets) if not target]:
        return [*texts, _EncodedText(*map(np.concatenate, zip(*negatives)))], np.append(
            targets, 0
        )
    return texts, targets


def _concat_with_padding(parts: Sequence[np.ndarray], pad_length: int) -> np.ndarray:
    padding = np.full((pad_length, parts[0].shape[1]), _BLANK, parts[0].dtype)
    return np.concatenate(
        [padding, *(piece for part in parts for piece in (part, padding))]
    )


def _count_distinct_words_per_row(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct embedding rows and the number of distinct words mapped to each.

    A repeated word counts once, but different forms of a stem count separately. This lets a stem
    gain enough evidence even in a language with few labelled texts.
    """
    _, first_indices = np.unique(rows[:, 0], return_index=True)
    unique_rows = distinct(rows.ravel())
    word_counts = np.bincount(
        unique_rows.searchsorted(rows[first_indices].ravel()),
        minlength=len(unique_rows),
    )
    return unique_rows, np.maximum(word_counts, 1)


def _wilson_excess_rate(counts: np.ndarray, base_rate: float) -> np.ndarray:
    """Return each row's Wilson lower bound on positive rate minus ``base_rate``, floored at 0."""
    (negatives, positives), total, z_squared = (
        counts,
        counts.sum(axis=0),
        _SIGNIFICANCE**2,
    )
    margin = _SIGNIFICANCE * np.sqrt(
        positives * negatives / np.maximum(total, 1) + z_squared / 4
    )
    return np.maximum(
        (positives + z_squared / 2 - margin) / (total + z_squared) - base_rate, 0
    )


def _near_duplicate_weights(word_rows: list[np.ndarray]) -> np.ndarray:
    """Return sample weights that sum to one within each group of near duplicates.

    Texts are grouped by the MinHash of their word trigrams, which near duplicates usually share.
    Without weighting, every word of a heavily duplicated text would seem to predict its label.
    """

    def minhash(words: np.ndarray) -> np.uint64:
        trigrams = mix64(mix64(mix64(words[:-2]) + words[1:-1]) + words[2:])
        return trigrams.min() if len(trigrams) else words.sum()

    keys = [minhash(rows[:, 0].astype(np.uint64)) for rows in word_rows]
    _, group_ids, group_sizes = np.unique(keys, return_inverse=True, return_counts=True)
    return 1 / group_sizes[group_ids]

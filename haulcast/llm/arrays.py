"""Small helpers for hashes, ragged arrays and spans."""

from collections.abc import Iterable
from typing import AnyStr

import numpy as np

Span = tuple[int, int]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of each sliding 8-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def extend_window_hashes(
    hashes: np.ndarray, current_size: int, target_size: int
) -> np.ndarray:
    """Extend sliding-window hashes from ``current_size`` to ``target_size`` items, as int64."""
    while step := min(current_size, target_size - current_size):
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        current_size = current_size + step
    return mix64(hashes).view(np.int64)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while step := min(current_size, window_size - current_size):
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, a plain sort is faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def replace_spans(text: AnyStr, spans: Iterable[Span], replacement: AnyStr) -> AnyStr:
    """Merge the spans, then replace each merged span in ``text`` with ``replacement``."""
    boundaries = [
        0,
        *(offset for span in merge_spans(spans) for offset in span),
        len(text),
    ]
    return replacement.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )

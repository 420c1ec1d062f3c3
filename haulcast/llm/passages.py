"""Word-level chunking and search for repeat detection, treating each word as one symbol.

Texts are split on ASCII whitespace, with A-Z lowercased. Positions are byte offsets.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np

from haulcast.llm import bwt
from haulcast.llm.arrays import (
    run_start_mask,
    extend_window_hashes,
    lengths_to_offsets,
    concat_ranges,
    sliding_minimum,
)
from haulcast.llm.words import WordBatch


def cut_pieces(texts: Sequence[bytes], length: int, anchor_size: int) -> np.ndarray:
    """Return one row per chunk: text index, start, size, anchor hash and in-chunk anchor count."""
    words = WordBatch(texts)
    n_candidates = length - anchor_size + 1
    n_windows = np.maximum(np.diff(words.offsets) - length + 1, 0)
    if not n_windows.any():
        return np.empty((0, 5), np.int64)
    hashes = extend_window_hashes(words.hashes(), 1, anchor_size)
    windows = concat_ranges(words.offsets[:-1], n_windows)
    text_starts = lengths_to_offsets(n_windows)
    minimizers = sliding_minimum(hashes, n_candidates)[windows]
    is_run_start = run_start_mask(minimizers)
    is_run_start[text_starts[:-1][n_windows > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    # Periodic text can keep the same anchor indefinitely, so cap each chunk at ``length`` windows.
    n_chunks = -(-np.diff(run_starts, append=len(windows)) // length)
    splits = (
        np.repeat(run_starts, n_chunks)
        + concat_ranges(np.zeros_like(n_chunks), n_chunks) * length
    )
    first_words = windows[splits]
    window_counts = np.diff(splits, append=len(windows))
    anchors = minimizers[splits]

    hash_counts = window_counts + n_candidates - 1
    is_anchor = hashes[concat_ranges(first_words, hash_counts)] == np.repeat(
        anchors, hash_counts
    )
    anchor_counts = np.diff(
        np.flatnonzero(is_anchor).searchsorted(lengths_to_offsets(hash_counts))
    )
    starts, ends = words.span(first_words, first_words + window_counts + length - 1)
    text_indices = text_starts.searchsorted(splits, side="right") - 1
    return np.column_stack(
        [text_indices, starts, ends - starts, anchors, anchor_counts]
    )


def repeated_spans(
    texts: Sequence[bytes], copies: Sequence[int], length: int
) -> Iterable[tuple[int, int, int]]:
    """Return the text index, start and end of spans whose ``length``-word windows all repeat."""
    words = WordBatch(texts)
    _, symbols = np.unique(words.hashes(), return_inverse=True)
    sequences = [symbols[start:end] for start, end in pairwise(words.offsets.tolist())]
    word_spans = np.array(list(bwt.repeated_spans(sequences, copies, length)), np.int64)
    text_indices, first_words, ends = word_spans.reshape(-1, 3).T
    starts, ends = words.span(
        words.offsets[text_indices] + first_words, words.offsets[text_indices] + ends
    )
    return zip(text_indices.tolist(), starts.tolist(), ends.tolist())

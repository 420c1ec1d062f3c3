"""Shingling, prefix-filter signatures, and pairwise comparison of a bounded number of sets.

Prefix filtering relies on two similar sets sharing a token in their prefixes under any fixed token
order. Rare tokens make selective signatures, but frequent ones produce many false candidates. The
prefix is therefore extended until the sets must share k tokens of one frequency class, and frequent
tokens are indexed only as k-combinations (Wang et al., "Local Similarity Search for Unstructured
Text", SIGMOD 2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from haulcast.llm.arrays import GOLDEN_RATIO_64, run_start_mask, distinct, mix64
from haulcast.llm.words import WordBatch

# Minimum frequencies at which tokens are combined into pairs and triples, respectively.
CLASS_COUNTS = (4, 256)

_LENGTH_BITS = 7
_CELL_TOKENS = 3
_COMPARED_TOKENS = 2048


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must lie in 1 to 100"
            )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit tokens.

        A non-empty text with fewer than ``shingle_words`` words produces one shingle. A token's
        high bits sort long shingles first, since long words are rare; the other bits are a hash.
        """
        words = WordBatch(texts)
        padding = self.shingle_words - 1
        pad_indices = np.repeat(words.offsets[1:], padding)
        hashes = np.insert(words.hashes(), pad_indices, 0)
        lengths = np.insert(words.lengths, pad_indices, 0)
        n_windows = len(hashes) - padding
        tokens, shingle_lengths = hashes[:n_windows], lengths[:n_windows]
        for shift in range(1, self.shingle_words):
            tokens = tokens * GOLDEN_RATIO_64 + hashes[shift : shift + n_windows]
            shingle_lengths = shingle_lengths + lengths[shift : shift + n_windows]
        length_keys = np.maximum((1 << _LENGTH_BITS) - 1 - shingle_lengths, 0).view(
            np.uint64
        )
        tokens = (length_keys << 64 - _LENGTH_BITS) | (mix64(tokens) >> _LENGTH_BITS)
        n_words = np.diff(words.offsets)
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(n_words - padding, n_words > 0)
        return [distinct(tokens[start:end]) for start, end in zip(starts, ends)]

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap with any similar set, which is also its minimum size."""
        return -(-size * self.percent // 100)

    def overlaps(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return pairwise intersection sizes for a small batch of sets, or 0 where not similar."""
        sizes = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens)
        is_run_start = run_start_mask(tokens[order])
        is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
        set_ids = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
        token_ids = np.cumsum(is_run_start[is_shared]) - 1
        overlap = np.zeros((len(sets), len(sets)))
        chunk_starts = np.flatnonzero(run_start_mask(token_ids // _COMPARED_TOKENS))
        for start, end in pairwise([*chunk_starts, len(token_ids)]):
            columns = token_ids[start:end] - token_ids[start]
            incidence = np.zeros((len(sets), columns[-1] + 1), np.float32)
            incidence[set_ids[start:end], columns] = 1
            overlap += incidence @ incidence.T
        overlap[
            (100 + self.percent) * overlap < self.percent * np.add.outer(sizes, sizes)
        ] = 0
        np.fill_diagonal(overlap, 0)
        return overlap.astype(np.int64)


class PrefixSigner:
    """Generates signatures so that similar sets share at least one, for any frequent-token list.

    Tokens are ordered by frequency class. Each frequent class is hash-partitioned into cells, with
    more cells for larger sets. Tokens are combined only within a cell, so the number of signatures
    grows linearly with set size.
    """

    def __init__(
        self, similarity: Similarity, frequent_tokens: np.ndarray, counts: np.ndarray
    ) -> None:
        self._similarity = similarity
        self._frequent = np.append(frequent_tokens, ~np.uint64(0))
        self._classes = np.append(np.digitize(counts, CLASS_COUNTS) + 1, 1).astype(
            np.int8
        )

    def signatures(self, tokens: np.ndarray) -> np.ndarray:
        """Return the distinct 64-bit signatures of a sorted token set."""
        min_match_size = self._similarity.least_overlap(len(tokens))
        prefix_length = len(tokens) - min_match_size + 1
        indices = self._frequent.searchsorted(tokens)
        classes = np.where(self._frequent[indices] == tokens, self._classes[indices], 1)
        signatures = [tokens[classes == 1][:prefix_length]]
        if remaining := prefix_length - len(signatures[0]):
            is_frequent = classes > 1
            # Two sets match at the smaller set's cell count, so cover every count it could have.
            for cell_bits in range(
                _cell_bits(min_match_size), _cell_bits(len(tokens)) + 1
            ):
                signatures += _compute_prefix_signatures(
                    tokens[is_frequent], classes[is_frequent], cell_bits, remaining
                )
        return distinct(np.concatenate(signatures)).view(np.int64)


def _cell_bits(size: int) -> int:
    return (size // (2 * _CELL_TOKENS)).bit_length()


def _compute_prefix_signatures(
    tokens: np.ndarray, classes: np.ndarray, cell_bits: int, min_coverage: int
) -> list[np.ndarray]:
    """Return the signatures of the shortest prefix whose coverage reaches ``min_coverage``.

    Coverage is the number of tokens another set must lack to share no signature with the prefix.
    A cell of n tokens indexed as k-combinations contributes n - k + 1. If the whole set falls
    short, the plain single-token prefix is added so that two such sets still match.
    """
    cells = (classes.astype(np.int64) << cell_bits) | (
        tokens.view(np.int64) % (1 << cell_bits)
    )
    order = np.argsort(cells, stable=True)
    tokens = tokens[order]
    classes = classes[order]
    is_cell_start = run_start_mask(cells[order])
    indices = np.arange(len(tokens))
    coverage_indices = np.flatnonzero(
        indices - np.maximum.accumulate(indices * is_cell_start) + 1 >= classes
    )
    has_coverage = len(coverage_indices) >= min_coverage
    end = coverage_indices[min_coverage - 1] + 1 if has_coverage else len(tokens)
    signatures = [] if has_coverage else [tokens[:min_coverage]]
    starts = np.flatnonzero(is_cell_start[:end])
    sizes = np.diff(starts, append=end)
    hashes = mix64(tokens[:end])
    for size, k in set(zip(sizes.tolist(), classes[starts].tolist())):
        combo_offsets = np.array(list(combinations(range(size), k)), np.int64).reshape(
            -1, k
        )
        matching_starts = starts[(sizes == size) & (classes[starts] == k)]
        signatures.append(
            hashes[matching_starts[:, None, None] + combo_offsets].sum(axis=2).ravel()
        )
    return signatures

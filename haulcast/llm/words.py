"""Vectorised tokenisation and hashing of text batches, without a Python object per word."""

from collections.abc import Sequence

import numpy as np

from haulcast.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_ALL_BYTES = [bytes([value]) for value in range(256)]
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# ``bytes.translate`` tables that lowercase A-Z and map each separator to a space. The first splits
# on ASCII whitespace, the second on every non-alphanumeric ASCII character.
WHITESPACE_SPLIT_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _ALL_BYTES
)
PUNCTUATION_SPLIT_TABLE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower()
    for byte in _ALL_BYTES
)


class WordBatch:
    """A batch of tokenised texts. Text ``i`` has the word indices ``offsets[i]:offsets[i + 1]``."""

    def __init__(
        self, texts: Sequence[bytes], split_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> None:
        data = b" ".join([b"", *texts, b" " * 8]).translate(split_table)
        is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._eights = sliding_uint64_view(data)
        self._starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        self._origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self._starts, self._origins)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self._read(self._starts, self.lengths)) + self.lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) >> 3
        word_ids = np.repeat(long_words, extra_chunks)
        byte_offsets = concat_ranges(np.ones_like(extra_chunks), extra_chunks) << 3
        chunks = self._read(
            self._starts[word_ids] + byte_offsets, self.lengths[word_ids] - byte_offsets
        )
        chunks = mix64(chunks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_words] += np.add.reduceat(
            chunks, lengths_to_offsets(extra_chunks)[:-1]
        )
        return mix64(hashes)

    def beginnings(self, size: int) -> np.ndarray:
        """Hash each word's prefix of ``size`` bytes. ``size`` must be at most eight."""
        return mix64(self._read(self._starts, np.minimum(self.lengths, size)))

    def endings(self, size: int) -> np.ndarray:
        """Hash each word's suffix of ``size`` bytes. ``size`` must be at most eight."""
        suffix_lengths = np.minimum(self.lengths, size)
        return mix64(
            self._read(self._starts + self.lengths - suffix_lengths, suffix_lengths)
        )

    def span(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert the word ranges ``[start, end)`` to byte ranges within their source texts."""
        text_starts = self._origins[self.offsets.searchsorted(start, side="right") - 1]
        byte_ends = self._starts[end - 1] + self.lengths[end - 1]
        return self._starts[start] - text_starts, byte_ends - text_starts

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

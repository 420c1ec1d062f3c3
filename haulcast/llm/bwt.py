"""Find repeated substrings by merging Burrows-Wheeler transforms (BWTs) across shards.

Each shard's suffixes are sorted once, independently. Merging computes the interleave, which says
which shard supplies each row of the merged order (Holt and McMillan, Bioinformatics 2014). Rows are
first sorted by a short prefix, then refined by prefix doubling up to the target length, skipping
fully sorted blocks. Rows that remain in the same block share a prefix of that length.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from haulcast.llm.arrays import run_start_mask, lengths_to_offsets

Strings = Sequence[bytes] | Sequence[np.ndarray]

NUM_SHARDS = 4

_END_MARKER = 0


def encode_symbols(strings: Strings) -> np.ndarray:
    """Encode bytes or integers as 1-based symbols, with an end marker after each string."""
    if isinstance(strings[0], np.ndarray):
        ends = lengths_to_offsets([len(string) for string in strings])[1:]
        symbols = np.insert(np.concatenate(strings) + 1, ends, _END_MARKER)
        return symbols.astype(np.min_scalar_type(symbols.max()))
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8) + np.uint16(1)
    symbols[lengths_to_offsets([len(string) + 1 for string in strings])[1:] - 1] = (
        _END_MARKER
    )
    return symbols


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's BWT and suffix array."""
    codes = _number_end_markers(symbols)
    bits = max(int(codes.max()).bit_length(), 1)
    depth = 62 // bits
    padded = np.append(codes, np.zeros(depth, np.int64))
    prefixes = np.zeros_like(codes)
    for offset in range(depth):
        prefixes = (prefixes << bits) | padded[offset : offset + len(codes)]
    order = _Blocks(prefixes, stable=False)
    while len(order.unsettled):
        order.refine(order.rows[order.unsettled] + depth)
        depth *= 2
    return symbols[order.rows - 1], order.rows


def merge(bwts: Sequence[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge BWTs by the first ``length`` symbols of each row. Return the interleave and LCP array.

    Rows are indexed globally across all BWTs, and each BWT's rows keep their relative order.
    The LCP array holds a lower bound on each row's longest common prefix with the previous row:
    ``length`` if they share that many symbols, else the true length rounded down to a power of two.
    """
    offsets = lengths_to_offsets([len(bwt) for bwt in bwts])
    # Inverse LF mapping (psi): the k-th row starting with a symbol maps to its k-th BWT occurrence.
    psi = np.concatenate(
        [np.argsort(bwt, stable=True) + base for bwt, base in zip(bwts, offsets)]
    )
    prefixes, depth = _number_end_markers(np.concatenate(bwts)[psi]), 1
    bits = max(int(prefixes.max()).bit_length(), 1)
    # ``psi`` advances ``depth`` symbols. ``last_jump`` accumulates the remainder after doubling.
    remainder = length - (1 << length.bit_length() - 1)
    last_jump = np.arange(len(psi))
    # While a prefix fits in one integer, keep doubling so these rounds need only one sort.
    while 2 * depth <= min(length, 62 // bits):
        prefixes = (prefixes << depth * bits) | prefixes[psi]
        if remainder & depth:
            last_jump = psi[last_jump]
        psi, depth = psi[psi], 2 * depth
    interleave = _Blocks(prefixes, stable=True)
    lcp = np.zeros(len(psi), np.int32)
    sorted_prefixes = prefixes[interleave.rows]
    diff_bits = sorted_prefixes[1:] ^ sorted_prefixes[:-1]
    for prefix_len in (1 << power for power in range(depth.bit_length())):
        lcp[1:][diff_bits < 1 << (depth - prefix_len) * bits] = prefix_len
    while depth < length and len(interleave.unsettled):
        jump = psi if 2 * depth <= length else last_jump
        interleave.refine(jump[interleave.rows[interleave.unsettled]])
        if remainder & depth:
            last_jump = psi[last_jump]
        psi, depth = psi[psi], min(2 * depth, length)
        lcp[interleave.joined] = depth
    return interleave.rows, lcp


def repeated_spans(
    strings: Strings, copies: Sequence[int], length: int
) -> Iterator[tuple[int, int, int]]:
    """Return (string index, start, end) for spans where every ``length``-symbol window repeats.

    ``copies`` gives each string's occurrence count. Strings are assigned to shards round-robin, so
    if similar strings are adjacent, each shard has few long repeats and sorts quickly.
    """
    shards = [
        range(start, len(strings), NUM_SHARDS)
        for start in range(min(NUM_SHARDS, len(strings)))
    ]
    transforms = [
        transform(encode_symbols([strings[i] for i in shard])) for shard in shards
    ]
    interleave, lcp = merge([bwt for bwt, _ in transforms], length)

    string_ids = np.concatenate(shards)
    sizes = np.array([len(strings[i]) + 1 for i in string_ids])
    string_starts = lengths_to_offsets(sizes)
    shard_starts = lengths_to_offsets([len(rows) for _, rows in transforms])
    positions = np.concatenate(
        [rows + base for (_, rows), base in zip(transforms, shard_starts)]
    )
    positions = positions[interleave]
    interval_ids = np.cumsum(lcp < length)
    counts = np.bincount(
        interval_ids, np.repeat(np.array(copies)[string_ids], sizes)[positions]
    )
    is_repeated = np.zeros(len(positions), bool)
    is_repeated[positions] = (counts > 1)[interval_ids]
    is_repeated &= np.arange(len(positions)) + length < np.repeat(
        string_starts[1:], sizes
    )

    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    indices = string_starts.searchsorted(starts, side="right") - 1
    starts = starts - string_starts[indices]
    ends = ends - string_starts[indices] + length - 1
    return zip(string_ids[indices].tolist(), starts.tolist(), ends.tolist())


class _Blocks:
    """Partition refinement over sorted ``rows``, grouped into blocks that compare equal so far.

    ``unsettled`` holds the positions in multi-row blocks; ``joined`` omits each block's first.
    A stable refinement merges the sorted runs within a block, such as the rows from each shard.
    """

    def __init__(self, keys: np.ndarray, stable: bool) -> None:
        self.rows = np.arange(len(keys))
        self.unsettled = np.arange(len(keys))
        self._block_of = np.zeros(len(keys), np.int64)
        self._stable = stable
        self._split(keys)

    def refine(self, successor_rows: np.ndarray) -> None:
        """Split blocks by the block ids of ``successor_rows``, one per ``unsettled`` position."""
        block_ids = self._block_of[self.rows[self.unsettled]]
        self._split(block_ids * len(self.rows) + self._block_of[successor_rows])

    def _split(self, keys: np.ndarray) -> None:
        positions = self.unsettled
        order = np.argsort(keys, stable=self._stable)
        self.rows[positions] = rows = self.rows[positions][order]
        is_block_start = run_start_mask(keys[order])
        self._block_of[rows] = np.maximum.accumulate(positions * is_block_start)
        self.joined = positions[~is_block_start]
        self.unsettled = positions[
            ~(is_block_start & np.append(is_block_start[1:], True))
        ]


def _number_end_markers(symbols: np.ndarray) -> np.ndarray:
    """Give each end marker a unique code below all other symbols, so no match can cross one."""
    ends = np.flatnonzero(symbols == _END_MARKER)
    codes = symbols.astype(np.int64) + len(ends)
    codes[ends] = np.arange(len(ends))
    return codes

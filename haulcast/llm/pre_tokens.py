"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

A word is an English contraction, a run of whitespace, or a run of letters, of numbers or of other
characters with an optional leading space. The rule is vectorized over arrays of code points.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import tokenizers

from haulcast.llm.arrays import run_start_mask, lengths_to_offsets

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _SPACE, _TEXT_END = range(5)
_SURROGATES = slice(0xD800, 0xE000)


def character_classes() -> np.ndarray:
    """Return the class of every code point, using the tokenizers library's Unicode version."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = 0
    planes = [
        plane.tobytes().decode("utf-32-le")
        for plane in code_points.reshape(-1, 1 << 16)
    ]
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for label, exclude_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        class_filter = tokenizers.decoders.Replace(
            tokenizers.Regex(exclude_pattern), ""
        )
        # The library uses tens of bytes per character, so process one Unicode plane at a time.
        for plane in planes:
            classes[_code_points(class_filter.decode([plane]))] = label
    return classes


def split_words(
    texts: Sequence[str], class_lookup: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 words of all ``texts`` as one array, and each text's offsets into it.

    Each text ends with an extra single-byte terminator word.
    """
    joined = "\0".join([*texts, ""])
    code_points = _code_points(joined)
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    classes = class_lookup[code_points]
    classes[text_offsets[1:] - 1] = _TEXT_END
    is_word_start = run_start_mask(classes) | (classes == _TEXT_END)

    # Split off the last whitespace character before a word. A plain space becomes its prefix.
    last_spaces = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] < _SPACE))
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, character in enumerate(contraction):
            matches = matches[code_points[matches + offset] == ord(character)]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )

    data = joined.encode()
    is_start_byte = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    is_start_byte[is_start_byte.copy()] = np.append(is_word_start, True)
    byte_offsets = np.flatnonzero(is_start_byte)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)
    return words, np.searchsorted(np.flatnonzero(is_word_start), text_offsets)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")

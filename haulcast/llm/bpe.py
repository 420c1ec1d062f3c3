"""Byte-level BPE encoding and decoding, compatible with the tokenizers library.

Each task processes its partition in batches of a few megabytes. It splits a batch into words,
applies merges to all distinct words using one pair index, and maps the ids back to each occurrence.
"""

import json
import re
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.llm.arrays import lengths_to_offsets
from haulcast.llm.batches import Columns, with_text_fields
from haulcast.llm.pair_index import MergeTable
from haulcast.llm.pre_tokens import character_classes, split_words

INDEXED_BYTES = 4 << 20

_DECODED_ROWS = 256
# Vocabulary files store these bytes as is and map the rest to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class BytePairCodec:
    """BPE codec built from the vocabulary, merges and added tokens in a ``tokenizer.json``."""

    def __init__(self, description: dict[str, Any]) -> None:
        _validate_byte_level_bpe(description)
        vocab = description["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
        byte_chars = sorted(char_to_byte, key=char_to_byte.get)
        self._byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)

        merges = description["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._classes = character_classes()

        self._added = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # The extra empty entry at the end is the fallback for out-of-vocabulary ids.
        token_bytes = [b""] * (max((vocab | self._added).values()) + 2)
        for token, idx in (vocab | self._added).items():
            is_mapped = char_to_byte.keys() >= set(token)
            token_bytes[idx] = (
                bytes(map(char_to_byte.get, token)) if is_mapped else token.encode()
            )
        self._spellings = pa.array(token_bytes)

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a codec from a local tokenizer file. Executors don't need access to the file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as an array of token ids."""
        split_texts = [self._added_token.split(text) for text in texts]
        plain_ids = iter(
            self._encode_plain([part for parts in split_texts for part in parts[::2]])
        )
        return [
            np.concatenate(
                [
                    [self._added[part]] if i % 2 else next(plain_ids)
                    for i, part in enumerate(parts)
                ],
                dtype=np.int32,
            )
            for parts in split_texts
        ]

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), b"")
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _encode_plain(self, texts: Sequence[str]) -> list[np.ndarray]:
        words, text_offsets = split_words(texts, self._classes)
        words = words.dictionary_encode()
        _, byte_offsets, data = words.dictionary.buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int64, len(words.dictionary) + 1)
        byte_ids = self._byte_ids[np.frombuffer(data, np.uint8, byte_offsets[-1])]
        tokens, word_offsets = self._merges.apply(byte_ids, byte_offsets)
        by_word = pa.LargeListArray.from_arrays(word_offsets, tokens).take(
            words.indices
        )
        ids = by_word.values.to_numpy()
        id_offsets = by_word.offsets.to_numpy()[text_offsets]
        return [ids[start : end - 1] for start, end in pairwise(id_offsets)]


def encode(
    docs: DataFrame,
    codec: BytePairCodec,
    *,
    packed: bool = False,
    round_trip: bool = False,
    batch_bytes: int = INDEXED_BYTES,
) -> DataFrame:
    """Add ``token_ids`` for each full text, using one pair index per ``batch_bytes`` of input.

    Ids are stored as an array, or as little-endian 32-bit binary if ``packed``. ``round_trip`` also
    adds ``decoded_text``, avoiding the second Python process that calling ``decode`` would need.

    No special tokens are inserted, but any that appear in the text are encoded as such. Each row is
    encoded independently. Null text is treated as empty.
    """

    def encode_batch(texts: list[bytes]) -> Columns:
        id_lists = codec.encode([text.decode(errors="replace") for text in texts])
        token_ids = (
            [ids.astype("<u4").tobytes() for ids in id_lists] if packed else id_lists
        )
        return (
            [token_ids, codec.decode(pa.array(id_lists))] if round_trip else [token_ids]
        )

    schema = "token_ids binary" if packed else "token_ids array<int>"
    if round_trip:
        schema += ", decoded_text string"
    return with_text_fields(docs, schema, encode_batch, batch_bytes=batch_bytes)


def decode(token_ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode a column of token ids to text, including special tokens.

    Null and unknown ids are skipped, a null list counts as empty, and invalid UTF-8 becomes U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = [
            id_lists.slice(i, _DECODED_ROWS)
            for i in range(0, len(id_lists), _DECODED_ROWS)
        ]
        return pa.chunked_array(
            map(pa.array, map(codec.decode, chunks)), "string"
        ).combine_chunks()

    return decode_batch(token_ids)


def _validate_byte_level_bpe(description: dict[str, Any]) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in description["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")

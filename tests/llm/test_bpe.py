import struct
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulcast.llm import bpe
from haulcast.llm.corpus import BPE_FILE, tokenizer_path
from haulcast.llm.pair_index import MergeTable

FRAGMENTS = [
    *"' \n\t\0\x1c\xa0slaé1!😀",
    "'s",
    "'re",
    "'ll",
    "  ",
    "aaaa",
    "<|",
    "<|endoftext|>",
]
edge_case_text = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=15
).map("".join)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(BPE_FILE))


@pytest.fixture(scope="module")
def codec() -> bpe.BytePairCodec:
    return bpe.BytePairCodec.from_file(tokenizer_path(BPE_FILE))


@settings(deadline=None, max_examples=300)
@given(st.lists(edge_case_text, min_size=1, max_size=8))
def test_batch_encoding_matches_reference_tokenizer_and_round_trips(
    library, codec, texts
):
    encoded = codec.encode(texts)
    assert [ids.tolist() for ids in encoded] == [
        library.encode(text).ids for text in texts
    ]
    assert codec.decode(pa.array(encoded)) == texts


def test_encoding_matches_reference_tokenizer_across_unicode_planes(library, codec):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 37) if not 0xD800 <= cp < 0xE000
    ]
    text = "".join(f"{chr(cp)}'s " for cp in code_points)
    assert codec.encode([text])[0].tolist() == library.encode(text).ids


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec.from_file(tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="after those of its parts"):
        MergeTable([(3, 0, 4), (0, 1, 3)])

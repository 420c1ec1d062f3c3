import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulcast.llm import bwt, passages
from haulcast.llm.arrays import merge_spans

small_alphabet_bytes = st.lists(st.sampled_from(b"\0a\xff"), max_size=40).map(bytes)
small_vocab_bytes = st.lists(
    st.sampled_from([b"a ", b"A\n", b"b ", b" ", b"\xff"])
).map(b"".join)


def find_removed_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    windows_by_text = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for windows in windows_by_text for window in windows)
    spans = []
    for text, windows in zip(texts, windows_by_text):
        mask = bytearray(len(text))
        for i, window in enumerate(windows):
            if counts[window] > 1:
                mask[i : i + length] = b"x" * length
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def find_repeated_word_indices(texts: list[bytes], length: int) -> list[set[int]]:
    """Return, for each text, the indices of the words covered by a repeated n-gram."""
    tokenized = [tuple(text.lower().split()) for text in texts]
    ngrams_by_text = [
        [words[i : i + length] for i in range(len(words) - length + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    repeat_starts = [
        [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        for ngrams in ngrams_by_text
    ]
    return [
        {i for start in starts for i in range(start, start + length)}
        for starts in repeat_starts
    ]


def find_word_indices_in_spans(text: bytes, spans: list) -> set[int]:
    return {
        index
        for index, word in enumerate(re.finditer(rb"\S+", text))
        if any(start <= word.start() and word.end() <= end for start, end in spans)
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(small_alphabet_bytes, min_size=1, max_size=7),
    st.integers(1, 14),
    st.booleans(),
)
def test_repeated_byte_spans_match_brute_force(strings, length, is_first_duplicated):
    copy_counts = [1 + is_first_duplicated] + [1] * (len(strings) - 1)
    actual = list(bwt.repeated_spans(strings, copy_counts, length))
    expected = find_removed_spans(strings + strings[:is_first_duplicated], length)
    for index in range(len(strings)):
        assert (
            merge_spans(span[1:] for span in actual if span[0] == index)
            == expected[index]
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(small_vocab_bytes, min_size=1, max_size=7), st.integers(1, 6))
def test_repeated_word_spans_match_brute_force(texts, length):
    actual = list(passages.repeated_spans(texts, [1] * len(texts), length))
    for index, expected in enumerate(find_repeated_word_indices(texts, length)):
        spans = [span[1:] for span in actual if span[0] == index]
        assert find_word_indices_in_spans(texts[index], spans) == expected


def test_bwt_merge_preserves_order_within_shards_and_matches_combined_transform():
    shards = [[b"banana", b"bandana"], [b"ananas", b"banana"]]
    transforms = [bwt.transform(bwt.encode_symbols(strings))[0] for strings in shards]
    interleave, common_prefix_lengths = bwt.merge(transforms, 8)
    rows = [*transforms[0], *transforms[1]]
    combined_bwt, _ = bwt.transform(bwt.encode_symbols(shards[0] + shards[1]))
    assert [rows[row] for row in interleave] == list(combined_bwt)
    assert sorted(interleave, key=lambda row: row >= len(transforms[0])) == list(
        range(len(rows))
    )
    assert set(common_prefix_lengths) == {0, 1, 2, 4}

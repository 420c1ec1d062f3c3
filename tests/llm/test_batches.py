import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from haulcast.llm.words import WordBatch

FRAGMENTS = [b"a", b"A", b"\0", b" ", b"\n", b"b" * 8]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map(b"".join)))
def test_hashes_are_equal_iff_words_are_equal(texts):
    batch = WordBatch(texts)
    tokenized = [text.lower().split() for text in texts]
    pairs = set(
        zip(
            batch.hashes(), (word for words in tokenized for word in words), strict=True
        )
    )
    assert np.diff(batch.offsets).tolist() == list(map(len, tokenized))
    assert (
        len(pairs) == len({key for key, _ in pairs}) == len({word for _, word in pairs})
    )

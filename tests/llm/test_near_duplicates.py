import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from haulcast.llm.shingles import PrefixSigner, Similarity


@settings(deadline=None, max_examples=400)
@given(
    st.integers(0, 2**32), st.integers(1, 150), st.integers(30, 100), st.floats(0, 1)
)
def test_similar_sets_share_signature_regardless_of_token_frequency(
    seed, size, percent, frequent_ratio
):
    rng = np.random.default_rng(seed)
    union = np.sort(rng.integers(0, 2**64, size, np.uint64))
    similarity = Similarity(percent=percent)
    diff_indices = rng.permutation(size)[: size - similarity.least_overlap(size)]
    split_index = rng.integers(len(diff_indices) + 1)
    frequent_tokens = union[rng.random(size) < 2 * frequent_ratio]
    signer = PrefixSigner(
        similarity, frequent_tokens, rng.choice([5, 1_000], len(frequent_tokens))
    )
    left = np.delete(union, diff_indices[:split_index])
    right = np.delete(union, diff_indices[split_index:])
    assert set(signer.signatures(left)) & set(signer.signatures(right))


def test_frequent_tokens_yield_only_composite_signatures_with_linear_count():
    tokens = np.sort(np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64))
    signatures = PrefixSigner(Similarity(), tokens, np.full(20_000, 1_000)).signatures(
        tokens
    )
    assert (
        not set(signatures) & set(tokens.view(np.int64))
        and len(signatures) < 4 * 20_000
    )

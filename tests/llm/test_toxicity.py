import tracemalloc
import zlib

import numpy as np
import pytest
from haulcast.llm.text_cnn import _count_distinct_words_per_row


def held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_partial_hash_collision_preserves_non_colliding_rows():
    row_ids, word_counts = _count_distinct_words_per_row(
        np.array([[1, 2, 3, 4], [1, 9, 3, 4]])
    )
    assert row_ids.tolist() == [1, 2, 3, 4, 9] and word_counts.min() == 1


def test_counts_each_distinct_form_of_a_stem_once():
    row_ids, word_counts = _count_distinct_words_per_row(
        np.array([[1, 2, 7, 8], [3, 4, 7, 8], [1, 2, 7, 8]])
    )
    assert dict(zip(row_ids, word_counts)) == {1: 1, 2: 1, 3: 1, 4: 1, 7: 2, 8: 2}

"""Count hashed words or shingles in a corpus and collect the most frequent for use in tasks."""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.llm.batches import Columns, map_texts

_KEYS_PER_PARTIAL_COUNT = 1 << 22


def count_keys(
    docs: DataFrame,
    extract_keys: Callable[[list[bytes]], np.ndarray],
    min_per_tally: int = 1,
) -> DataFrame:
    """Return the ``count`` of each 64-bit ``key`` that ``extract_keys`` finds in the text batches.

    Tasks pre-aggregate a few million keys at a time before the shuffle. Each partial count drops
    keys seen fewer than ``min_per_tally`` times, so values above 1 make the counts lower bounds.
    """

    def count_buffer(buffer: list[np.ndarray]) -> Columns:
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return (
            keys[counts >= min_per_tally].view(np.int64),
            counts[counts >= min_per_tally],
        )

    def iter_partial_counts(batches: Iterator[Columns]) -> Iterator[Columns]:
        buffer: list[np.ndarray] = []
        for (texts,) in batches:
            if sum(map(len, buffer)) >= _KEYS_PER_PARTIAL_COUNT:
                yield count_buffer(buffer)
                buffer = []
            buffer.append(extract_keys(texts))
        if buffer:
            yield count_buffer(buffer)

    partial_counts = map_texts(docs, "key long, count long", iter_partial_counts)
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def get_most_frequent_keys(
    counts: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their counts above a cutoff that keeps at most ``limit`` keys.

    The count cutoff comes from a histogram of under 256 rows, so no task sorts the whole table.
    """
    bucket = F.floor(4 * F.log2("count"))
    remaining, cutoff_bucket = limit, -1
    for bucket_id, n_keys in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        remaining -= n_keys
        if remaining < 0:
            cutoff_bucket = bucket_id
            break
    top_counts = counts.filter(bucket > cutoff_bucket).toArrow()
    keys = top_counts["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], top_counts["count"].to_numpy()[order]

"""Exact substring deduplication: remove every long byte string that repeats in a corpus.

A Burrows-Wheeler transform (BWT) of the whole corpus would not fit in one task. However, identical
windows share the same minimizer (lowest-hash substring), called their anchor, so suffixes can be
partitioned by anchor without missing any repeat:

1. Split texts into chunks, each covering the consecutive windows that share an anchor.
2. Drop chunks whose anchor occurs only once, and deduplicate the rest, keeping a count. Only then
   fetch their bytes.
3. In each task, merge the per-shard BWTs of a batch of anchors' chunks and extract repeated spans.
4. If an anchor is too frequent for one task, as in boilerplate, recurse on its chunks with a longer
   anchor. At the last level the anchor is the whole window, whose copies collapse in step 2.

Repeated passages of a given word count are found the same way, using words instead of bytes.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.llm import bwt, passages
from haulcast.llm.arrays import (
    run_start_mask,
    sliding_uint64_view,
    extend_window_hashes,
    merge_spans,
    replace_spans,
    sliding_minimum,
)
from haulcast.llm.batches import (
    Columns,
    make_batch_function,
    map_text_groups,
    map_texts,
    text_digest,
    utf8_bytes,
    with_text_fields,
)
from haulcast.llm.scratch import ScratchTables, materialize
from haulcast.operators.hot_keys import skew_join

MIN_REPEAT_BYTES = 400
PASSAGE_WORDS = 51
ANCHOR_GROUP_BYTES = 1 << 18

_ANCHOR_PERCENTS = (8, 64, 96, 100)
_WORD_ANCHOR_PERCENTS = (16, 64, 96, 100)
_MERGE_BATCH_BYTES = 1 << 16
_FIELDS = "n_bytes long, n_removed long, removed array<array<long>>, kept binary"
_PASSAGE_FIELDS = "passages array<array<long>>, n_passage_words long"
_CHUNK_FIELDS = """source binary, start int, size int, digest binary, anchor long, copies long,
    anchor_count long"""


class _WindowStrategy(NamedTuple):
    """A window ``length`` in bytes or words, with functions to ``cut`` and ``search`` chunks."""

    length: int
    cut: Callable[[Sequence[bytes], int, int], np.ndarray]
    search: Callable[
        [Sequence[bytes], Sequence[int], int], Iterable[tuple[int, int, int]]
    ]


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    group_bytes: int = ANCHOR_GROUP_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, original size ``n_bytes`` and deduplicated UTF-8 as ``kept``.

    A byte is removed if it lies in a window of ``length`` bytes that also occurs elsewhere in the
    input, in the same text or another. All occurrences are removed, including the first.
    ``removed`` lists the start and end of each merged span, and ``n_removed`` is their total bytes.
    A span may split a character, so ``kept`` is binary. ``group_bytes`` limits the chunk bytes a
    task processes for one anchor, and does not affect the result.

    If ``passage_words`` is set, repeated windows of that many words are also detected, regardless
    of byte length, whitespace or ASCII case. These are only reported: ``passages`` lists their
    spans as byte offsets into the input, and ``n_passage_words`` is their word count.

    Null text is treated as empty. Duplicate rows count as repeats, and ids need not be unique.
    """
    hashed_docs = docs.select("doc_id", text_digest(), utf8_bytes())
    texts = hashed_docs.select("digest", "text", F.lit(1).cast("long").alias("copies"))

    def find_spans(strategy: _WindowStrategy, percents: Sequence[int]) -> DataFrame:
        anchor_sizes = sorted(
            {max(1, strategy.length * percent // 100) for percent in percents}
        )
        with ScratchTables() as scratch:
            return materialize(
                _find_repeated_spans(
                    texts, strategy, anchor_sizes, group_bytes, scratch
                )
            )

    by_text = find_spans(
        _WindowStrategy(length, _chunk_texts, bwt.repeated_spans), _ANCHOR_PERCENTS
    )
    schema, row_fn = _FIELDS, _remove_spans
    if passage_words:
        strategy = _WindowStrategy(
            passage_words, passages.cut_pieces, passages.repeated_spans
        )
        passage_spans = find_spans(strategy, _WORD_ANCHOR_PERCENTS).toDF(
            "digest", "passages"
        )
        by_text = by_text.join(passage_spans, "digest", "full")
        schema = f"{_FIELDS}, {_PASSAGE_FIELDS}"
        row_fn = _remove_spans_and_report_passages
    # Spans grow with the corpus, so always use a shuffle hash join: no broadcast, no sort of texts.
    with_spans = skew_join(
        hashed_docs, by_text.hint("shuffle_hash"), ["digest"], "left"
    )
    cleaned = with_text_fields(
        with_spans, schema, make_batch_function(row_fn), also=by_text.columns[1:]
    )
    return cleaned.withColumn("kept", F.coalesce("kept", "text")).drop(
        "digest", "text", "spans"
    )


def split_into_chunks(
    text: bytes, length: int, anchor_size: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each chunk's start, size and anchor hash, and the anchor's count in the whole text."""
    if len(text) < length:
        return
    hashes = _hash_byte_windows(text, anchor_size)
    n_candidates = length - anchor_size + 1
    minimizers = sliding_minimum(hashes, n_candidates)
    run_starts = np.flatnonzero(run_start_mask(minimizers))
    anchors = minimizers[run_starts].tolist()
    anchor_counts = Counter(hashes[hashes <= max(anchors)].tolist())
    for anchor, (run_start, run_end) in zip(
        anchors, pairwise([*run_starts.tolist(), len(minimizers)])
    ):
        # Periodic text can keep the same anchor indefinitely, so cap chunks at ``length`` windows.
        for start in range(run_start, run_end, length):
            yield start, min(
                length, run_end - start
            ) + length - 1, anchor, anchor_counts[anchor]


def _chunk_texts(texts: Sequence[bytes], length: int, anchor_size: int) -> np.ndarray:
    chunks = [
        (text_index, *chunk)
        for text_index, text in enumerate(texts)
        for chunk in split_into_chunks(text, length, anchor_size)
    ]
    return np.array(chunks, np.int64).reshape(-1, 5)


def _find_repeated_spans(
    texts: DataFrame,
    strategy: _WindowStrategy,
    anchor_sizes: Sequence[int],
    group_bytes: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``digest`` and ``spans`` for texts with repeats. Each row counts ``copies`` times."""
    with ScratchTables() as staging:
        chunks = staging.store(_build_chunks(texts, strategy, anchor_sizes[0]))
        anchor_counts = chunks.groupBy("anchor").agg(
            F.sum("anchor_count").alias("total")
        )
        repeated_anchors = anchor_counts.filter(F.col("total") > 1).select("anchor")
        chunks = scratch.store(skew_join(chunks, repeated_anchors, ["anchor"]))
    distinct_chunks = scratch.store(_attach_chunk_text(chunks, texts))

    needs_split = (F.col("anchor_bytes") > group_bytes) & F.lit(len(anchor_sizes) > 1)
    spans = _merge_transforms(distinct_chunks.filter(~needs_split), strategy)
    skewed_chunks = distinct_chunks.filter(needs_split).select(
        "digest", "text", "copies"
    )
    if not skewed_chunks.isEmpty():
        spans = spans.union(
            _find_repeated_spans(
                skewed_chunks, strategy, anchor_sizes[1:], group_bytes, scratch
            )
        )
    return _merge_spans_by_source(skew_join(chunks, scratch.store(spans), ["digest"]))


def _merge_spans_by_source(chunks: DataFrame) -> DataFrame:
    """Merge chunk spans into one row per text. Relies on ends ascending when sorted by start."""
    shifted = F.transform(
        "spans", lambda span: F.transform(span, lambda pos: pos + F.col("start"))
    )
    collected = F.sort_array(F.flatten(F.collect_set(shifted))).alias("all")
    spans, default = F.col("all"), F.lit(False)
    first_spans = F.filter(
        spans, lambda span, i: ~F.nvl(F.get(spans, i - 1)[1] >= span[0], default)
    )
    last_spans = F.filter(
        spans, lambda span, i: ~F.nvl(F.get(spans, i + 1)[0] <= span[1], default)
    )
    merged = F.zip_with(
        first_spans, last_spans, lambda first, last: F.array(first[0], last[1])
    )
    return (
        chunks.groupBy("source")
        .agg(collected)
        .select("source", merged)
        .toDF("digest", "spans")
    )


def _build_chunks(
    texts: DataFrame, strategy: _WindowStrategy, anchor_size: int
) -> DataFrame:
    def chunk_batch(
        batch: list[bytes], sources: list[bytes], copies: list[int]
    ) -> Columns:
        indices, starts, sizes, anchors, anchor_counts = strategy.cut(
            batch, strategy.length, anchor_size
        ).T
        text_indices = indices.tolist()
        copy_counts = np.array(copies)[indices]
        digests = [
            xxhash.xxh3_128_digest(batch[text_index][start : start + size])
            for text_index, start, size in zip(
                text_indices, starts.tolist(), sizes.tolist()
            )
        ]
        chunk_sources = [sources[text_index] for text_index in text_indices]
        return (
            chunk_sources,
            starts,
            sizes,
            digests,
            anchors,
            copy_counts,
            copy_counts * anchor_counts,
        )

    def chunk_partition(batches: Iterator[Columns]) -> Iterator[Columns]:
        return (chunk_batch(*batch) for batch in batches)

    return map_texts(texts, _CHUNK_FIELDS, chunk_partition, also=["digest", "copies"])


def _attach_chunk_text(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct chunk with its ``text``, ``copies`` and its anchor's total bytes."""
    distinct_chunks = chunks.groupBy("anchor", "digest", "size").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("source", "start")).alias("place"),
    )
    anchor_totals = distinct_chunks.groupBy("anchor").agg(
        F.sum("size").alias("anchor_bytes")
    )
    locations = skew_join(distinct_chunks, anchor_totals, ["anchor"]).select(
        "*", "place.*"
    )
    # Deduplicate texts on the join key, so the aggregation and the join share one shuffle.
    sources = texts.groupBy(F.col("digest").alias("source")).agg(
        F.first("text").alias("whole")
    )
    text = F.substring("whole", F.col("start") + 1, F.col("size")).alias("text")
    return sources.join(locations, "source").select(
        "anchor", "anchor_bytes", "digest", "copies", text
    )


def _merge_transforms(chunks: DataFrame, strategy: _WindowStrategy) -> DataFrame:
    def search_groups(anchor_groups: list[list[tuple]]) -> Iterator[tuple]:
        texts, digests, copies = zip(
            *(chunk for group in anchor_groups for chunk in group)
        )
        matches = strategy.search(texts, copies, strategy.length)
        for chunk_index, spans in groupby(matches, itemgetter(0)):
            yield digests[chunk_index], [span[1:] for span in spans]

    schema = "digest binary, spans array<array<long>>"
    extra_cols = ["digest", "copies"]
    return map_text_groups(
        chunks, "anchor", schema, search_groups, extra_cols, _MERGE_BATCH_BYTES
    )


def _hash_byte_windows(text: bytes, size: int) -> np.ndarray:
    """Return the hash of every sliding window of ``size`` bytes."""
    base_size = 8 if size >= 8 else 1
    hashes = (
        sliding_uint64_view(text) if size >= 8 else np.frombuffer(text, np.uint8)
    ).astype("u8")
    return extend_window_hashes(hashes, base_size, size)


def _remove_spans(text: bytes, spans: list[list[int]] | None) -> tuple:
    merged_spans = merge_spans(spans or [])
    cleaned = replace_spans(text, merged_spans, b"") if merged_spans else None
    return (
        len(text),
        sum(end - start for start, end in merged_spans),
        merged_spans,
        cleaned,
    )


def _remove_spans_and_report_passages(
    text: bytes, spans: list[list[int]] | None, passage_spans: list[list[int]] | None
) -> tuple:
    reported_spans = passage_spans or []
    n_words = sum(len(text[start:end].split()) for start, end in reported_spans)
    return *_remove_spans(text, spans), reported_spans, n_words

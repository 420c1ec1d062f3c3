"""Score texts with a neural language model trained on the full corpus with Spark.

A word's probability is P(class | preceding words), from a log-bilinear network, multiplied by
P(word | class), from exact corpus counts. The most frequent words get singleton classes. The rest
are bucketed by their last two bytes, which capture language, inflection and punctuation, and each
suffix class reserves probability mass for one unknown word. This keeps the network small and
exactly normalised, while the vocabulary is a table that grows with the corpus.
"""

import copy
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.llm.batches import Columns, map_texts, utf8_bytes, with_text_fields
from haulcast.llm.counting import count_keys, get_most_frequent_keys
from haulcast.llm.log_bilinear import LogBilinear
from haulcast.llm.scratch import materialize
from haulcast.llm.words import WordBatch
from haulcast.operators.hot_keys import skew_join

SMOOTHING = 0.5
MAX_BROADCAST_WORDS = 1 << 20

_ENDINGS, _END_OF_TEXT = 256, 0
# Training splits texts into 16 hash buckets. Averaging early aligns the replicas' embedding axes.
_AVERAGING_SCHEDULE = (0, 1, 4, 16)
_FIELDS = """n_tokens long, n_resident long, log_counts double, log_classes double,
    other_words array<long>"""


class Lexicon:
    """Word-to-class mapping, plus the counts of the frequent words broadcast to every task."""

    def __init__(
        self, counts: DataFrame, n_singleton_classes: int, max_broadcast_words: int
    ) -> None:
        keys, broadcast_counts = get_most_frequent_keys(counts, max_broadcast_words)
        by_suffix = counts.groupBy(F.pmod("key", F.lit(_ENDINGS))).agg(
            F.sum("count"), F.count("*")
        )
        token_counts, word_counts = np.zeros((2, _ENDINGS), np.int64)
        for suffix, n_tokens, n_words in by_suffix.collect():
            token_counts[suffix], word_counts[suffix] = n_tokens, n_words
        self.n_tokens = int(token_counts.sum())
        self.n_words = int(word_counts.sum())

        classes = (keys % _ENDINGS).astype(np.int32)
        top = np.argsort(-broadcast_counts, kind="stable")[:n_singleton_classes]
        top_masses = broadcast_counts[top] + SMOOTHING
        suffix_masses = (
            token_counts
            + SMOOTHING * (word_counts + 1)
            - np.bincount(classes[top], top_masses, _ENDINGS)
        )
        classes[top] = _ENDINGS + np.arange(len(top))
        self.class_masses = np.concatenate([suffix_masses, top_masses])
        # A lookup miss returns index -1, so append a sentinel with a count of zero.
        self._index = pd.Index(keys)
        self._counts = np.append(broadcast_counts, 0)
        self._classes = np.append(classes, 0)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's class and count. The count is 0 for words that aren't broadcast."""
        indices = self._index.get_indexer(keys)
        suffixes = (keys % _ENDINGS).view(np.int64)
        return (
            np.where(indices < 0, suffixes, self._classes[indices]),
            self._counts[indices],
        )


class LanguageModel(NamedTuple):
    """The materialized ``counts`` of all words, the broadcast lexicon, and the trained network."""

    counts: DataFrame
    lexicon: Lexicon
    network: LogBilinear


def token_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit key per token, with a suffix hash in the low byte, and each text's offsets.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    """
    words = WordBatch(texts)
    keys = words.hashes() * _ENDINGS + words.endings(2) % _ENDINGS
    offsets = words.offsets + np.arange(len(texts) + 1)
    return np.insert(keys, words.offsets[1:], _END_OF_TEXT), offsets


def fit_language_model(
    docs: DataFrame,
    context_size: int = 3,
    dimensions: int = 16,
    n_singleton_classes: int = 128,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Count the tokens in ``docs`` and train for one epoch. Null text is treated as empty.

    Each task trains a replica on its partition, and Spark averages the replicas, weighted by token
    count, in three rounds. Results vary slightly with partitioning but are stable across task
    retries. ``max_broadcast_words`` limits the counts sent to tasks; the rest are joined in.
    """
    counts = materialize(count_keys(docs, lambda texts: token_keys(texts)[0]))
    lexicon = Lexicon(counts, n_singleton_classes, max_broadcast_words)
    network = LogBilinear(
        lexicon.class_masses / lexicon.class_masses.sum(), context_size, dimensions
    )
    bucket = F.pmod(F.xxhash64(utf8_bytes()), F.lit(_AVERAGING_SCHEDULE[-1]))
    for start, end in pairwise(_AVERAGING_SCHEDULE):
        _train_and_average(
            network, lexicon, docs.where(bucket.between(start, end - 1)), seed=start
        )
    return LanguageModel(counts, lexicon, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its full text.

    ``n_known`` is how many of its ``n_tokens`` were seen in training, and ``base_score`` is the
    smoothed unigram baseline. Null text is treated as empty, so it has only the end-of-text token.
    Duplicate rows are scored individually.
    """
    lexicon, network = model.lexicon, model.network

    def score_batch(texts: list[bytes]) -> Columns:
        keys, offsets = token_keys(texts)
        classes, counts = lexicon.look_up(keys)
        class_log_probs = network.log_probabilities(
            network.contexts(classes, offsets), classes
        )
        misses = np.flatnonzero(counts == 0)
        miss_offsets = misses.searchsorted(offsets)
        return (
            np.diff(offsets),
            np.diff(offsets - miss_offsets),
            np.add.reduceat(np.log10(counts + SMOOTHING), offsets[:-1]),
            np.add.reduceat(
                class_log_probs - np.log(lexicon.class_masses)[classes], offsets[:-1]
            ),
            pa.ListArray.from_arrays(
                miss_offsets.astype(np.int32), keys[misses].view(np.int64)
            ),
        )

    scored = with_text_fields(docs.select("doc_id", "text"), _FIELDS, score_batch).drop(
        "text"
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    # Lexicon misses were scored as unknown. Correct the score for those in the full counts table.
    missed_words = scored.select("row", F.explode("other_words").alias("key"))
    corrections = (
        skew_join(missed_words, model.counts, ["key"])
        .groupBy("row")
        .agg(F.count("*"), F.sum(F.log10(1 + F.col("count") / SMOOTHING)))
        .toDF("row", "n_joined", "gain")
    )
    log_counts = F.col("log_counts") + F.zeroifnull("gain")
    log_total = float(np.log10(lexicon.n_tokens + SMOOTHING * (lexicon.n_words + 1)))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_resident") + F.zeroifnull("n_joined")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_classes") / float(np.log(10))).alias("score"),
    )


def _train_and_average(
    network: LogBilinear, lexicon: Lexicon, docs: DataFrame, seed: int
) -> None:
    def train_partition(batches: Iterator[Columns]) -> Iterator[Columns]:
        replica, n_tokens = copy.deepcopy(network), 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for (texts,) in batches:
            keys, offsets = token_keys(texts)
            classes, _ = lexicon.look_up(keys)
            replica.train(replica.contexts(classes, offsets), classes, rng)
            n_tokens += len(keys)
        if n_tokens:
            yield np.arange(len(replica.state)), replica.state, np.full(
                len(replica.state), n_tokens
            )

    replica_states = map_texts(
        docs, "place long, value float, tokens long", train_partition
    )
    weighted_mean = F.sum(F.col("value").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    averaged = (
        replica_states.groupBy("place").agg(weighted_mean.alias("value")).toArrow()
    )
    network.state[averaged["place"].to_numpy()] = averaged["value"].to_numpy()

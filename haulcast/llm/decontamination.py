"""Decontaminate training documents by removing passages that overlap benchmark items.

Items are compiled into a suffix automaton that is shipped to the tasks, which scan each document
once. The corpus is not shuffled, and words are compared directly rather than by hash.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.llm.arrays import Span, merge_spans, replace_spans
from haulcast.llm.batches import make_batch_function, utf8_bytes, with_text_fields
from haulcast.llm.suffix_automaton import ROOT, SuffixAutomaton
from haulcast.llm.words import PUNCTUATION_SPLIT_TABLE
from haulcast.workspace import materialize

MAX_AUTOMATON_WORDS = 200_000
# The ellipsis counts as a word, so the text around a removed span can't form a new match.
GAP_MARKER = "[…]"

BenchmarkItem = tuple[str | None, list[bytes]]

_FIELDS = """n_words long, n_hit long, hit_spans array<array<long>>, item_ids array<string>,
    clean_text string"""
_WORD_PATTERN = re.compile(rb"[^ ]+")


@dataclass(frozen=True)
class OverlapThresholds:
    """A contiguous overlap is a leak once it reaches ``words`` or ``item_percent`` of the item."""

    words: int = 10
    item_percent: int = 100

    def window(self, n_item_words: int) -> int:
        """Return the minimum overlap, in words, that counts as a leak of an item this long."""
        return max(1, min(self.words, -(-n_item_words * self.item_percent // 100)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    max_automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Add columns describing each text's overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``n_hit``
    counts the leaked words out of ``n_words``. ``hit_spans`` holds their word index ranges,
    ``item_ids`` the sorted leaked item ids, and ``clean_text`` replaces each range with a marker.

    Items are added to an automaton until it reaches ``max_automaton_words``, bounding per-process
    memory. A larger benchmark takes one pass over the documents per automaton, for the same result.

    Rows are matched independently. Null text has no words and stays null. Items without words match
    nothing, ids are deduplicated, and items with a null id still match but aren't listed.
    """
    result = docs.withColumns(
        {
            "hit_spans": F.array().cast("array<array<long>>"),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for shard_index, items in enumerate(
        _iter_benchmark_shards(benchmark, max_automaton_words)
    ):
        report_batch = make_batch_function(LeakFinder(items, thresholds).report)
        result = materialize(result) if shard_index else result
        result = with_text_fields(
            result, _FIELDS, report_batch, also=["hit_spans", "item_ids"]
        )
    return result.withColumn("clean_text", F.coalesce("clean_text", "text"))


class LeakFinder:
    """Suffix automaton matcher that indexes items by the states of their minimum-length leaks."""

    def __init__(
        self, items: Sequence[BenchmarkItem], thresholds: OverlapThresholds
    ) -> None:
        self._automaton = automaton = SuffixAutomaton(words for _, words in items)
        self._shortest = min(
            (thresholds.window(len(words)) for _, words in items), default=1
        )
        self._leaks: dict[int, dict[int, list[str | None]]] = defaultdict(dict)
        for item_id, words in items:
            size = thresholds.window(len(words))
            for state in set(automaton.window_states(words, size)):
                self._leaks[state].setdefault(size, []).append(item_id)
        # Map each state to the nearest state with leaks on its suffix link path, including itself.
        self._nearest = [ROOT] * len(automaton.link)
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.longest.__getitem__
        ):
            inherited = self._nearest[automaton.link[state]]
            self._nearest[state] = state if state in self._leaks else inherited

    def leaks(self, words: Sequence[bytes]) -> tuple[list[Span], set[str]]:
        """Return a text's leaked word spans and the ids of the matching items."""
        spans, seen = [], set()
        for end, length, state in self._automaton.matches(words, self._shortest):
            while state := self._nearest[state]:
                for size in self._leaks[state]:
                    if size <= length:
                        spans.append((end - size, end))
                        seen.add((state, size))
                state = self._automaton.link[state]
        return spans, {
            item for state, size in seen for item in self._leaks[state][size]
        } - {None}

    def report(
        self, text: bytes, prior_spans: list[list[int]], prior_ids: list[str]
    ) -> tuple:
        """Compute a text's output fields, merging in the matches from earlier passes."""
        normalised = text.translate(PUNCTUATION_SPLIT_TABLE)
        words = normalised.split()
        spans, item_ids = self.leaks(words)
        spans = merge_spans([*spans, *map(tuple, prior_spans)])
        clean_text = None
        if spans:
            offsets = [match.span() for match in _WORD_PATTERN.finditer(normalised)]
            byte_spans = [
                (offsets[start][0], offsets[end - 1][1]) for start, end in spans
            ]
            clean_text = replace_spans(text, byte_spans, GAP_MARKER.encode()).decode(
                errors="replace"
            )
        n_hit = sum(end - start for start, end in spans)
        return len(words), n_hit, spans, sorted(item_ids.union(prior_ids)), clean_text


def _iter_benchmark_shards(
    benchmark: DataFrame, max_words: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield at least one shard, skipping items without words. Only one shard is held at a time."""
    rows = benchmark.select(F.col("item_id").cast("string"), utf8_bytes())
    items, n_words = [], 0
    for item_id, text in rows.toLocalIterator():
        if words := bytes(text).translate(PUNCTUATION_SPLIT_TABLE).split():
            if n_words >= max_words:
                yield items
                items, n_words = [], 0
            items.append((item_id, words))
            n_words += len(words)
    yield items

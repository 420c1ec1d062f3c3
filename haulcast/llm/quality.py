"""Quality filtering: remove non-prose lines, then flag documents by how much was removed.

A page with good text between a menu and a footer is worth keeping once those are stripped. A page
made up mostly of such lines is not, even if a sentence or two would remain.
"""

import re
from collections import Counter
from dataclasses import dataclass
from string import punctuation

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.llm.batches import make_batch_function, with_text_fields

# Lowercase phrases common in legal notices, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright (c)",
    "©",
    "spdx-license-identifier",
    "licensed under",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)
# Lowercase navigation links that often appear on a line of their own.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "about us",
    "contact us",
    "next",
    "previous",
    "read more",
    "back to top",
    "skip to content",
)
LINE_REJECTION_REASONS = ("navigation", "boilerplate", "punctuation")

_FIELDS = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_navigation_lines long, n_boilerplate_lines long, n_punctuation_lines long,
    n_lost_words long, clean_text string"""
_SYMBOLS, _SPACES, _PUNCTUATION = b"#*$%&|<>", b" \t\n\v\f\r", punctuation.encode()
_MENU_SEPARATORS = [sep.encode() for sep in ("|", " > ", " » ", " › ", " · ", " • ")]
_SENTENCE_PUNCTUATION_PATTERN = re.compile(
    "|".join(map(re.escape, ".!?:;…。！？؟।")).encode()
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality filtering."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40
    max_punctuation_percent: int = 25
    max_menu_entry_words: int = 4
    max_notice_words: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    menu_entries: tuple[str, ...] = MENU_ENTRIES

    def line_fault(self, line: bytes, n_words: int, repeated: bool) -> str | None:
        """Return the first of ``LINE_REJECTION_REASONS`` that applies to a non-blank line, if any.

        Navigation is a single menu entry, or three or more short entries between separators.
        Boilerplate duplicates an earlier line, or is short and contains a boilerplate phrase. The
        punctuation check fails if there is no sentence punctuation, or too much ASCII punctuation.
        """
        short_line = (
            line.decode(errors="replace").lower()
            if n_words <= self.max_notice_words
            else ""
        )
        n_separators = sum(map(line.count, _MENU_SEPARATORS))
        has_short_entries = n_words - n_separators <= self.max_menu_entry_words * (
            n_separators + 1
        )
        if (n_separators >= 2 and has_short_entries) or short_line.strip(
            " \t\r.«»<>"
        ) in self.menu_entries:
            return "navigation"
        if repeated or (
            short_line
            and any(phrase in short_line for phrase in self.boilerplate_phrases)
        ):
            return "boilerplate"
        n_non_space = len(line) - _count_bytes(line, _SPACES)
        exceeds_limit = (
            100 * _count_bytes(line, _PUNCTUATION)
            > self.max_punctuation_percent * n_non_space
        )
        return (
            "punctuation"
            if exceeds_limit or not _SENTENCE_PUNCTUATION_PATTERN.search(line)
            else None
        )


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text`` (the text without rejected lines), quality metrics and a ``kept`` flag.

    Words are split on ASCII whitespace, and lines on line feeds. Metrics computed on the original
    text are ``n_words``, ``word_chars`` (their code points), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` and ``n_repeat_words`` (words covered by a repeated trigram). ``base_failed``
    flags texts that are too short or too repetitive. The rest are ``kept`` unless ``n_lost_words``,
    the word count of the rejected lines, exceeds the limit. Rejected lines are counted by reason.

    Each row is evaluated independently. Null text is treated as empty, so it is not kept.
    """
    with_metrics = with_text_fields(
        docs,
        _FIELDS,
        make_batch_function(lambda text: _compute_quality_metrics(text, rules)),
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    within_loss_limit = 100 * F.col("n_lost_words") <= rules.max_lost_percent * n_words
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def _compute_quality_metrics(text: bytes, rules: QualityRules) -> tuple:
    words = []
    valid_lines = []
    seen = set()
    rejection_counts = Counter()
    n_dup_lines = n_lost_words = 0
    for line in text.split(b"\n"):
        line_words, reason = line.split(), None
        if line_words:
            repeated = line in seen
            seen.add(line)
            words += line_words
            n_dup_lines += repeated
            reason = rules.line_fault(line, len(line_words), repeated)
        if reason:
            rejection_counts[reason] += 1
            n_lost_words += len(line_words)
        else:
            valid_lines.append(line)
    return (
        len(words),
        len(text.decode(errors="replace")) - _count_bytes(text, _SPACES),
        _count_bytes(text, _SYMBOLS),
        n_dup_lines,
        _count_repeated_trigram_words(words),
        *(rejection_counts[reason] for reason in LINE_REJECTION_REASONS),
        n_lost_words,
        b"\n".join(valid_lines).decode(errors="replace"),
    )


def _count_bytes(text: bytes, byte_set: bytes) -> int:
    return len(text) - len(text.translate(None, byte_set))


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    first_seen: dict[tuple, int] = {}
    first_indices = list(
        map(first_seen.setdefault, zip(words, words[1:], words[2:]), range(len(words)))
    )
    if len(first_seen) == len(first_indices):
        return 0
    trigram_ids = np.array(first_indices)
    is_repeated = np.bincount(trigram_ids)[trigram_ids] > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(3, bool)))

"""Detect credentials in text using known patterns and entropy.

Regular expressions match assignments to password-like names, cloud access key ids and long hex
strings. Keys in other formats have a nearly uniform character distribution, so they are detected by
comparing the Shannon entropy of a sliding window with a threshold for each character class.
"""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.llm.arrays import Span, replace_spans
from haulcast.llm.batches import make_batch_function, with_text_fields


class CharacterClass(NamedTuple):
    """A base64 alphabet subset, its window size and its entropy threshold in bits per character."""

    characters: str
    window: int
    min_bits: float


SECRET_KINDS = ("assign", "access", "hex", "entropy")
CHARACTER_CLASSES = (
    CharacterClass("A-Za-z0-9+/_=-", window=24, min_bits=3.9),
    CharacterClass("A-Z0-9", window=20, min_bits=3.4),
    CharacterClass("0-9A-Fa-f", window=24, min_bits=3.0),
)
# Common high-entropy false positives: UUIDs, numbers, integrity hashes, placeholders, alphabet
# literals, and identifiers or paths made of words and short numbers.
ALLOW_LIST = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"[0-9+/_=-]+",
    r"sha(1|256|384|512)-.*",
    r"(?i:.*(example|placeholder|abcdefgh|01234567).*)",
    r"([A-Za-z][a-z]{2,}+|[A-Z]{3,}+|([A-Z]?[a-z]{1,2}|[0-9]{1,8})?([+/_=-]|$))++",
)
REDACTION_MARKER = "[REDACTED]"

_FIELDS = (
    "secrets array<struct<kind: string, start: long, end: long>>, redacted_text string"
)
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_MIN_ACCESS_KEY_LENGTH = 20


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add the detected ``secrets`` and a ``redacted_text`` in which a marker replaces them.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
    Secrets are sorted by start, then in ``SECRET_KINDS`` order. An ``entropy`` secret is a maximal
    run of one character class that contains a high-entropy window. It is skipped if other secrets
    fully cover it, or if an ``allow_list`` pattern fully matches the run or the enclosing candidate
    string. Matches of known patterns are always reported.

    Rows are scanned independently. A null text has no secrets and stays null.
    """
    scanned = with_text_fields(
        docs, _FIELDS, make_batch_function(SecretScanner(classes, allow_list).report)
    )
    return scanned.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


class SecretScanner:
    """Secret detector with patterns precompiled for the given character classes and allow list."""

    def __init__(
        self, classes: Sequence[CharacterClass], allow_list: Sequence[str]
    ) -> None:
        min_length = min([_MIN_ACCESS_KEY_LENGTH, *(spec.window for spec in classes)])
        self._candidate = re.compile(f"[A-Za-z0-9+/_=-]{{{min_length},}}")
        self._runs = {
            spec: re.compile(f"[{spec.characters}]{{{spec.window},}}")
            for spec in classes
        }
        self._allowed = [re.compile(pattern) for pattern in allow_list]

    def report(self, data: bytes) -> tuple[list[tuple[str, int, int]], str | None]:
        """Return the detected secrets and the redacted text, which is None if none were found."""
        text = data.decode(errors="replace")
        secrets = self.scan(text)
        spans = [(start, end) for _, start, end in secrets]
        return secrets, replace_spans(text, spans, REDACTION_MARKER) if spans else None

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for every secret in the text."""
        assignments = (
            _ASSIGNMENT_PATTERN.finditer(text) if ":" in text or "=" in text else ()
        )
        secrets = [
            ("assign", *match.span())
            for match in assignments
            if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
        ]
        candidates = [match.span() for match in self._candidate.finditer(text)]
        for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
            secrets += [
                (kind, *match.span())
                for span in candidates
                for match in pattern.finditer(text, *span)
            ]
        covered = bytearray(len(text))
        for _, start, end in secrets:
            covered[start:end] = b"\1" * (end - start)
        for start, end in self._random_runs(text, candidates):
            if 0 in covered[start:end]:
                covered[start:end] = b"\1" * (end - start)
                secrets.append(("entropy", start, end))
        return sorted(
            secrets, key=lambda secret: (secret[1], SECRET_KINDS.index(secret[0]))
        )

    def _random_runs(self, text: str, candidates: list[Span]) -> Iterator[Span]:
        for start, end in candidates:
            if self._is_allowed(text[start:end]):
                continue
            for (_, window, min_bits), pattern in self._runs.items():
                for match in pattern.finditer(text, start, end):
                    is_high_entropy = any(
                        bits >= min_bits for bits in window_entropies(match[0], window)
                    )
                    if is_high_entropy and not self._is_allowed(match[0]):
                        yield match.span()

    def _is_allowed(self, value: str) -> bool:
        return any(pattern.fullmatch(value) for pattern in self._allowed)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window of an ASCII string.

    The entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``.
    Each step changes only two counts, so the sum is updated in O(1) for any window size.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    counts = [0] * 128
    total = 0.0
    codes = text.encode("ascii")
    for position, entering in enumerate(codes, start=1):
        total += terms[counts[entering] + 1] - terms[counts[entering]]
        counts[entering] += 1
        if position >= window:
            yield (terms[window] - total) / window
            leaving = codes[position - window]
            total += terms[counts[leaving] - 1] - terms[counts[leaving]]
            counts[leaving] -= 1

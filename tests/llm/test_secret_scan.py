"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_uppercase, digits

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from haulcast.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    SecretScanner,
    window_entropies,
)

SCANNER = SecretScanner(CHARACTER_CLASSES, ALLOW_LIST)
SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
SECRET_PATTERNS = {
    "assign": (
        SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
RANDOM_KEY = "q7Zp2Lx9Vb4Nc8Rt1Ym6Kd3Wh5Gs0Jf"
FRAGMENTS = [
    "token",
    "API_key",
    "ſecret",
    "=",
    ": ",
    "'",
    " ",
    "é",
    "AKIA",
    "Z1",
    "0a1b2c",
    "999",
]


def find_pattern_matches(text: str) -> list[tuple[str, int, int]]:
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 8])),
        max_size=20,
    )
)
def test_pattern_findings_match_reference_regexes(fragments):
    text = "".join(fragment * repeats for fragment, repeats in fragments)
    assert [
        finding for finding in SCANNER.scan(text) if finding[0] != "entropy"
    ] == find_pattern_matches(text)


@given(st.text("abcdef", max_size=60), st.integers(1, 20))
def test_incremental_entropy_matches_per_window_computation(text, size):
    window_counts = [
        Counter(text[i : i + size]).values() for i in range(len(text) - size + 1)
    ]
    expected = [
        sum(count / size * math.log2(size / count) for count in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, size)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet",
    [ascii_letters + digits + "+/", ascii_uppercase + "234567", digits + "ABCDEF"],
)
def test_detects_random_keys_with_high_recall_per_character_class(alphabet):
    keys = ["".join(random.Random(seed).choices(alphabet, k=32)) for seed in range(500)]
    assert sum(bool(SCANNER.scan(f"Use {key} now.")) for key in keys) >= 490


@pytest.mark.parametrize(
    "harmless",
    [
        "3f2b8c1e-9d4a-4f6b-a7c5-1e8d2b9f0c47",
        f"sha256-{RANDOM_KEY}",
        "abcdefghijklmnopqrstuvwxyz0189",
        "quickBrownFoxJumpsOverLazyDog",
        "/usr/share/doc/python3/whats-new-in-2024",
        "Donaudampfschifffahrtsgesellschaft",
    ],
)
def test_harmless_strings_are_not_flagged(harmless):
    assert SCANNER.scan(f"See {harmless} here.") == []

from hypothesis import given, settings
from hypothesis import strategies as st
from haulcast.llm.decontamination import LeakFinder, OverlapThresholds
from haulcast.llm.suffix_automaton import SuffixAutomaton

small_alphabet_text = st.text("abc", max_size=25)


@settings(deadline=None)
@given(st.lists(small_alphabet_text, max_size=5), small_alphabet_text)
def test_suffix_automaton_finds_longest_match_across_items(items, text):
    automaton = SuffixAutomaton(items)
    expected = {
        end: end - start
        for end in range(1, len(text) + 1)
        for start in reversed(range(end))
        if any(text[start:end] in item for item in items)
    }
    assert {end: length for end, length, _ in automaton.matches(text, 1)} == expected
    assert len(automaton.link) <= 2 * sum(map(len, items)) + 1


@settings(deadline=None, max_examples=300)
@given(
    st.lists(small_alphabet_text.filter(len)),
    small_alphabet_text,
    st.integers(1, 6),
    st.integers(1, 100),
)
def test_leak_finder_matches_brute_force_window_search(
    items, text, word_count, percent
):
    thresholds = OverlapThresholds(word_count, percent)
    expected = {
        (start, start + size, str(item_id))
        for item_id, item in enumerate(items)
        for size in [thresholds.window(len(item))]
        for start in range(len(text) - size + 1)
        if text[start : start + size] in item
    }
    spans, ids = LeakFinder(
        [(str(i), item) for i, item in enumerate(items)], thresholds
    ).leaks(text)
    assert set(spans) == {leak[:2] for leak in expected} and ids == {
        leak[2] for leak in expected
    }

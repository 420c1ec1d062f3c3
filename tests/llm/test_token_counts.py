from hypothesis import given, settings
from hypothesis import strategies as st
from haulcast.llm.token_counts import PieceTrie


def count_tokens_greedily(word: str, vocab: set[str]) -> int:
    pos = count = 0
    while pos < len(word):
        ends = range(pos + 1, min(pos + 30, len(word)) + 1)
        pos = max(
            (end for end in ends if "##" * bool(pos) + word[pos:end] in vocab),
            default=0,
        )
        if not pos:
            return 0
        count += 1
    return count


@settings(deadline=None, max_examples=500)
@given(
    st.sets(st.from_regex("(##)?[ab]{1,4}", fullmatch=True)), st.text("ab", min_size=1)
)
def test_trie_token_count_matches_greedy_wordpiece(vocab, word):
    assert PieceTrie(vocab).count(word) == count_tokens_greedily(word, vocab)

"""Count greedy WordPiece tokens in a single pass over each word, without building the pieces.

Naive longest-match-first tokenization rescans characters. Here the vocabulary is a trie with
failure links: each node stores how many pieces greedy matching would emit on a mismatch and which
node to resume from (Song et al., "Fast WordPiece Tokenization", EMNLP 2021).
"""

from collections import deque
from collections.abc import Iterable, Sequence

import regex
import sentencepiece
from pyspark.sql import DataFrame

from haulcast.llm.batches import make_batch_function, with_text_fields

CONTINUATION_PREFIX = "##"

_FIELDS = "n_words long, n_tokens long, n_unknown long"
_WORD_PATTERN = regex.compile(r"[^\s\p{P}!-/:-@\[-`{-~]+|\S")
_WORD_START, _WORD_REST, _NO_NODE = 0, 1, -1
_REMEMBERED_CHUNKS = 500_000
_REMEMBERED_BYTES = 32


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each text using a WordPiece vocabulary.

    Text is split on Unicode whitespace, and each punctuation mark is a separate word. Continuation
    pieces start with ``##``. A word that greedy matching cannot fully tokenize is unknown and
    counts as one token. Word length is unlimited, and case is preserved.

    Rows are processed independently. A null text is treated as empty.
    """
    return with_text_fields(
        docs,
        _FIELDS,
        make_batch_function(_ChunkCountCache(PieceTrie(vocabulary)).total),
    )


def load_word_pieces(model_path: str) -> list[str]:
    """Load the vocabulary of a SentencePiece model file in WordPiece format.

    Pieces with the whitespace marker become word-initial pieces, and the rest become continuations.
    A single character can be both, since SentencePiece can emit a standalone marker before it.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = set()
    for index in range(model.get_piece_size()):
        if model.is_control(index) or model.is_unknown(index) or model.is_byte(index):
            continue
        piece = model.id_to_piece(index)
        pieces.add(piece[1:] if piece.startswith("▁") else CONTINUATION_PREFIX + piece)
        if len(piece) == 1:
            pieces.add(piece)
    return sorted(piece for piece in pieces if piece and "▁" not in piece)


class PieceTrie:
    """A vocabulary trie with separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure = [_NO_NODE] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                link = (
                    (_WORD_REST, 1)
                    if node in terminal_nodes
                    else self._recover(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if it is unknown."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                n_pieces = n_pieces + pop_counts[node]
                node = failure_links[node]
                if node == _NO_NODE:
                    return 0
            node = children[node][character]
        while node not in (_WORD_REST, _NO_NODE):
            n_pieces = n_pieces + pop_counts[node]
            node = failure_links[node]
        return n_pieces if node == _WORD_REST else 0

    def _insert(self, piece: str) -> int:
        node = _WORD_REST if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
            node = self._children[node][character]
        return node

    def _recover(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until ``character`` matches; return the target and piece count."""
        n_pieces = 0
        while self._failure[node] != _NO_NODE:
            n_pieces = n_pieces + self._popped[node]
            node = self._failure[node]
            if character in self._children[node]:
                return self._children[node][character], n_pieces
        return _NO_NODE, 0


class _ChunkCountCache(dict):
    """Word, token and unknown counts per whitespace-delimited chunk.

    Most chunks repeat, so short ones are cached.
    """

    def __init__(self, trie: PieceTrie) -> None:
        self._trie = trie

    def __missing__(self, chunk: bytes) -> tuple[int, int, int]:
        text = chunk.decode(errors="replace")
        piece_counts = list(
            map(
                self._trie.count,
                [text] if text.isalnum() else _WORD_PATTERN.findall(text),
            )
        )
        n_unknown = piece_counts.count(0)
        counts = (len(piece_counts), sum(piece_counts) + n_unknown, n_unknown)
        if len(self) < _REMEMBERED_CHUNKS and len(chunk) <= _REMEMBERED_BYTES:
            self[chunk] = counts
        return counts

    def total(self, text: bytes) -> Sequence[int]:
        return [
            sum(column)
            for column in zip((0, 0, 0), *map(self.__getitem__, text.split()))
        ]

"""Greedy word-piece lengths of texts in linear time, without building any piece.

The vocabulary is a trie.  Where no piece goes on, a failure link leads to the trie
node of what is left once the longest pieces are taken off the front, and a stored
number says how many pieces that takes.  So a word costs a step per character, however
its pieces overlap.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"  # begins a word; pieces without it continue one
CACHED_WORDS, CACHED_LENGTH = 400_000, 64
_counters: dict[str, PieceCounter] = {}


class PieceCounter:
    """Counts the pieces of words by greedy longest match over a vocabulary of marked pieces."""

    def __init__(self, pieces: Iterable[str]):
        self._step: dict[tuple[int, str], int] = {}
        whole = [False]
        for piece in pieces:
            node = 0
            for character in piece:
                node = self._step.setdefault((node, character), len(whole))
                if node == len(whole):
                    whole.append(False)
            whole[node] = node > 0
        self._link: list[int | None] = [None] * len(whole)
        self._popped = [0] * len(whole)
        level = {0}
        edges = sorted(self._step.items(), key=lambda edge: edge[1])
        children: dict[int, list[tuple[str, int]]] = {}
        for (node, character), child in edges:
            children.setdefault(node, []).append((character, child))
        while level:
            for node in level:
                for character, child in children.get(node, ()):
                    if whole[child]:
                        self._link[child], self._popped[child] = 0, 1
                    else:
                        self._link[child], self._popped[child] = self._follow(
                            self._link[node], self._popped[node], character)
            level = {child for node in level for _, child in children.get(node, ())}
        self._words: dict[str, int] = {}

    def _follow(self, node: int | None, popped: int, character: str) -> tuple[int | None, int]:
        """From ``node``, take pieces off until ``character`` goes on; None where it never does."""
        while node is not None:
            following = self._step.get((node, character))
            if following is not None:
                return following, popped
            popped += self._popped[node]
            node = self._link[node]
        return None, 0

    def pieces(self, word: str) -> int:
        """Number of pieces of a marked word; 0 if the vocabulary can't cover it."""
        node, count = 0, 0
        for character in word:
            node, count = self._follow(node, count, character)
            if node is None:
                return 0
        while node:
            count += self._popped[node]
            node = self._link[node]
        return 0 if node is None else count

    def count(self, text: str) -> tuple[int, int, int]:
        """Words, tokens and unknown words of a text.  An unknown word is one token."""
        words = text.split()
        known = self._words
        if len(known) > CACHED_WORDS:
            known.clear()
        different = set(words)
        for word in different:
            if word not in known:
                known[word] = self.pieces(MARK + word)
        counts = list(map(known.__getitem__, words))
        unknown = counts.count(0)
        for word in [w for w in different if len(w) > CACHED_LENGTH]:
            del known[word]
        return len(words), sum(counts) + unknown, unknown


def model_pieces(path: str) -> list[str]:
    """Pieces of a SentencePiece model file, which are marked already."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]


def marked_pieces(vocabulary: Iterable[str], continuing: str = "##") -> list[str]:
    """A word-piece vocabulary, where a prefix marks continuing pieces, as marked pieces."""
    return [p.removeprefix(continuing) if p.startswith(continuing) else MARK + p for p in vocabulary]


def token_counts(text: Column, model_path: str) -> Column:
    """A struct of ``n_words``, ``n_tokens`` and ``n_unknown`` for each whole text.

    Words are separated by white space.  A word that the vocabulary can't cover counts
    as one unknown token.  Null and empty texts have no words.
    """
    def count(texts: pa.Array) -> pa.Array:
        if model_path not in _counters:
            _counters[model_path] = PieceCounter(model_pieces(model_path))
        counter = _counters[model_path]
        rows = [counter.count(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                          ["n_words", "n_tokens", "n_unknown"])

    return F.arrow_udf(count, "n_words long, n_tokens long, n_unknown long")(text)

"""SentencePiece encoding and decoding with a public BPE model with byte fallback.

Words are marked with the space before them, and pieces never reach across a mark, so
each distinct word is encoded once.  Encoding is a Viterbi search: every position of a
word keeps the best last piece.  Distinct words are sorted and taken as paths of a trie,
depth first, so words with a common prefix share the positions of that prefix.

In a BPE model the best path to a position is the one that merging leaves, and exactly
one last piece fits the piece before it; see ``PieceModel.fits``.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from docweave.llm.memory import Remembered

MARK = "▁"
CACHED_WORDS, CACHED_LENGTH = 300_000, 64
SLICE_CHARACTERS = 4_000_000
_models: dict[str, PieceModel] = {}


class Ending(dict):
    """The end of a word that further characters may complete to a piece; leads to the next one by character."""

    def __init__(self, model: PieceModel, text: str):
        super().__init__()
        self.model, self.text = model, text
        ids = [(model.ids.get(text[start:]), len(text) - start) for start in range(len(text))]
        # Pieces that end here, longest first, with what is known of the pieces they fit after; all fit after an unknown character.
        self.pieces = [(i, size, {-1: True}) for i, size in ids if i is not None and model.order[i] != -2]

    def __missing__(self, character: str) -> Ending:
        state = self.model.ending(self.text + character)
        if len(self) < 1000:
            self[character] = state
        return state


class PieceModel:
    """Pieces of a SentencePiece BPE model, and how merging forms them."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = {i for i in range(len(pieces)) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.bytes = {int(pieces[i][3:5], 16): i for i in range(len(pieces)) if model.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special and i not in self.bytes.values()}
        self.text = [b"" if i in special else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])

        # Merges are tried by falling score.  ``halves`` has the last merge that forms a piece; characters have none.
        self.order = [-1] * len(pieces)
        for place, piece in enumerate(sorted((p for p in self.ids if len(p) > 1), key=lambda p: -model.get_score(self.ids[p]))):
            self.order[self.ids[piece]] = place
        self.halves: dict[int, tuple[int, int]] = {}
        self.joined = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    self.joined[left, right] = i
        for piece in sorted((p for p in self.ids if len(p) > 1), key=len):
            halves = self._last_merge(piece)
            if halves:
                self.halves[self.ids[piece]] = halves
            else:  # merging never gives this piece
                self.order[self.ids[piece]] = -2
        self.spaces = {len(p): i for p, i in self.ids.items() if not p.strip(MARK)}
        self.beginnings = {piece[:n] for piece in self.ids for n in range(len(piece) + 1)}
        self._endings: dict[str, Ending] = {}
        self._words = Remembered(CACHED_WORDS, CACHED_LENGTH)
        self.sizes = [len(p) for p in pieces] + [1]  # the last is for an unknown character

    def ending(self, text: str) -> Ending:
        """The state after ``text``: its longest end that begins a piece."""
        while text not in self.beginnings:
            text = text[1:]
        if text not in self._endings:
            self._endings[text] = Ending(self, text)
        return self._endings[text]

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        parts = [self.ids.get(c, -1) for c in piece]
        while len(parts) > 2:
            merges = [(self.order[self.joined[pair]], at) for at, pair in enumerate(zip(parts, parts[1:]))
                      if pair in self.joined]
            if not merges:
                return None
            at = min(merges)[1]
            parts[at:at + 2] = [self.joined[parts[at], parts[at + 1]]]
        return (parts[0], parts[1]) if tuple(parts) in self.joined else None

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves these two pieces side by side.

        Goes back from the finished pieces through the merges at their common border.
        They don't fit if a merge across the border came before the one undone.
        """
        until = float("inf")
        while True:
            across = self.joined.get((left, right))
            if across is not None and self.order[across] < until:
                return False
            last_left, last_right = self.order[left], self.order[right]
            if last_left < 0 and last_right < 0:
                return True
            if last_left > last_right:
                until, left = last_left, self.halves[left][1]
            else:  # of equal merges the left one comes first
                until, right = last_right + 0.5, self.halves[right][0]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of marked words, as 32-bit integers."""
        found, before = {}, ""
        best, states = [-1], [self.ending("")]  # best[n]: last piece of the first n characters; -1 for an unknown character
        fits, sizes = self.fits, self.sizes
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], states[shared + 1:]
            state = states[shared]
            for end, character in enumerate(word[shared:], shared + 1):
                state = state[character]
                for piece, size, after in state.pieces:
                    left = best[end - size]
                    fit = after.get(left)
                    if fit is None:
                        fit = after[left] = fits(left, piece)
                    if fit:
                        best.append(piece)
                        break
                else:
                    best.append(-1)
                states.append(state)
            path, end = [], len(word)
            while end:
                piece = best[end]
                if piece >= 0:
                    path.append(piece)
                else:
                    path.extend(self.bytes[b] for b in reversed(word[end - 1].encode("utf-8", "replace")))
                end -= sizes[piece]
            path.reverse()
            found[word] = array("i", path).tobytes()
            before = word
        return found

    def _space_run(self, n: int) -> bytes:
        ids = []
        while n:
            size = max(k for k in self.spaces if k <= n)
            ids += [self.spaces[size]] * (n // size)
            n %= size
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as 32-bit integers; the same as the model's own library gives."""
        split = [text.replace(MARK, " ").split(" ") if text else [] for text in texts]
        known = self._words.values(set().union(*split), lambda new: {
            word[1:]: ids for word, ids in self.encode_words(MARK + word for word in new).items()})
        out = []
        for words in split:
            if "" not in words:
                out.append(b"".join(map(known.__getitem__, words)))
                continue
            parts, spaces = [], 0  # empty words are further spaces; a space that joins no letter belongs to their run
            lone = np.int32(self.spaces[1]).tobytes()
            for word in words:
                if not word:
                    spaces += 1
                    continue
                ids = known[word]
                if spaces and ids[:4] == lone:
                    spaces, ids = spaces + 1, ids[4:]
                parts += [self._space_run(spaces), ids]
                spaces = 0
            out.append(b"".join([*parts, self._space_run(spaces)]))
        return out

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def piece_model(path: str) -> PieceModel:
    """The model of a file, loaded once per process."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def encode_pieces(text: Column, model_path: str) -> Column:
    """Piece ids of each whole text; null and empty texts have none."""
    def encode(texts: pa.Array) -> pa.Array:
        model, out, start = piece_model(model_path), [], 0
        values = [t or "" for t in texts.to_pylist()]
        while start < len(values):
            end, size = start, 0
            while end < len(values) and (end == start or size + len(values[end]) <= SLICE_CHARACTERS):
                size += len(values[end])
                end += 1
            out += model.encode(values[start:end])
            start = end
        offsets = np.concatenate(([0], np.cumsum([len(b) // 4 for b in out]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(out), np.int32)))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Texts of piece ids; null ids give null."""
    def decode(column: pa.Array) -> pa.Array:
        model = piece_model(model_path)
        offsets = column.offsets.to_numpy()
        flat = column.values.to_numpy(zero_copy_only=False)
        return pa.array([model.decode(flat[a:b]) for a, b in zip(offsets, offsets[1:])],
                        pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))

    return F.arrow_udf(decode, "string")(ids)

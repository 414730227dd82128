"""How the tokens of two tokenizers line up over the same texts.

Both token sequences of a text cover the same bytes.  Where both end a token and both go
on with one that starts with a space, the text is cut into windows.  A window is known by its token
ids alone and most windows are common words, so each different one is aligned once and remembered.

Two tokens are linked where they end together.  One of them then ends with the other, so
the two vocabularies give a short list of pairs that can occur, whatever the number of
documents.  Links are stored and counted by their number in that list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.memory import Remembered
from docweave.llm.tokens import encoder
from docweave.session import run_folder

SLICE_BYTES = 500_000
ROWS_AT_ONCE = 500
SECOND = 1 << 20  # added to ids of the second tokenizer inside a window's key
_aligners: dict[tuple[str, str], Aligner] = {}


def possible_pairs(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """Sorted keys ``a * SECOND + b`` of all pairs of tokens of which one ends with the other."""
    found, sides = set(), []
    for tokens in (first, second):
        by_text: dict[bytes, list[int]] = {}
        for i, token in enumerate(tokens):
            if token:
                by_text.setdefault(token, []).append(i)
        sides.append(by_text)
    for swapped, (longer, shorter) in enumerate((sides, sides[::-1])):
        for text, ids in longer.items():
            for start in range(len(text)):
                for other in shorter.get(text[start:], ()):
                    found.update(other * SECOND + i if swapped else i * SECOND + other for i in ids)
    return np.array(sorted(found), np.int64)


def piece_bytes(model, piece: int) -> bytes:
    """The bytes that a piece stands for."""
    if model.is_byte(piece):
        return bytes([int(model.id_to_piece(piece)[3:5], 16)])
    if model.is_control(piece) or model.is_unknown(piece):
        return b""
    return model.id_to_piece(piece).replace("▁", " ").encode()


def _interleaved(first: np.ndarray, second: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Runs of both arrays in turn; ``a`` and ``b`` have the bounds of the runs."""
    joined = np.empty(len(first) + len(second), np.int32)
    joined[np.arange(len(first)) + np.repeat(b[:-1], np.diff(a))] = first
    joined[np.arange(len(second)) + np.repeat(a[1:], np.diff(b))] = second
    return joined


class Aligner:
    """Aligns the tokens of a byte-level vocabulary with those of a piece model."""

    def __init__(self, ranks_path: str, model_path: str):
        import sentencepiece

        self.encoder = encoder(ranks_path)
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.tokens = self.encoder.tokens, [piece_bytes(self.model, i) for i in range(self.model.get_piece_size())]
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in self.tokens]
        self.spaced = [np.array([t.startswith(b" ") for t in tokens]) for tokens in self.tokens]
        self.pairs = possible_pairs(*self.tokens)
        # How a token is written: first those of the first side, with and without more of them in their group, then the second's.
        self.written = [b"%d%s" % (i, end) for tokens, ends in zip(self.tokens, ((b",", b"|"), (b",", b";")))
                        for i in range(len(tokens)) for end in ends]
        self.written_length = np.array([len(w) for w in self.written])
        self.windows = Remembered(most=100_000, longest=256)

    def _align(self, keys: list[bytes]) -> dict[bytes, tuple[bytes, bytes]]:
        """Each window's groups as text and its links as 32-bit numbers."""
        if not keys:
            return {}
        ids = np.frombuffer(b"".join(keys), np.int32)
        window = np.repeat(np.arange(len(keys)), [len(key) // 4 for key in keys])
        on_second = ids >= SECOND
        first, second = ids[~on_second], ids[on_second] - SECOND
        ends = [np.cumsum(n[side]) for n, side in zip(self.lengths, (first, second))]
        shared = [np.zeros(int(ends[0][-1]) + 1, bool) for _ in ends]
        for flags, end in zip(shared, ends[::-1]):
            flags[end] = True
        last = [flags[end] for flags, end in zip(shared, ends)]  # tokens that end where one of the other side ends
        links = np.searchsorted(self.pairs, first[last[0]].astype(np.int64) * SECOND + second[last[1]]).astype(np.int32)

        a, b = (np.append(0, np.flatnonzero(flags) + 1) for flags in last)  # where groups begin
        order = _interleaved(2 * first + last[0], 2 * (second + len(self.tokens[0])) + last[1], a, b)
        text = b"".join(map(self.written.__getitem__, order.tolist()))
        text_ends = np.cumsum(np.bincount(window, self.written_length[order], len(keys)).astype(np.int64)).tolist()
        link_ends = (4 * np.cumsum(np.bincount(window[~on_second][last[0]], minlength=len(keys)))).tolist()
        links = links.tobytes()
        return {key: (text[i:j], links[k:n]) for key, i, j, k, n in zip(
            keys, [0, *text_ends], text_ends, [0, *link_ends], link_ends)}

    def _keys(self, first: np.ndarray, second: np.ndarray, text_starts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """Keys of the windows of consecutive texts, and the first window of each text."""
        sides = []
        anchors = np.zeros(int(text_starts[-1]) + 1, np.int8)
        for ids, n, spaced in zip((first, second), self.lengths, self.spaced):
            ends = np.cumsum(n[ids])
            starts = ends - n[ids]
            anchors[starts[spaced[ids]]] += 1
            sides.append(starts)
        anchors[text_starts] = 2
        at = np.flatnonzero(anchors == 2)
        a, b = (np.searchsorted(starts, at) for starts in sides)
        data, bounds = _interleaved(first, second + SECOND, a, b).tobytes(), (4 * (a + b)).tolist()
        return [data[i:j] for i, j in zip(bounds, bounds[1:])], np.searchsorted(at, text_starts)

    def align(self, texts: list[str]) -> list[tuple[int, int, bytes, str]]:
        """For each text: its number of tokens on both sides, its links as 32-bit numbers, and a digest of its groups."""
        out = [(0, 0, b"", "")] * len(texts)
        rows, sizes, sides = [], [0], ([], [])
        for i, text in enumerate(texts):
            marked = " " + text
            ids = self.encoder.encode(marked), self.model.encode(text)
            data = marked.encode()
            if text and all(b"".join(map(tokens.__getitem__, side)) == data for tokens, side in zip(self.tokens, ids)):
                rows.append(i)
                sizes.append(len(data))
                for side, own in zip(sides, ids):
                    side.append(np.array(own, np.int32))
        if not rows:
            return out
        keys, first_window = self._keys(*map(np.concatenate, sides), np.cumsum(sizes))
        windows = self.windows.values(set(keys), self._align)
        windows = list(map(windows.__getitem__, keys))
        for i, first, second, begin, end in zip(rows, *sides, first_window, first_window[1:]):
            groups, links = zip(*windows[begin:end])
            out[i] = len(first), len(second), b"".join(links), hashlib.sha256(b"".join(groups)[:-1]).hexdigest()
        return out


def aligner(ranks_path: str, model_path: str) -> Aligner:
    """The aligner of two vocabularies, made once per process."""
    key = ranks_path, model_path
    if key not in _aligners:
        _aligners[key] = Aligner(*key)
    return _aligners[key]


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """Runs of texts with a bounded number of bytes, or one longer text; null counts as empty."""
    ends, start = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()), 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield texts.slice(start, end - start).fill_null("").to_pylist()
        start = end


def _aligned(ranks_path: str, model_path: str):
    def run(batches):
        for batch in batches:
            at = 0
            for texts in _slices(batch.column("text")):
                rows = aligner(ranks_path, model_path).align(texts)
                offsets = np.cumsum([0, *(len(r[2]) // 4 for r in rows)]).astype(np.int32)
                links = np.frombuffer(b"".join(r[2] for r in rows), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(texts)), pa.array([r[0] for r in rows], pa.int64()),
                     pa.array([r[1] for r in rows], pa.int64()), pa.ListArray.from_arrays(offsets, links),
                     pa.array([r[3] for r in rows], pa.string())],
                    names=["id", "n_a", "n_b", "links", "groups_sha256"])
                at += len(texts)
    return run


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time: the arrays made of their links take several times as much memory as the links."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _counted(n_pairs: int):
    """How often each pair is linked in the rows of one task."""
    def run(batches):
        counts = np.zeros(n_pairs, np.int64)
        for batch in _parts(batches):
            counts += np.bincount(batch.column("links").flatten().to_numpy(), minlength=n_pairs)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], names=["pair", "n"])
    return run


def _weighed(counts: np.ndarray, best: np.ndarray):
    """Links that are the most frequent of their second token, and the sum of all links' counts."""
    def run(batches):
        for batch in _parts(batches):
            links = batch.column("links")
            flat = links.flatten().to_numpy()
            bounds = np.concatenate(([0], np.cumsum(links.value_lengths().to_numpy())))
            sums = [np.concatenate(([0], np.cumsum(values[flat], dtype=np.int64))) for values in (best, counts)]
            n_best, count_sum = (np.diff(s[bounds]) for s in sums)
            n_links = np.diff(bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_a"), batch.column("n_b"), pa.array(n_links), pa.array(n_links),
                 pa.array(n_best), pa.array(count_sum), batch.column("groups_sha256")],
                names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
    return run


def align_tokenizers(documents: DataFrame, ranks_path: str, model_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """How the tokens of each whole text line up: one row per document, with its id first.

    ``n_a`` and ``n_b`` count the tokens of the byte-level vocabulary, which gets the text
    after a space, and of the piece model, which adds that space itself.  ``n_groups`` counts
    the shortest runs of tokens that cover the same bytes on both sides; each ends with one link,
    so ``n_links`` is equal.  ``n_best`` counts the links that are the most frequent one of their
    ``b`` token in all documents, ties included, and ``count_sum`` adds up how frequent each link
    is.  ``groups_sha256`` digests all groups, as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that the tokens of either side don't give back (the
    piece model turns U+2581 into a space), have no tokens: zeros and an empty digest.
    Repeated rows and null ids are handled like any other row.
    """
    spark, kind = documents.sparkSession, documents.schema[id_column].dataType.simpleString()
    path = run_folder(spark, "token-alignment")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts.mapInArrow(_aligned(ranks_path, model_path),
                     f"id {kind}, n_a long, n_b long, links array<int>, groups_sha256 string").write.parquet(path)
    aligned = spark.read.parquet(path)

    pairs = aligner(ranks_path, model_path).pairs
    counts = np.zeros(len(pairs), np.int64)
    found = (aligned.select("links").mapInArrow(_counted(len(pairs)), "pair int, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())  # at most one row for each possible pair
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    highest = np.zeros(SECOND, np.int64)
    np.maximum.at(highest, pairs % SECOND, counts)
    return aligned.mapInArrow(_weighed(counts, counts == highest[pairs % SECOND]), (
        f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )).withColumnRenamed("id", id_column)

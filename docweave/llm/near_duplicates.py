"""Near-duplicate documents: links between texts that share most of their word shingles.

1. Each text's set of distinct word shingles gets a signature of ``CHUNKS * SYMBOLS``
   MinHash values, each cut to 16 bits.
2. Multi-index Hamming join: signatures are split into chunks.  By the pigeonhole
   principle two signatures that differ in at most ``2 * CHUNKS - 1`` symbols have a
   chunk with at most one error, so each chunk is looked up once for every position
   that may hold the error.  Two sets at the similarity threshold of 0.8 share such a
   chunk but for a chance of about one in 70,000.
3. Texts that meet in a lookup form families, found as connected components.  Every
   possible link lies inside one family, and families are small next to the corpus.
4. Inside a family all full sets are compared exactly.  A large family is compared
   in blocks by many tasks.

Equal sets are settled first by one aggregate, so any number of copies costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.components import connected_components, family_blocks
from docweave.llm.words import mix, slices
from docweave.session import ensure_checkpoint_dir

CHUNKS, SYMBOLS = 13, 7
# Shingles of a family that one task compares with as many others.
BLOCK_SHINGLES = 400_000
_FACTORS = np.random.default_rng(5).integers(0, 2**63, CHUNKS * SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Distinct shingle hashes of each text, by slices of rows; fewer words than ``width`` make one shingle."""
    for start, end, words in slices(texts, lower=True):
        hashes = words.hashes()
        shingles, first = words.windows(hashes, width)
        sets = []
        for i in range(end - start):
            found = shingles[first[i]:first[i + 1]]
            if not len(found) and words.counts[i]:
                short = hashes[words.first[i]:words.first[i + 1]]
                found = np.array([int(short[0]) ^ sum(int(h) * (j + 3) for j, h in enumerate(short[1:]))
                                  & (2**64 - 1)], np.uint64)
            sets.append(np.unique(found))
        yield start, sets


def _signatures(width: int):
    def run(batches):
        for batch in batches:
            for start, sets in _shingle_sets(batch.column("text"), width):
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                symbols = np.zeros((len(sets), len(_FACTORS)), np.uint16)
                digests = np.zeros((2, len(sets)), np.uint64)
                if len(full):
                    flat, at = np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes)[:-1]))[full]
                    for k, factor in enumerate(_FACTORS):
                        symbols[full, k] = np.minimum.reduceat(flat * factor, at).astype(np.uint16)
                    digests[0, full] = np.add.reduceat(flat, at)
                    digests[1, full] = np.add.reduceat(mix(flat * _FACTORS[0]), at)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(start, len(sets)), pa.array(sizes, pa.int64()),
                    pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                    pa.array([s.tobytes() for s in symbols], pa.binary())],
                    names=["id", "n_shingles", "set_a", "set_b", "signature"])
    return run


def _lookups(batches):
    """A row for each chunk of a signature and each position in it that may differ."""
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
        symbols = symbols.reshape(n, CHUNKS, SYMBOLS).astype(np.uint64)
        keys = np.zeros((n, CHUNKS, SYMBOLS), np.uint64)
        for error in range(SYMBOLS):
            key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(SYMBOLS) + np.uint64(error)
            key = np.broadcast_to(key, (n, CHUNKS))
            for position in range(SYMBOLS):
                if position != error:
                    key = mix(key * np.uint64(65_537) + symbols[:, :, position] + np.uint64(1))
            keys[:, :, error] = key
        ids = np.repeat(batch.column("id").to_numpy(zero_copy_only=False), CHUNKS * SYMBOLS)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], names=["key", "id"])


def similar_sets(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set in ``left``, the sets in ``right`` with a Jaccard similarity of ``percent`` or more."""
    sizes = np.array([len(s) for s in right])
    elements, owners = np.concatenate(right), np.repeat(np.arange(len(right)), sizes)
    order = np.argsort(elements, kind="stable")
    elements, owners = elements[order], owners[order]
    for i, own in enumerate(left):
        begin, end = np.searchsorted(elements, own, "left"), np.searchsorted(elements, own, "right")
        counts = end - begin
        at = np.arange(counts.sum()) + np.repeat(begin - (np.cumsum(counts) - counts), counts)
        shared = np.bincount(owners[at], minlength=len(right))
        yield i, np.flatnonzero((100 * shared >= percent * (len(own) + sizes - shared)) & (shared > 0))


class Roots:
    """Union-find over the rows of one block; the smallest row of a component is its root."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.root(x), self.root(y)
        self.parent[max(x, y)] = min(x, y)


def _linked(width: int, percent: int):
    """Links inside one block of a family, as edges to the smallest text of each linked set of texts."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("id").combine_chunks()
        ids = block["id"].to_numpy()
        sets = [s for _, part in _shingle_sets(block["text"], width) for s in part]
        own, low, high = (block[c].to_numpy() for c in ("part", "low", "high"))
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        roots = Roots(len(ids))
        if len(left) and len(right):
            for i, found in similar_sets([sets[i] for i in left], [sets[i] for i in right], percent):
                for j in found:
                    roots.join(int(left[i]), int(right[j]))
        ends = np.array([roots.root(i) for i in range(len(ids))])
        linked = np.flatnonzero(ends != np.arange(len(ids)))
        return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[ends[linked]], pa.int64())})
    return run


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for each document.

    ``component_id`` is the smallest id that links reach from the document, itself
    included; ``kept`` marks the document that has it.  A link joins two documents
    whose sets of ``shingle_words``-word shingles have a Jaccard similarity of
    ``percent`` hundredths or more, A-Z compared as a-z.  A text with fewer words has
    its whole word sequence as its only shingle.  Null, empty and blank texts have
    none and link with nothing.  A row without an id is returned unlinked, with a
    null component, and kept.  Rows that repeat an id count as one document with
    the links of all of them.  The signatures are made for similarities of 80 hundredths or
    more; a smaller ``percent`` is refused, since links would be missed.
    """
    if percent < 80:
        raise ValueError("percent must be at least 80")
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = texts.mapInArrow(_signatures(shingle_words),
                              "id long, n_shingles long, set_a long, set_b long, signature binary").checkpoint()
    with_set = signed.where("id is not null and n_shingles > 0")

    # Of equal sets, the smallest id stands for all.
    equal = with_set.groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("first_id"))
    joined = with_set.join(equal, ["set_a", "set_b", "n_shingles"])
    first = joined.where("id = first_id").select("id", "signature", "n_shingles")

    lookups = first.mapInArrow(_lookups, "key long, id long")
    placed = family_blocks(lookups, first.select("id", F.col("n_shingles").alias("weight")), BLOCK_SHINGLES)
    links = (texts.join(placed, "id").groupBy("family", "low", "high")
             .applyInArrow(_linked(shingle_words, percent), "a long, b long"))
    copies = joined.where("id > first_id").select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    component = connected_components(links.union(copies))

    # One row for each id on the right, so rows that repeat an id come back as often as they went in.
    result = signed.join(component, signed["id"] == component["node"], "left")
    component_id = F.coalesce("component", "id")
    return result.select(F.col("id").alias(id_column), "n_shingles", component_id.alias("component_id"),
                         F.coalesce(component_id == F.col("id"), F.lit(True)).alias("kept"))

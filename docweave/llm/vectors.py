"""Near-duplicate vectors by cosine similarity.

Pivot-permutation index: some vectors serve as reference points, and each vector is
described by its ``NEAREST`` pivots.  Inverted lists hold the vectors under every combination of
``SHARED`` of these, so two vectors meet in a list exactly when they have that many nearest pivots in
common.  Pivots grow with the square root of the number of vectors, which keeps the lists
short.  Each length of vector has its own pivots and lists, and labels never share a list.

Only vectors that meet in a list are compared, by cosine in double precision.  A pair that meets in
several lists counts in one of them, that of its first shared pivots.  Long lists are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.components import connected_components
from docweave.session import ensure_checkpoint_dir

PIVOTS = 16_384  # reference points of each length at most; they are taken from its vectors by the hash of their id
NEAREST, SHARED = 5, 2
LEAST_THRESHOLD = 0.95  # below, nearby vectors have too few pivots in common
BLOCK_VECTORS = 2000
SMALL_LIST = 64
USABLE = """vector is not null and label is not null and size(vector) > 0
    and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))
    and exists(vector, x -> x <> 0)"""


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of tiny and huge values finite
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, ascending."""
    n = min(NEAREST, len(pivots))
    return np.sort(np.argpartition(-(vectors @ pivots.T), n - 1, axis=1)[:, :n], axis=1)


def _pivots(equal: DataFrame) -> dict[int, np.ndarray]:
    """Pivots of each length: twice the square root of its number of vectors."""
    counts = equal.groupBy("n").count().withColumn("pivots", F.least(F.ceil(2 * F.sqrt("count")), F.lit(PIVOTS)))
    place = F.col("hash").cast("double") / 2.0**64 + 0.5  # even between 0 and 1
    sample = (equal.select("n", F.xxhash64("id").alias("hash"), "id", "vector").join(F.broadcast(counts), "n")
              .where(place * F.col("count") < F.col("pivots") + 6 * F.sqrt("pivots")).drop("count").toArrow())
    sample = sample.sort_by([("hash", "ascending"), ("id", "ascending")])
    lengths, most = sample["n"].to_numpy(), sample["pivots"].to_numpy()
    chosen = {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}
    return {n: _matrix(sample["vector"].take(pa.array(rows[:most[rows[0]]]))) for n, rows in chosen.items()}


def _described(pivots: dict[int, np.ndarray]):
    """The nearest pivots of each vector, and its lists: a combination of pivots is one number."""
    def run(batches):
        for batch in batches:
            lengths = batch.column("n").to_numpy()
            for n in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == n)))
                # A length whose sample came out empty has one pivot, so all its vectors meet.
                nearest = nearest_pivots(_matrix(part.column("vector")), pivots.get(int(n), np.zeros((1, n))))
                chosen = list(combinations(range(nearest.shape[1]), min(SHARED, nearest.shape[1])))
                lists = np.stack([nearest[:, c[0]] * PIVOTS + nearest[:, c[-1]] for c in chosen], axis=1)
                columns = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel().astype(np.int64)), x.shape[1]).cast(
                    pa.list_(pa.int64())) for x in (nearest, lists)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names=["id", "nearest", "lists"])
    return run


def _counts_elsewhere(nearest: np.ndarray, i: np.ndarray, j: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which pairs share a pivot before the last one of their list, besides its first: they count in another list."""
    first, last = np.divmod(keys, PIVOTS)
    elsewhere = np.zeros(len(i), bool)
    for a in nearest[i].T:
        earlier = (a < last) & (a != first)
        for b in nearest[j].T:
            elsewhere |= earlier & (a == b)
    return elsewhere


def _close_pairs(vectors: np.ndarray, sizes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with a cosine of ``threshold`` or more inside consecutive runs of rows."""
    starts = np.cumsum(sizes) - sizes
    for start, size in zip(starts[sizes > SMALL_LIST], sizes[sizes > SMALL_LIST]):
        own = vectors[start:start + size]
        i, j = np.nonzero(np.triu(own @ own.T >= threshold, 1))
        yield i + start, j + start
    # Small lists go together: each row with the one after it, then with the second after it, and so on.
    end = np.repeat(np.where(sizes > SMALL_LIST, 0, starts + sizes), sizes)
    i = np.arange(len(vectors))
    for step in range(1, SMALL_LIST):
        i = i[i + step < end[i]]
        if not len(i):
            break
        close = i[np.einsum("ij,ij->i", vectors[i], vectors[i + step]) >= threshold]
        yield close, close + step


def _compare(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links of each vector inside its blocks, and the smallest vector of the block that they reach.

    ``rows`` holds whole blocks of vectors of one length, each sorted by id.
    """
    rows = rows.combine_chunks()
    ids, copies, part, low, high, lists, block = (
        rows[c].to_numpy() for c in ("id", "copies", "part", "low", "high", "list", "block"))
    nearest = rows["nearest"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    bounds = np.append(np.flatnonzero(np.diff(block, prepend=block[0] - 1)), len(ids))
    root, links, pairs = np.arange(len(ids)), np.zeros(len(ids), np.int64), []
    for i, j in _close_pairs(_matrix(rows["vector"]), np.diff(bounds), threshold):
        meant = ((part[i] == low[i]) & (part[j] == high[i])) | ((part[i] == high[i]) & (part[j] == low[i]))
        meant &= ~_counts_elsewhere(nearest, i, j, lists[i])
        i, j = i[meant], j[meant]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        pairs.append((i, j))
    i, j = (np.concatenate([p[side] for p in pairs] or [root[:0]]) for side in (0, 1))
    while (root[i] != root[j]).any():
        least = np.minimum(root[i], root[j])
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
    found = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found]), pa.array(ids[root[found]])],
                                      names=["id", "links", "least"])


def _verified(threshold: float):
    """Compares block after block of a sorted partition; the last block of a batch may go on in the next one."""
    def run(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            block, n = rows["block"].to_numpy(), rows["n"].to_numpy()
            cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(n) != 0)) + 1
            if len(cuts):
                lengths = [0, *(np.flatnonzero(np.diff(n[:cuts[-1]])) + 1), cuts[-1]]
                for start, end in zip(lengths, lengths[1:]):
                    yield _compare(rows.slice(start, end - start), threshold)
                rows = rows.slice(cuts[-1])
            held = rows if len(rows) else None
        if held is not None:
            yield _compare(held, threshold)
    return run


def _meetings(described: DataFrame) -> DataFrame:
    """Each vector once for each block of each of its lists; lists with one vector are left out."""
    key = ["label", "n", "list"]
    entries = described.select("id", "label", "n", F.explode("lists").alias("list"))
    parts = entries.groupBy(*key).count().where(F.col("count") > 1).select(*key, F.ceil(F.col("count") / BLOCK_VECTORS).alias("parts"))
    return (entries.join(parts, key).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select("id", "list", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", threshold: float = 0.98) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for each vector.

    A link joins two vectors with the same label and a cosine of ``threshold`` or more;
    ``n_links`` counts a vector's own links, ``component_id`` is the smallest id that
    links reach, itself included, and ``kept`` marks the vector that has it.  Vectors
    that are null, empty or all zero, hold null or non-finite values, or have no label
    link with nothing; vectors of different lengths don't link.  A row without an id is
    returned unlinked and kept.  Every link found is exact; two vectors at a cosine of 0.98
    meet in a list in over 99 of 100 cases.  Thresholds below 0.95 are refused, since more links would be missed.
    """
    if threshold < LEAST_THRESHOLD:
        raise ValueError(f"threshold must be at least {LEAST_THRESHOLD}")
    ensure_checkpoint_dir(vectors.sparkSession)
    single = vectors.schema[vector_column].dataType.simpleString() == "array<float>"
    stored = "array<float>" if single else "array<double>"
    given = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                           F.col(vector_column).cast(stored).alias("vector"))
    usable = given.where(USABLE).where("id is not null")

    # Of equal vectors with one label, the smallest id stands for all.
    equal = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("id").alias("copies"))
    equal = equal.withColumn("n", F.size("vector")).checkpoint()

    pivots = equal.select("id", "vector", "n").mapInArrow(_described(_pivots(equal)), "id long, nearest array<long>, lists array<long>")
    described = equal.join(pivots, "id").checkpoint()
    block = ["n", "label", "list", "low", "high"]
    met = (described.drop("lists").join(_meetings(described), "id").repartition(*block).sortWithinPartitions(*block, "id")
           .withColumn("block", F.xxhash64(*block)))
    verified = met.mapInArrow(_verified(threshold), "id long, links long, least long").checkpoint()

    copies = (usable.join(equal.where("copies > 1").withColumnRenamed("id", "first_id"), ["label", "vector"])
              .select("id", "first_id", "copies"))
    edges = verified.select(F.col("id").alias("a"), F.col("least").alias("b")).union(copies.select("id", "first_id"))
    component = connected_components(edges)
    links = verified.groupBy("id").agg(F.sum("links").alias("links"))
    of_copies = (copies.join(links.withColumnRenamed("id", "first_id"), "first_id", "left")
                 .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    links = links.unionByName(of_copies).groupBy("id").agg(F.max("links").alias("links"))
    component_id = F.coalesce("component", "id")
    return (given.select("id").join(links, "id", "left")
            .join(component.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"),
                    component_id.alias("component_id"),
                    F.coalesce(component_id == F.col("id"), F.lit(True)).alias("kept")))

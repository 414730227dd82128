"""Ranked lexical search: the best documents for each of a set of queries.

One pass over the texts keeps, for each document, its length and how often it holds each
term of the queries.  A second pass turns blocks of documents into inverted lists and
answers every query block by block, in two ways at once:

1. Term at a time: short lists are summed into accumulators.
2. Document at a time: these accumulators then count as one more list, whose bound is its
   largest sum.  Lists are ordered by bound.  Only documents of the lists that can lift a document into the
   best ones are candidates; the other, mostly long lists are only looked up for candidates, as long
   as what they could add still matters.

A task carries each query's best documents from block to block, so later blocks skip more.
Tasks return at most ``top`` documents for each query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.words import slices
from docweave.session import run_folder

BLOCK_DOCUMENTS, BLOCK_POSTINGS = 16_384, 2_000_000
SHORT = 16  # lists that hold less than this part of a block's documents are short
QUERY_TERMS = 1_000_000  # terms of the queries that are answered in one pass over the documents
NO_ID = 2**63 - 1  # stands for a missing id while ranking, after all others
# A term is a maximal run of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_TERMS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _terms(batches):
    """How often each query row holds each term."""
    for batch in batches:
        for start, end, words in slices(batch.column("text"), lower=True, separators=BETWEEN_TERMS):
            rows = np.repeat(np.arange(start, end), words.counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("query").take(pa.array(rows)), pa.array(words.hashes().view(np.int64))], names=["query", "term"])


def _postings(vocabulary: np.ndarray):
    """Each document's number of terms, and its terms from the sorted ``vocabulary`` with their counts."""
    def run(batches):
        for batch in batches:
            for start, end, words in slices(batch.column("text"), lower=True, separators=BETWEEN_TERMS):
                hashes, n = words.hashes(), end - start
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == hashes)
                owner = np.repeat(np.arange(n), words.counts)[known]
                keys, times = np.unique(owner * len(vocabulary) + at[known], return_counts=True)
                offsets = np.searchsorted(keys, np.arange(n + 1) * len(vocabulary)).astype(np.int32)
                terms = (keys % len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, n), pa.array(words.counts, pa.int64()),
                     pa.ListArray.from_arrays(offsets, terms), pa.ListArray.from_arrays(offsets, times.astype(np.int32))],
                    names=["id", "n", "terms", "times"])
    return run


def _holding(n_terms: int):
    """In how many documents of one task each term occurs."""
    def run(batches):
        counts = np.zeros(n_terms, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], names=["term", "n"])
    return run


class Lists:
    """Inverted lists of a block of documents: for each term, its documents in order and what it adds to them."""

    def __init__(self, block: pa.Table, n_documents: int, n_terms: int):
        self.ids = pc.fill_null(block["id"], NO_ID).to_numpy()
        terms = block["terms"].combine_chunks()
        owner = np.repeat(np.arange(len(block)), terms.value_lengths().to_numpy())
        times = block["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        terms = terms.flatten().to_numpy()
        length = 100 - 25 + 25 * block["n"].to_numpy() * n_documents // max(n_terms, 1)
        adds = 1_000_000_000 * times // (1000 * times + 12 * length[owner])
        order = np.argsort(terms, kind="stable")
        self.documents, self.adds = owner[order], adds[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.bounds = np.append(starts, len(terms))
        self.most = np.maximum.reduceat(self.adds, starts) if len(starts) else starts

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the block that reach a score of ``least``, and their scores."""
        at = np.searchsorted(self.terms, terms)
        held = np.flatnonzero(self.terms[np.minimum(at, len(self.terms) - 1)] == terms) if len(self.terms) else []
        lists, sums = [], np.zeros(len(self.ids), np.int64)
        for i, weight in zip(at[held], weights[held]):
            own = slice(self.bounds[i], self.bounds[i + 1])
            if (own.stop - own.start) * SHORT < len(sums):
                sums[self.documents[own]] += weight * self.adds[own]
            else:
                lists.append((int(weight * self.most[i]), own, weight))

        lists.append((int(sums.max(initial=0)), None, 0))  # the accumulators
        lists.sort(key=lambda x: x[0])
        beneath, skipped = 0, 0  # documents only in lists with the smallest bounds can't reach the least score
        while skipped < len(lists) and beneath + lists[skipped][0] < least:
            beneath += lists[skipped][0]
            skipped += 1
        scores = np.zeros(len(sums), np.int64)
        for _, own, weight in lists[skipped:]:
            if own is None:
                scores += sums
            else:
                scores[self.documents[own]] += weight * self.adds[own]
        found = np.flatnonzero(scores)
        scores = scores[found]
        for bound, own, weight in reversed(lists[:skipped]):
            able = scores + beneath >= least
            found, scores = found[able], scores[able]
            if own is None:
                scores = scores + sums[found]
            elif len(found):
                place = np.minimum(np.searchsorted(self.documents[own], found), own.stop - own.start - 1) + own.start
                scores = scores + np.where(self.documents[place] == found, weight * self.adds[place], 0)
            beneath -= bound
        able = scores >= least
        return found[able], scores[able]


def _blocks(batches):
    """Runs of documents with a bounded number of postings."""
    held, postings = [], 0
    for batch in batches:
        ends = np.cumsum(batch.column("terms").value_lengths().to_numpy())
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = int(np.searchsorted(ends, before + BLOCK_POSTINGS - postings, side="right"))
            end = max(min(end, start + BLOCK_DOCUMENTS - sum(map(len, held))), start + 1)
            held.append(batch.slice(start, end - start))
            postings += int(ends[end - 1] - before)
            start = end
            if start < len(batch) or sum(map(len, held)) >= BLOCK_DOCUMENTS:
                yield pa.Table.from_batches(held)
                held, postings = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _best(queries: list[tuple[np.ndarray, np.ndarray]], names: pa.Array, n_documents: int, n_terms: int, top: int):
    """The best documents of one task for each query."""
    def run(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for block in _blocks(batches):
            lists = Lists(block, n_documents, n_terms)
            for i, (terms, weights) in enumerate(queries):
                ids, scores = best[i]
                found, new = lists.search(terms, weights, int(scores[-1]) if len(scores) == top else 1)
                if len(found):
                    ids, scores = np.append(ids, lists.ids[found]), np.append(scores, new)
                    order = np.lexsort((ids, -scores))[:top]
                    best[i] = ids[order], scores[order]
        rows = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in best])
        if len(rows):
            yield pa.RecordBatch.from_arrays([names.take(pa.array(rows)), *(pa.array(np.concatenate(c)) for c in zip(*best))],
                                             names=["query", "id", "score"])
    return run


def _answers(documents: DataFrame, asked: pa.Table, top: int) -> DataFrame:
    """``asked`` has the terms of some queries, with their counts."""
    spark = documents.sparkSession
    vocabulary = np.unique(asked["term"].to_numpy().view(np.uint64))
    path = run_folder(spark, "ranked-search")
    documents.mapInArrow(_postings(vocabulary), "id long, n long, terms array<int>, times array<int>").write.parquet(path)
    postings = spark.read.parquet(path)
    totals = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = (postings.select("terms").mapInArrow(_holding(len(vocabulary)), "term int, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toArrow())  # at most one row for each term of the queries
    holding = np.zeros(len(vocabulary), np.int64)
    holding[held["term"].to_numpy()] = held["n"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    asked = asked.sort_by("query").combine_chunks()
    names = asked["query"].combine_chunks()
    terms = np.searchsorted(vocabulary, asked["term"].to_numpy().view(np.uint64))
    amounts = weights[terms] * asked["times"].to_numpy()
    encoded = names.dictionary_encode(null_encoding="encode")
    starts = np.flatnonzero(np.diff(encoded.indices.to_numpy(), prepend=-1))
    queries = [(terms[a:b], amounts[a:b]) for a, b in zip(starts, [*starts[1:], len(terms)])]
    kind = documents.sparkSession.createDataFrame(asked.slice(0, 0)).schema["query"].dataType.simpleString()
    return postings.mapInArrow(_best(queries, names.take(pa.array(starts)), *totals, top),
                               f"query {kind}, id long, score long")


def ranked_search(documents: DataFrame, queries: DataFrame, top: int = 20, id_column: str = "doc_id",
                  text_column: str = "text", query_id_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """``(query id, rank, id, score)``: the ``top`` documents with the highest scores above 0 for each query.

    A term weighs more the fewer documents hold it; a document scores more the more often
    it holds the term and the fewer terms it has.  Scores are whole numbers, so equal ones are equal
    everywhere; they go by ascending document id, missing ids last.  A term counts as often as its query holds it.

    Null, empty and termless texts match nothing and count for no average.  Rows that repeat a
    document id are documents of their own.  Query rows with the same id make up one query;
    of equal ones one counts.  Terms are compared by 64-bit hashes.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_id_column).alias("query"), F.col(query_text_column).alias("text")).distinct()
    kind = asked.schema["query"].dataType.simpleString()
    asked = (asked.mapInArrow(_terms, f"query {kind}, term long")
             .groupBy("query", "term").agg(F.count("term").alias("times")).checkpoint())
    passes = max(1, -(-asked.count() // QUERY_TERMS))
    found = None
    for i in range(passes):
        own = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == i).toArrow()
        if len(own):
            answers = _answers(texts, own, top)
            found = answers if found is None else found.union(answers)
    if found is None:
        found = documents.sparkSession.createDataFrame([], f"query {kind}, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(F.col("query").alias(query_id_column), "rank", F.nullif("id", F.lit(NO_ID)).alias(id_column), "score"))

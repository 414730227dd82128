"""Exact search for the largest inner products.

Vectors are sorted by falling length and cut into blocks.  By the Cauchy-Schwarz inequality
no inner product exceeds the product of the lengths, so a query needs only the blocks whose
longest vector can still reach its best scores so far; the first block gives these scores.

Inside a block all vectors are rotated by its singular vectors, which moves most of their
length into the first components.  The inner product of these plus the product of the
remaining lengths bounds the whole one; only pairs whose bound reaches the query's best
scores are computed in full, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.operators.positions import with_row_number

BLOCK_BYTES = 8_000_000  # of the vectors in a block
QUERIES = 4096  # that one task compares with a block, about
STEP_CELLS = 2_000_000  # inner products looked at together
LEAST = -2**63
PAIR = ["n", "block", "part"]


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, size)


def _split_lengths(rotated: np.ndarray, first: int) -> np.ndarray:
    return np.sqrt((rotated[:, first:] ** 2).sum(axis=1))


def best_products(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, numbers: np.ndarray,
                  least: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and score of the best pairs of each query, at most ``top``.

    ``vectors`` come by falling length; ``numbers`` tells rows apart, and ``own`` has the
    query's own, which is left out.  Scores below ``least`` are not looked for.
    """
    least = least.copy()
    held = [np.zeros(0, np.int64)] * 3
    exact = np.abs(queries).max(initial=0).astype(float) * np.abs(vectors).max(initial=0) * vectors.shape[1] < 2**53
    kind = np.float64 if exact else np.int64  # doubles hold these whole numbers exactly
    wide, far = queries.astype(np.float64), vectors.astype(np.float64)
    _, _, axes = np.linalg.svd(far, full_matrices=False)
    q, x = wide @ axes.T, far @ axes.T
    first = max(1, len(axes) // 4)
    q_rest, x_rest = _split_lengths(q, first), _split_lengths(x, first)
    # Rounding may lower a bound a little; lengths of whole queries allow for that.
    slack = 1e-9 * np.sqrt((wide ** 2).sum(axis=1))
    lengths = np.sqrt((far ** 2).sum(axis=1))
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    step = max(top, STEP_CELLS // max(len(queries), 1))
    for start in range(0, len(vectors), step):
        part = slice(start, start + step)
        bounds = q[:, :first] @ x[part, :first].T + np.outer(q_rest, x_rest[part]) + np.outer(slack, lengths[part] + 1)
        able = bounds >= least[:, None]
        rows, columns = np.flatnonzero(able.any(axis=1)), np.flatnonzero(able.any(axis=0)) + start
        if not len(rows):
            continue
        scores = (queries[rows] @ vectors[columns].T).astype(np.int64)
        scores[own[rows][:, None] == numbers[columns]] = LEAST
        if len(columns) >= top:
            least[rows] = np.maximum(least[rows], np.partition(scores, len(columns) - top, axis=1)[:, -top])
        i, j = np.nonzero((scores >= least[rows][:, None]) & (scores > LEAST))
        held = [np.append(a, b) for a, b in zip(held, (rows[i], columns[j], scores[i, j]))]
        order = np.lexsort((ids[held[1]], -held[2], held[0]))
        held = [h[order] for h in held]
        place = np.arange(len(order)) - np.searchsorted(held[0], held[0])
        held = [h[place < top] for h in held]
        last = np.flatnonzero(place[place < top] == top - 1)
        least[held[0][last]] = np.maximum(least[held[0][last]], held[2][last])
    return held[0], held[1], held[2]


def _compared(top: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows = columns = scores = np.zeros(0, np.int64)
        if len(queries) and len(vectors):
            vectors = vectors.sort_by("number")
            size = vectors["n"][0].as_py()
            rows, columns, scores = best_products(
                _matrix(queries["vector"], size), _matrix(vectors["vector"], size), queries["number"].to_numpy(),
                vectors["id"].to_numpy(), vectors["number"].to_numpy(), queries["least"].to_numpy(), top)
        return pa.table({"number": queries["number"].take(pa.array(rows)), "n": queries["n"].take(pa.array(rows)),
                         "query_id": queries["id"].take(pa.array(rows)),
                         "id": vectors["id"].take(pa.array(columns)), "score": pa.array(scores)})
    return run


def largest_inner_products(vectors: DataFrame, queries: str = "vec_id % 50 = 0", top: int = 5,
                           id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query row, the ``top`` other rows with the largest inner products.

    Components are first turned into ``floor(scale * x)``, so scores are whole numbers; equal ones go by ascending id.
    ``queries`` is a SQL condition on the given rows.  The search is exact as long as scores fit 64 bits.

    Vectors that are null or empty or hold null or non-finite components take no part, nor do
    rows without an id; vectors of different lengths are never compared.  Rows that repeat an
    id are rows of their own: each may be a query and be found by the others.
    """
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                           F.coalesce(F.expr(queries), F.lit(False)).alias("asks"))
            .where("id is not null and size(vector) > 0").where(finite)
            .select("id", "asks", F.size("vector").alias("n"), F.expr(f"transform(vector, x -> floor({scale}D * x))").alias("vector"))
            .withColumn("length", F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + double(x) * x))")))
    rows = with_row_number(rows, [F.desc("length"), "id"], ["n"], name="number")
    rows = rows.withColumn("block", F.expr(f"(number - 1) div greatest({BLOCK_BYTES} div (8 * n), 1)")).checkpoint()

    asking = rows.where("asks")
    parts = asking.groupBy("n").agg(F.ceil(F.count("n") / QUERIES).alias("parts"))
    asking = (asking.join(parts, "n").withColumn("part", F.pmod(F.xxhash64("number"), F.col("parts")))
              .select("id", "n", "vector", "length", "number", "part"))
    schema = "number long, n int, query_id long, id long, score long"

    def compared(questions: DataFrame) -> DataFrame:
        """Best pairs of each query with the vectors of the blocks it is sent to."""
        questions = questions.toDF(*questions.columns)  # columns of its own, apart from those of ``rows``
        there = rows.select("id", "n", "vector", "number", "block").join(questions.select(*PAIR).distinct(), ["n", "block"])
        there = there.toDF(*there.columns)
        return questions.groupBy(*PAIR).cogroup(there.groupBy(*PAIR)).applyInArrow(_compared(top), schema)

    first = compared(asking.withColumn("block", F.lit(0).cast("long")).withColumn("least", F.lit(LEAST))).checkpoint()
    reached = first.groupBy("n", "number").agg(F.when(F.count("score") == top, F.min("score")).alias("least"))
    # One number for each block of vectors, so these arrays stay small.
    longest = (rows.where("block > 0").groupBy("n", "block").agg(F.max("length").alias("length"))
               .groupBy("n").agg(F.collect_list(F.struct("block", "length")).alias("blocks")))
    further = (asking.join(reached, ["n", "number"], "left").withColumn("least", F.coalesce("least", F.lit(LEAST)))
               .join(longest, "n")
               .withColumn("block", F.explode(F.expr(
                   "transform(filter(blocks, b -> b.length * length * (1 + 1e-9D) >= least), b -> b.block)")))
               .drop("blocks"))
    order = Window.partitionBy("n", "number").orderBy(F.desc("score"), "id")
    return (first.union(compared(further)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))

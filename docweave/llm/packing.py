"""Packing documents into training sequences of fixed length.

Token counts are whole numbers up to the capacity, so a histogram of piece lengths
describes any corpus in a bounded table, and the whole packing can be planned on it:

1. Linear grouping: long pieces are sorted by length and cut into groups of equal
   size; each length is rounded up to its group's largest.
2. The few rounded sizes give a small linear program over configurations (which sizes
   share a sequence), solved by column generation.
3. Actual pieces take their group's places, largest first.
4. What remains, mostly short pieces, goes to the fullest sequence that has room.

Which pieces count as long is tried at a few shares of a sequence; the best plan stays.

The plan is a list of runs: so many pieces of one length, from the n-th on, go to
consecutive sequences at one offset.  Each piece is joined to its run by its length and its
number among the pieces of that length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.tokens import encoder
from docweave.session import ensure_checkpoint_dir

GROUPS = 48  # different sizes in the linear program
LONG = (8, 4, 3, 2)  # pieces longer than this part of a sequence are long
BATCH_TOKENS = 500_000
PIECE = "doc_id {id}, piece int, start long, length long, ids_crc32 long, ids array<int>, own long"


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (columns: places of each size) and how often to use each, to hold ``demand`` in least sequences.

    Solves the linear program by the revised simplex method; a knapsack over the
    capacity prices new configurations.
    """
    columns = np.diag(capacity // sizes).astype(float)
    demand = demand + 1e-7 * np.arange(1, len(sizes) + 1)  # no ties, so that the method can't go in circles
    inverse = np.linalg.inv(columns)
    used = inverse @ demand
    while True:
        prices = inverse.sum(axis=0)
        value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = np.flatnonzero(sizes <= room)
            gains = value[room - sizes[fits]] + prices[fits]
            best = gains.argmax()
            value[room], last[room] = gains[best], fits[best]
        if value[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(len(sizes)), capacity
        while last[room] >= 0:
            column[last[room]] += 1
            room -= sizes[last[room]]
        direction = inverse @ column
        ratios = np.where(direction > 1e-9, used / np.where(direction > 1e-9, direction, 1), np.inf)
        leaves = int(ratios.argmin())
        columns[:, leaves] = column
        inverse = np.linalg.inv(columns)
        used = np.maximum(inverse @ demand, 0)
    return columns.astype(np.int64), used


class Plan:
    """Runs of equal pieces and the sequences they fill."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.left = counts.astype(np.int64)  # pieces of each length without a place
        self.placed = np.zeros_like(self.left)
        self.runs: list[tuple[int, int, int, int]] = []  # length, first piece, sequence, offset
        self.open: dict[int, list[tuple[int, int]]] = {}  # by room left: first sequence, how many

    def new(self, n: int) -> tuple[int, int]:
        self.sequences += n
        return self.sequences - n, n

    def put(self, length: int, first: int, n: int, room: int) -> None:
        self.runs.append((length, int(self.placed[length]), first, self.capacity - room))
        self.placed[length] += n
        self.left[length] -= n

    def keep_open(self, first: int, n: int, room: int) -> None:
        if room and n:
            self.open.setdefault(room, []).append((first, n))

    def fill(self, places: list[np.ndarray], n: int) -> None:
        """``n`` new sequences, with a piece of one of the given lengths in each place, longest first."""
        blocks = [(*self.new(n), self.capacity)]
        for lengths in places:
            after = []
            for first, count, room in blocks:
                for length in lengths:
                    take = int(min(count, self.left[length]))
                    if take:
                        self.put(int(length), first, take, room)
                        after.append((first, take, room - int(length)))
                        first, count = first + take, count - take
                if count:
                    after.append((first, count, room))
            blocks = after
        for block in blocks:
            self.keep_open(*block)

    def best_fit(self, length: int) -> None:
        while self.left[length]:
            room = min((r for r in self.open if r >= length), default=0)
            if not room:
                first, n = self.new(-(-int(self.left[length]) // (self.capacity // length)))
                room = self.capacity
            else:
                first, n = self.open[room].pop()
                if not self.open[room]:
                    del self.open[room]
            take = int(min(n, self.left[length]))
            self.put(length, first, take, room)
            self.keep_open(first, take, room - length)
            self.keep_open(first + take, n - take, room)


def _plan(counts: np.ndarray, capacity: int, long: int) -> Plan:
    plan = Plan(counts, capacity)
    large = np.arange(long + 1, capacity)
    numbers = np.cumsum(counts[large][::-1])[::-1]  # pieces of this length or more
    total = int(numbers[0]) if len(large) else 0
    if total:
        # Every length belongs to one group, so groups are equal up to the pieces of one length.
        group = (numbers - 1) * min(GROUPS, total) // total
        held = counts[large] > 0
        members = [large[held & (group == g)][::-1] for g in np.unique(group[held])]
        sizes = np.array([lengths[0] for lengths in members])
        demand = np.array([counts[lengths].sum() for lengths in members], float)
        columns, used = configurations(sizes, demand, capacity)
        for column, times in zip(columns.T, np.floor(used + 1e-9).astype(np.int64)):
            if times:
                plan.fill([members[g] for g in range(len(members)) for _ in range(column[g])], int(times))
    for length in range(capacity, 0, -1):
        plan.best_fit(length)
    return plan


def plan_packing(counts: np.ndarray, capacity: int) -> Plan:
    """Places for ``counts[n]`` pieces of each length n, in few sequences."""
    return min((_plan(counts, capacity, capacity // part) for part in LONG), key=lambda plan: plan.sequences)


def _pieces(ranks_path: str, end_id: int, capacity: int, with_ids: bool, id_type: pa.DataType):
    """Token pieces of each text: the first takes what whole sequences leave over.

    ``own`` numbers the pieces of each length within the task.
    """
    def batch_of(rows: list[tuple], ids: list[np.ndarray]) -> pa.RecordBatch:
        doc_id, piece, start, length, crc, own = zip(*rows)
        if with_ids:
            offsets = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
            tokens = pa.ListArray.from_arrays(offsets, np.concatenate(ids).view(np.int32))
        else:
            tokens = pa.nulls(len(rows), pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_id, id_type), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
             pa.array(crc, pa.int64()), tokens, pa.array(own, pa.int64())],
            names=["doc_id", "piece", "start", "length", "ids_crc32", "ids", "own"])

    def run(batches):
        encode, numbers = encoder(ranks_path).encode, [0] * (capacity + 1)
        rows, kept, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc_id.as_py(), piece, start, end - start, zlib.crc32(ids[start:end]), numbers[end - start]))
                    numbers[end - start] += 1
                if with_ids:
                    kept.append(ids)
                size += len(ids)
                if size >= BATCH_TOKENS:
                    yield batch_of(rows, kept)
                    rows, kept, size = [], [], 0
        if rows:
            yield batch_of(rows, kept)
    return run


def pack_documents(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """``(id, piece, start, length, ids_crc32, sequence_id, offset)``: where each piece of each document goes.

    A document is its token ids and ``end_id``; null texts count as empty, so they are
    one token.  Only documents longer than ``capacity`` are cut, into full pieces after
    a first one that may be shorter.  Pieces fill a sequence from offset 0 without
    gaps.  With ``with_ids`` a column ``ids`` has the tokens, for ``token_sequences``.
    Repeated rows and null ids are packed like any other row.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    from pyspark.sql.pandas.types import to_arrow_type

    id_type = documents.schema[id_column].dataType
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    pieces = (texts.mapInArrow(_pieces(ranks_path, end_id, capacity, with_ids, to_arrow_type(id_type)),
                               PIECE.format(id=id_type.simpleString()))
              .withColumn("task", F.spark_partition_id()).checkpoint())
    # Number the pieces of each length: those of earlier tasks, then those before it in its own task.
    by_task = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    histogram = by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for row in histogram:
        counts[row["length"]] = row["n"]
    runs = np.array(plan_packing(counts, capacity).runs, np.int64).reshape(-1, 4)

    # A run of one length ends where the next begins; their number depends on the plan, not on the documents.
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    ends = np.append(runs[1:, 1], 0)
    last = np.append(runs[1:, 0] != runs[:-1, 0], [True] * bool(len(runs)))
    table = pa.table([*runs.T, np.where(last, 2**62, ends[:len(runs)])], ["length", "first", "sequence", "offset", "end"])
    places = F.broadcast(spark.createDataFrame(table))
    number = F.col("before") + F.col("own")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    return (pieces.join(before, ["length", "task"]).withColumn("number", number).join(places, "length")
            .where("number >= first and number < end")
            .select(*columns, (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")
            .withColumnRenamed("doc_id", id_column))


def token_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)`` from the rows of ``pack_documents(..., with_ids=True)``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))

"""Positions in a total order without gathering a group into one task.

Spark's ranking windows put a whole window partition into a single task, and a
window without ``partitionBy`` puts every row there.  Batching, paging, key
assignment, ranking in a hot group and byte-budget chunking all need a row's
position in a sort, so they use this helper instead:

1. Range-partition and sort the rows on (group, order).  The sampling range
   partitioner splits a large group over many partitions.
2. Tag each row with its partition id and an increasing in-partition index,
   then checkpoint, so that recomputation after a lost executor reproduces the
   same tags.
3. Aggregate per (partition, group): row count, first index and weight.  That
   table has at most ``partitions + groups`` rows.
4. A window over that small table turns counts into offsets; a join brings
   the offsets back and ``offset + (index - first index)`` is the position.

Weighted prefix sums (bytes before a row) add one running sum streamed through
each tagged partition in Arrow batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.session import ensure_checkpoint_dir

_PID, _IDX = "__pid", "__idx"
# Columns that ``tag_sorted`` adds; keep them in any projection passed to ``weights_before_tagged``.
TAG_COLUMNS = (_PID, _IDX)


def _tagged(df: DataFrame, sort_cols: list[Column]) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_IDX, F.monotonically_increasing_id()))
    return tagged.checkpoint(eager=True)


def _as_sort(c) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def with_row_number(df: DataFrame, order_by: list, partition_by: list[str] | None = None,
                    name: str = "row_number") -> DataFrame:
    """Add the 1-based position of each row within its group in ``order_by`` order.

    ``order_by`` should make the order total (end it with a unique key); rows that
    tie on every sort column get distinct but arbitrary positions.
    """
    groups = list(partition_by or [])
    sort_cols = [F.col(g).asc_nulls_first() for g in groups] + [_as_sort(c) for c in order_by]
    tagged = _tagged(df, sort_cols)
    stats = tagged.groupBy(_PID, *groups).agg(F.count(F.lit(1)).alias("__n"), F.min(_IDX).alias("__first"))
    w = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1) if groups \
        else Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    if not groups:
        stats = F.broadcast(stats)  # one row per partition of the sort
    cond = [tagged[_PID] == stats[_PID]] + [tagged[g].eqNullSafe(stats[g]) for g in groups]
    joined = tagged.join(stats, cond, "inner").select(
        tagged["*"], (stats["__before"] + (tagged[_IDX] - stats["__first"]) + 1).alias(name))
    return joined.drop(_PID, _IDX)


def with_rank(df: DataFrame, order_by: list, tie_cols: list[str], partition_by: list[str] | None = None,
              row_number: str = "__rn", name: str = "rank") -> DataFrame:
    """Add ``rank`` with gaps: the position of the first row sharing the group and ``tie_cols``."""
    groups = list(partition_by or [])
    numbered = with_row_number(df, order_by, groups, name=row_number)
    keys = groups + list(tie_cols)
    firsts = numbered.groupBy(*keys).agg(F.min(row_number).alias(name))
    cond = [numbered[k].eqNullSafe(firsts[k]) for k in keys]
    return numbered.join(firsts, cond, "inner").select(numbered["*"], firsts[name]).drop(row_number)


def with_next(df: DataFrame, order_by: list, partition_by: list[str], columns: dict[str, str]) -> DataFrame:
    """Add, for each new name in ``columns``, that column's value in the next row of the group, or null.

    A large group lies in several sorted partitions.  Each is read on its own, and a
    table of the first rows of all partitions and groups tells what follows its last row.
    """
    tagged = _tagged(df, [F.col(g).asc_nulls_first() for g in partition_by] + [_as_sort(c) for c in order_by])
    row = F.struct(*[F.col(c).alias(name) for name, c in columns.items()])
    firsts = tagged.groupBy(_PID, *partition_by).agg(F.min_by(row, _IDX).alias("__first"))
    firsts = firsts.select(F.col(_PID).alias("__piece"), *[F.col(g).alias(f"__g{i}") for i, g in enumerate(partition_by)],
                           F.lead("__first").over(Window.partitionBy(*partition_by).orderBy(_PID)).alias("__after"))
    inside = tagged.withColumn("__next", F.lead(row).over(Window.partitionBy(_PID, *partition_by).orderBy(_IDX)))
    cond = [F.col(_PID) == F.col("__piece"), *[F.col(g).eqNullSafe(F.col(f"__g{i}")) for i, g in enumerate(partition_by)]]
    following = F.coalesce("__next", "__after")
    return inside.join(firsts, cond).select(*df.columns, *[following[name].alias(name) for name in columns])


def _running_sums(weights: list[str], outputs: list[str]):
    """Per-partition running sums (of earlier rows) in Arrow batches, carried across batches in order."""
    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        carry = [0] * len(weights)
        for batch in batches:
            cols = list(batch.columns)
            names = list(batch.schema.names)
            for i, (w, out) in enumerate(zip(weights, outputs)):
                values = batch.column(w).cast(pa.int64())
                before = pc.add(pc.subtract(pc.cumulative_sum(values), values), pa.scalar(carry[i], pa.int64()))
                carry[i] += pc.sum(values).as_py() or 0
                cols.append(before)
                names.append(out)
            yield pa.RecordBatch.from_arrays(cols, names=names)
    return run


def tag_sorted(df: DataFrame, order_by: list) -> DataFrame:
    """Range-partition and sort ``df``, tag partition id and in-partition index, and checkpoint it."""
    return _tagged(df, [_as_sort(c) for c in order_by])


def with_weights_before(df: DataFrame, order_by: list, weights: dict[str, Column],
                        row_number: str | None = None) -> DataFrame:
    """Add, for each named weight, its sum over all earlier rows in the global ``order_by`` order.

    ``weights`` maps output names to non-null integer columns.  Optionally also
    adds the global 1-based row number.
    """
    names = list(weights)
    wcols = [f"__w{i}" for i in range(len(names))]
    tagged = tag_sorted(df.select("*", *[weights[n].cast("long").alias(w) for n, w in zip(names, wcols)]),
                        order_by)
    return weights_before_tagged(tagged, df.columns, dict(zip(names, wcols)), row_number)


def weights_before_tagged(tagged: DataFrame, columns: list[str], weights: dict[str, str],
                          row_number: str | None = None) -> DataFrame:
    """Prefix sums over a frame from ``tag_sorted``: ``weights`` maps output names to its integer columns.

    The in-partition running sums stream through each tagged partition in Arrow
    batches (vectorized, no shuffle); the per-partition offsets come from a
    table with one row per partition, broadcast back.
    """
    names = list(weights)
    wcols = [weights[n] for n in names]
    local_cols = [f"__lb{i}" for i in range(len(wcols))]
    schema = T.StructType(tagged.schema.fields + [T.StructField(c, T.LongType(), False) for c in local_cols])
    local = tagged.mapInArrow(_running_sums(wcols, local_cols), schema)
    stats = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"), F.min(_IDX).alias("__first"),
                                     *[F.sum(w).alias(f"__t{i}") for i, w in enumerate(wcols)])
    win = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__nb", F.coalesce(F.sum("__n").over(win), F.lit(0)))
    for i in range(len(wcols)):
        stats = stats.withColumn(f"__ob{i}", F.coalesce(F.sum(f"__t{i}").over(win), F.lit(0)))
    # One row per partition of the sort: bounded by the partition count.
    stats = F.broadcast(stats.drop("__n", *[f"__t{i}" for i in range(len(wcols))]))
    out = local.join(stats, local[_PID] == stats[_PID], "inner")
    cols = [local[c] for c in columns]
    cols += [(stats[f"__ob{i}"] + local[f"__lb{i}"]).alias(n) for i, n in enumerate(names)]
    if row_number:
        cols.append((stats["__nb"] + (local[_IDX] - stats["__first"]) + 1).alias(row_number))
    return out.select(*cols)

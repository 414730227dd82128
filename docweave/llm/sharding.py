"""Sharding along a Hilbert curve, so that each shard covers a small box of several metadata columns.

Every column is quantised at its own quantiles, the cells are ordered along a Hilbert
curve, and the ordered rows are cut into runs of equal length.  Neighbours on the curve
are neighbours in all columns, so a filter on any of them skips most shards by their
minimum and maximum.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm.folds import bound
from docweave.operators.positions import with_row_number

BITS = 4  # cells per column: 2 ** BITS


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell with coordinates from 0 to ``2 ** bits - 1``."""
    n = len(coordinates)
    # Undo the rotations of each level, from the coarsest, one coordinate at a time.
    steps = F.array(*[F.struct(F.lit(2 ** level).cast("long").alias("bit"), F.lit(i).alias("i"))
                      for level in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, step: Column) -> Column:
        low = step["bit"] - 1
        own = F.get(x, step["i"])
        swap = (F.get(x, F.lit(0)).bitwiseXOR(own)).bitwiseAND(low)
        return F.transform(x, lambda v, j: v.bitwiseXOR(
            F.when(own.bitwiseAND(step["bit"]) != 0, F.when(j == 0, low).otherwise(0))
            .when((j == 0) | (j == step["i"]), swap).otherwise(0)))

    x = F.array(*[c.cast("long") for c in coordinates])
    x = F.aggregate(steps, x, turn) if bits > 1 else x
    # Gray code: each coordinate with all before it, then the carry of the last one.
    x = bound(x, lambda y: F.transform(y, lambda _, j: F.aggregate(
        F.slice(y, F.lit(1), j + 1), F.lit(0).cast("long"), lambda a, v: a.bitwiseXOR(v))))
    powers = F.array(*[F.lit(2 ** level).cast("long") for level in range(bits - 1, -1, -1)])
    carried = F.transform(F.array(x), lambda g: F.struct(g.alias("g"), F.aggregate(
        powers, F.lit(0).cast("long"),
        lambda a, bit: F.when(F.get(g, F.lit(n - 1)).bitwiseAND(bit) != 0, a.bitwiseXOR(bit - 1)).otherwise(a)).alias("t")))
    final = F.transform(carried, lambda s: F.transform(s["g"], lambda v: v.bitwiseXOR(s["t"])))
    places = F.flatten(F.transform(powers, lambda bit: F.transform(
        F.get(final, F.lit(0)), lambda v: F.when(v.bitwiseAND(bit) != 0, 1).otherwise(0).cast("long"))))
    return F.aggregate(places, F.lit(0).cast("long"), lambda a, digit: a * 2 + digit)


def _numbers(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Each column as numbers in its own order; strings by seven bytes after what all values begin with."""
    strings = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    common = {}
    if strings:
        ends = df.agg(*[f(F.left(F.col(f"`{c}`"), F.lit(200))) for c in strings for f in (F.min, F.max)]).first()
        for i, c in enumerate(strings):
            both = [(v or "").encode() for v in ends[2 * i:2 * i + 2]]
            common[c] = len(os.path.commonprefix(both))
    out = {}
    for c in columns:
        column = F.col(f"`{c}`")
        if c in common:
            part = F.rpad(F.substring(F.encode(column, "UTF-8"), common[c] + 1, 7), 7, F.lit(b"\0"))
            out[c] = F.conv(F.hex(part), 16, 10).cast("double")
        elif isinstance(df.schema[c].dataType, (T.DateType, T.TimestampNTZType)):
            out[c] = column.cast("timestamp").cast("double")
        else:
            out[c] = column.cast("double")
    return out


def _cell(value: Column, cuts: list[float]) -> Column:
    """Number of different cuts below the value; a null is in the first cell."""
    bounds = F.array(*[F.lit(cut) for cut in sorted(set(cuts))]).cast("array<double>")
    return F.when(value.isNotNull(), F.size(F.filter(bounds, lambda cut: cut < value))).otherwise(0)


def assign_shards(df: DataFrame, dimensions: list[str], tie_columns: list[str], shards: int = 40) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0); shard sizes differ by one at most.

    ``dimensions`` are string, number, date or timestamp columns; nulls go to the first
    cell.  ``tie_columns`` order rows of one cell.  Columns of ``df`` named ``shard`` or
    ``slot`` are replaced.  Repeated rows each take a slot.
    """
    df = df.drop("shard", "slot")
    numbers = _numbers(df, dimensions)
    shares = [i / 2 ** BITS for i in range(1, 2 ** BITS)]
    cuts = df.agg(F.count(F.lit(1)).alias("rows"), *[
        F.percentile_approx(numbers[c], shares, 1000).alias(f"cuts{i}") for i, c in enumerate(dimensions)]).first()
    cells = [_cell(numbers[c], cuts[f"cuts{i}"] or []) for i, c in enumerate(dimensions)]
    placed = with_row_number(df.withColumn("__curve", hilbert_index(cells, BITS)),
                             ["__curve", *tie_columns], name="__number").drop("__curve")
    rows = F.lit(max(cuts["rows"], 1)).cast("long")
    before = F.col("__number") - 1
    return (placed.withColumn("shard", F.floor(before * shards / rows).cast("int"))
            .withColumn("slot", before - F.ceil(F.col("shard").cast("long") * rows / shards)).drop("__number"))


def write_shards(assigned: DataFrame, path: str, shards: int = 40) -> None:
    """Write each shard of ``assign_shards`` to its own folder ``shard=N``, rows in curve order."""
    (assigned.repartition(shards, "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))

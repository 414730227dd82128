"""Undeclared keys and references, found in the values of all columns at once.

Every number and text of a row becomes a (column, value) row.  Their counts show which columns
identify rows; grouping the counts by value then shows which columns share it.  A group holds at most one
entry per column, so no value makes a large one, however often it occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.session import ensure_checkpoint_dir

COMPARED_TYPES = ("bigint", "string")


def _values(table: str, frame: DataFrame) -> DataFrame | None:
    """``(kind, column, value)`` for each value of a comparable column."""
    cells = [F.struct(F.lit(kind).alias("kind"), F.lit(f"{table}.{name}").alias("column"), F.col(name).cast("string").alias("value"))
             for name, kind in frame.dtypes if kind in COMPARED_TYPES]
    return frame.select(F.explode(F.array(*cells)).alias("c")).select("c.*") if cells else None


def discover_references(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per key column (parent) and other column of its type (child) that share a value.

    A parent has at least one value and none in two rows.  Nulls and empty strings are not values.
    Counts are of different values, except ``orphan_rows``: the child's rows whose value the parent lacks.
    """
    values = [v for v in (_values(name, frame) for name, frame in tables.items()) if v is not None]
    if not values:
        raise ValueError("no table has a column of a comparable type")
    ensure_checkpoint_dir(values[0].sparkSession)
    counts = (reduce(DataFrame.unionAll, values).where("value <> ''").groupBy("kind", "value", "column")
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    # One row per column of the tables.
    columns = counts.groupBy("column").agg(F.count(F.lit(1)).alias("different"), F.sum("n").alias("filled"))
    keys = columns.where(F.col("different") == F.col("filled"))
    marked = counts.join(F.broadcast(columns.select("column", (F.col("different") == F.col("filled")).alias("key"))), "column")
    sharing = marked.groupBy("kind", "value").agg(F.collect_list(F.struct("column", "n", "key")).alias("children")).where(F.size("children") > 1)
    pairs = (sharing.select("children", F.explode(F.filter("children", lambda c: c["key"])).alias("p"))
             .select(F.col("p.column").alias("parent"), F.explode("children").alias("c"))
             .where(F.col("c.column") != F.col("parent")).groupBy(F.col("c.column").alias("child"), "parent")
             .agg(F.count(F.lit(1)).alias("shared_values"), F.sum("c.n").alias("matched")))
    child = columns.select(F.col("column").alias("child"), F.col("different").alias("child_values"), "filled")
    parent = keys.select(F.col("column").alias("parent"), F.col("different").alias("parent_values"))
    return pairs.join(F.broadcast(child), "child").join(F.broadcast(parent), "parent").select(
        "child", "parent", "child_values", "parent_values", "shared_values",
        (F.col("shared_values") / F.col("child_values")).alias("coverage"), (F.col("filled") - F.col("matched")).alias("orphan_rows"))

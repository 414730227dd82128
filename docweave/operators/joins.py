"""Join helpers: size-checked broadcasts and SQL-exact subquery semantics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int, measured: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The row count of ``measured`` (default ``df``) is checked; pass the base table
    when ``df`` is derived from it without adding rows (a projection, or a left
    join to a unique key), so the check is a metadata count of a file scan.
    Above the bound the frame is returned unchanged and the planner picks a
    shuffle join (adaptive execution may still broadcast it after measuring).
    """
    n = (measured if measured is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition where null keys equal each other."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def not_in_subquery(left: DataFrame, column: str, values: DataFrame, value_column: str) -> DataFrame:
    """Rows of ``left`` where ``column NOT IN (SELECT value_column FROM values)``.

    Three-valued logic as in SQL: an empty list keeps every row, a null in the
    list removes every row, and a null probe value is unknown and removed.  The
    two list facts come from one aggregate, then a plain anti join does the work
    (Spark's own null-aware plan needs a broadcastable list).
    """
    facts = values.agg(F.count(F.lit(1)).alias("n"),
                       F.max(F.col(value_column).isNull().cast("int")).alias("has_null")).first()
    if facts["n"] == 0:
        return left
    if facts["has_null"]:
        return left.limit(0)
    present = values.select(F.col(value_column).alias("__v")).distinct()
    probe = left.filter(F.col(column).isNotNull())
    return probe.join(present, probe[column] == present["__v"], "left_anti")

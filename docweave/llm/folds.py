"""Folds over arrays inside a row, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256  # elements folded at once


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, element: str, step: Callable[[Column, Column], Column]) -> Column:
    """Fold ``items`` with ``step`` over a state of ``at`` (from 0) and ``out``, an array to append to; returns the state.

    Appending copies an array, so items go in blocks: the cost stays close to linear.
    """
    empty = F.array().cast(f"array<{element}>")

    def fold(state: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(state["at"].alias("at"), empty.alias("out")), step)
        return bound(inner, lambda s: F.struct(
            s["at"].alias("at"), F.concat(state["out"], F.array(s["out"])).alias("out")))

    blocks = bound(items, lambda all_items: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_items) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(all_items, b * BLOCK + 1, F.lit(BLOCK))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{element}>>").alias("out"))
    return F.aggregate(blocks, start, fold, lambda s: F.struct(s["at"].alias("at"), F.flatten(s["out"]).alias("out")))

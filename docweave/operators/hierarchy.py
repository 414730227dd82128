"""Walking parent/child tables upward, with twice as many levels in every round.

Each node knows a part of its chain and the node that follows it.  A round appends
what that node knows, so a chain of 1,000 levels is complete after 10 rounds.  Chains stop at a root (null
parent), at a parent that does not exist, or before an id would repeat (a loop).  Complete chains are
written once and only read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.session import ensure_checkpoint_dir

ROOT, MISSING, LOOP = "root", "missing", "loop"


def climb(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """One row per node: ``path`` (the node, its parent, ... up to where the chain stops) and ``stop``.

    ``stop`` is 'root' when the chain ends at a null parent, 'missing' when a
    parent id names no node, 'loop' when the next parent is already on the path.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    parent = F.col(parent_col)
    state = nodes.select(F.col(id_col).alias("node"), F.array(id_col).alias("path"), parent.alias("next"),
                         F.when(parent.isNull(), F.lit(ROOT)).alias("stop"))
    complete = []
    while True:
        complete.append(state.where("stop is not null"))
        active = state.where("stop is null")
        if active.isEmpty():
            return reduce(DataFrame.unionAll, complete)
        known = reduce(DataFrame.unionAll, [*complete, active]).toDF("further", "further_path", "further_next", "further_stop")
        repeats = F.transform("further_path", lambda x, i: F.when(F.array_contains("path", x), i))
        joined = active.join(known, F.col("next") == F.col("further"), "left").withColumn("repeat", F.array_min(repeats))
        new = F.when(F.col("repeat").isNull(), F.col("further_path")).otherwise(F.slice("further_path", F.lit(1), F.col("repeat")))
        missing, looped = F.col("further").isNull(), F.col("repeat").isNotNull()
        state = joined.select(
            "node", F.when(missing, F.col("path")).otherwise(F.concat("path", new)).alias("path"),
            F.when(~looped, F.col("further_next")).alias("next"),
            F.when(missing, MISSING).when(looped, LOOP).otherwise(F.col("further_stop")).alias("stop")).checkpoint()

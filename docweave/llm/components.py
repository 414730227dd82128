"""Connected components of a graph given as an edge table, and families of rows that share lookup keys.

Similarity joins use families to confirm links: rows that meet under some key are
compared in full, every pair once, and a large family is compared in blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.session import ensure_checkpoint_dir


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def _towards_smaller(links: DataFrame) -> DataFrame:
    """One round: nodes hang on their neighbours' smallest neighbour, then on their own smallest one."""
    least = _smallest_neighbour(links)
    links = (links.join(least.withColumnRenamed("high", "node"), F.col("low") == F.col("node"), "left")
             .select("high", F.coalesce("least", "low").alias("low")).distinct())
    joined = links.join(_smallest_neighbour(links), "high")
    return (joined.select("high", F.col("least").alias("low"))
            .union(joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
            .distinct())


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one smaller node, which hangs on none itself."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("low", F.lit(0), F.lit(1)))
    sums = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return sums.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)``: the smallest node reachable from each node that reaches a smaller one.

    Nodes that are the smallest of their component don't appear.  Edges with a null
    end and edges of a node to itself are ignored.  Rounds of aggregates and joins
    pull every node towards the smallest one; their number grows with the logarithm
    of the longest path.  Each round is checkpointed, so a lost executor repeats one.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    while not _settled(links):
        links = _towards_smaller(links).checkpoint()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def family_blocks(lookups: DataFrame, weights: DataFrame, block_weight: int) -> DataFrame:
    """Blocks in which to compare all rows that share keys, directly or through others.

    ``lookups`` has ``(key, id)``, ``weights`` has ``(id, weight)`` with each id once.
    Returns ``(id, family, part, low, high)``: a family of more than ``block_weight``
    is cut into parts, and block ``(low, high)`` holds the rows of both parts, so every
    pair of rows meets in one block.  Ids that share no key don't appear.
    """
    least = lookups.groupBy("key").agg(F.min("id").alias("least"))
    met = lookups.join(least, "key").where("id > least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    family = connected_components(met)
    members = family.select(F.col("node").alias("id"), F.col("component").alias("family")).union(
        family.select("component", "component").distinct())
    parts = members.join(weights, "id").groupBy("family").agg(F.ceil(F.sum("weight") / block_weight).alias("parts"))
    return (members.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select("id", "family", "part", F.least("part", "other").alias("low"),
                    F.greatest("part", "other").alias("high")))

"""Bucket aggregations: terms, nested terms, metrics, top hits and analytics requests.

All buckets come from ordinary grouped aggregates, which Spark combines
map-side, so a hot key costs one partial row per task.  Top-N over buckets is
``orderBy().limit()`` (a per-partition top-N merged once), never a window over
all buckets; top-k inside groups uses a salted two-level ranking so that a
group holding a large share of the rows is ranked by many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Terms:
    """Top ``size`` buckets of ``field``; ``order`` is 'count', 'key' or 'metric' (all with key tiebreaks)."""
    name: str
    field: str
    size: int = 10
    order: str = "count"


@dataclass(frozen=True)
class Sum:
    name: str
    field: str


def _bucket_order(order: str) -> list[Column]:
    if order == "count":
        return [F.col("doc_count").desc(), F.col("key").asc()]
    if order == "key":
        return [F.col("key").asc()]
    if order == "metric":
        return [F.col("sub_value").desc_nulls_last(), F.col("key").asc()]
    raise ValueError(f"unknown bucket order {order!r}")


def _buckets(df: DataFrame, entries: list[tuple[Column, Column, bool]]) -> DataFrame:
    """``(i, key, doc_count, sub_value)``: the buckets of several aggregations, from one read of the rows.

    Each entry has a key, a metric to sum and whether null keys count.  Every row becomes one row per
    entry.  The buckets are stored, as each aggregation then picks its own.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = F.array(*[F.struct(F.lit(i).alias("i"), key.alias("key"), metric.alias("m"), F.lit(nulls).alias("nulls"))
                     for i, (key, metric, nulls) in enumerate(entries)])
    return (df.select(F.explode(rows).alias("e")).select("e.*").where("nulls or key is not null")
            .groupBy("i", "key").agg(F.count(F.lit(1)).alias("doc_count"), F.sum("m").alias("sub_value")).checkpoint())


def _top(buckets: DataFrame, i: int, agg: Terms) -> DataFrame:
    return buckets.where(F.col("i") == i).orderBy(*_bucket_order(agg.order)).limit(agg.size)


def terms_buckets(df: DataFrame, aggs: list[Terms], metric: Column | None = None) -> DataFrame:
    """(agg_name, key, doc_count, sub_value, rank) for several terms aggregations in one scan.

    Each row is expanded in-stream into one (aggregation, key) entry per terms
    aggregation, so a single shuffle builds every aggregation's buckets, as
    grouping sets would.  Null keys are left out.  ``sub_value`` sums ``metric``.
    """
    if not aggs:
        return df.sparkSession.createDataFrame([], "agg_name string, key string, doc_count bigint, "
                                                   "sub_value double, rank int")
    m = metric if metric is not None else F.lit(None).cast("double")
    buckets = _buckets(df, [(F.col(a.field).cast("string"), m, False) for a in aggs])
    parts = []
    for i, a in enumerate(aggs):
        parts.append(_top(buckets, i, a).select(F.lit(a.name).alias("agg_name"), "key", "doc_count", "sub_value",
                                F.row_number().over(Window.orderBy(*_bucket_order(a.order))).alias("rank")))
    return reduce(DataFrame.unionByName, parts)


def analytics_request(df: DataFrame, aggs: list, where: Column | None = None) -> DataFrame:
    """Answer a request of named Terms and Sum aggregations over the rows passing ``where``.

    Every aggregation reports uniform rows ``(agg_name, key, doc_count, sub_value)``;
    terms buckets carry a null ``sub_value``.
    """
    rows = df.filter(where) if where is not None else df
    buckets = _buckets(rows, [
        (F.col(a.field).cast("string"), F.lit(None), False) if isinstance(a, Terms)
        else (F.lit(None).cast("string"), F.col(a.field), True) for a in aggs])
    parts = []
    for i, a in enumerate(aggs):
        if isinstance(a, Terms):
            part = _top(buckets, i, a).withColumn("sub_value", F.lit(None).cast("double"))
        else:  # one bucket with a null key, also without any rows
            totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("doc_count", "sub_value")]
            part = buckets.where(F.col("i") == i).agg(*totals).withColumn("key", F.lit(None).cast("string"))
        parts.append(part.select(F.lit(a.name).alias("agg_name"), "key", "doc_count", F.col("sub_value").cast("double")))
    return reduce(DataFrame.unionByName, parts)


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    salt_of: Column, salts: int = 64, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based rank.

    First each (group, salt) slice keeps its own top ``k`` (a hot group is spread
    over ``salts`` slices, hence tasks), then one small ranking per group over
    at most ``k x salts`` survivors.  ``order`` must be total for a stable result.
    """
    salted = df.withColumn("__salt", F.pmod(F.hash(salt_of), F.lit(salts)))
    first = salted.withColumn("__r", F.row_number().over(Window.partitionBy(*groups, "__salt").orderBy(*order)))
    kept = first.filter(F.col("__r") <= k).drop("__r", "__salt")
    final = kept.withColumn(rank, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    return final.filter(F.col(rank) <= k)


def nested_terms(df: DataFrame, outer: str, outer_size: int, inner: str, inner_size: int,
                 metric: Column) -> DataFrame:
    """Two bucket levels: top outer keys by count, then top inner keys by metric within each kept outer key.

    Returns (level, outer, inner, doc_count, sales, rank); level-1 rows have a null inner key.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(F.col(outer).alias("o"), F.col(inner).alias("n"), metric.alias("m")).filter(
        F.col("o").isNotNull())
    # The rows are read once; both levels come from their pairs of keys.
    pairs = rows.groupBy("o", "n").agg(F.count(F.lit(1)).alias("doc_count"), F.sum("m").alias("sales")).checkpoint()
    level1 = (pairs.groupBy("o").agg(F.sum("doc_count").alias("doc_count"), F.sum("sales").alias("sales"))
              .orderBy(F.col("doc_count").desc(), F.col("o").asc()).limit(outer_size))
    level1 = level1.withColumn("rank", F.row_number().over(Window.orderBy(F.col("doc_count").desc(),
                                                                           F.col("o").asc())))
    kept = level1.select("o")
    pairs = pairs.filter(F.col("n").isNotNull()).join(F.broadcast(kept), "o", "left_semi")
    order = [F.col("sales").desc_nulls_last(), F.col("n").asc()]
    level2 = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("o").orderBy(*order))) \
        .filter(F.col("rank") <= inner_size)
    return level1.select(F.lit(1).alias("level"), F.col("o").alias("outer"), F.lit(None).cast("string")
                         .alias("inner"), "doc_count", "sales", "rank").unionByName(
        level2.select(F.lit(2).alias("level"), F.col("o").alias("outer"), F.col("n").alias("inner"),
                      "doc_count", "sales", "rank"))

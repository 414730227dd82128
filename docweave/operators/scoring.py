"""Relevance scoring: BM25 over word counts and function-score re-ranking.

Documents come as their length and the counts of the query words.  Collection statistics come from
one pass over this narrow table, scores from a second one, and the
top hits from a per-partition top-N merged once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions.clock import seconds_between
from docweave.session import ensure_checkpoint_dir

K1, B = 1.2, 0.75


def score_counts(counts: DataFrame, n_words: int, k1: float = K1, b: float = B) -> DataFrame:
    """``score``: BM25 from each document's length ``dl`` and its frequencies ``tf0``, ``tf1``... of the query words."""
    ensure_checkpoint_dir(counts.sparkSession)
    slim = counts.checkpoint(eager=True)
    stats = slim.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"),
                     *[F.count_if(F.col(f"tf{i}") > 0).alias(f"df{i}") for i in range(n_words)]).first()
    n_docs, avgdl = stats["n_docs"], stats["avgdl"] or 0.0
    score = F.lit(0.0)
    dl = F.col("dl").cast("double")
    for i in range(n_words):
        n = stats[f"df{i}"]
        idf = math.log(1 + (n_docs - n + 0.5) / (n + 0.5))
        f = F.col(f"tf{i}").cast("double")
        norm = (1 - b + b * dl / F.lit(avgdl)) if avgdl else F.lit(1.0)
        score = score + F.lit(idf) * f * (k1 + 1) / (f + F.lit(k1) * norm)
    return slim.withColumn("score", score)


def top_hits(scored: DataFrame, k: int, id_col: str, score_col: str = "score", min_score: float = 0.0) -> DataFrame:
    """The ``k`` best documents with score above ``min_score``, ties by smaller id, ranked from 1."""
    order = [F.col(score_col).desc(), F.col(id_col).asc()]
    top = scored.filter(F.col(score_col) > min_score).orderBy(*order).limit(k)
    # At most k rows remain.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def field_value_factor(c: Column, factor: float = 1.0, modifier: str = "log1p", missing: float = 0.0) -> Column:
    v = F.coalesce(c.cast("double"), F.lit(missing)) * factor
    if modifier == "log1p":
        return F.log1p(F.greatest(v, F.lit(0.0)))
    if modifier == "sqrt":
        return F.sqrt(F.greatest(v, F.lit(0.0)))
    return v


def exp_decay(ts: Column, origin: Column, scale_days: float, decay: float = 0.5, offset_days: float = 0.0) -> Column:
    """Exponential decay on the distance in days from ``origin``: ``decay`` at ``scale_days`` beyond the offset.

    A document without the date is not penalized (factor 1).
    """
    days = F.abs(seconds_between(ts, origin).cast("double") / 86400.0)
    dist = F.greatest(days - F.lit(offset_days), F.lit(0.0))
    return F.when(ts.isNull(), F.lit(1.0)).otherwise(F.exp(F.lit(math.log(decay) / scale_days) * dist))


def filter_weight(pred: Column, weight: float) -> Column:
    return F.when(F.coalesce(pred, F.lit(False)), F.lit(weight)).otherwise(F.lit(1.0))

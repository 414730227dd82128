"""Semantic models: named metrics by dimension over declared many-to-one relationships.

A model names datasets, the many-to-one relationships between them and
aggregate metrics over a fact.  A query picks dimension columns; each one is
reached from the fact along the unique relationship path to its dataset (an
ambiguous or missing path is rejected).  Joins are left joins, so a broken path
gives a null dimension, and the far end of a path joins first, so dimension
chains are assembled before they meet the large fact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Relationship:
    """``source.column`` references ``target.key`` (many to one, optional)."""
    source: str
    column: str
    target: str
    key: str


@dataclass
class SemanticModel:
    datasets: dict[str, DataFrame]
    relationships: list[Relationship]
    metrics: dict[str, Column] = field(default_factory=dict)

    def path(self, fact: str, dataset: str) -> list[Relationship]:
        """The unique relationship path from ``fact`` to ``dataset``."""
        found: list[list[Relationship]] = []

        def walk(node: str, trail: list[Relationship]):
            if node == dataset:
                found.append(trail)
                return
            for r in self.relationships:
                if r.source == node and all(r.target != t.source for t in trail) and r.target != fact:
                    walk(r.target, trail + [r])
        walk(fact, [])
        if not found:
            raise ValueError(f"no relationship path from {fact} to {dataset}")
        if len(found) > 1:
            raise ValueError(f"ambiguous relationship paths from {fact} to {dataset}")
        return found[0]

    def query(self, fact: str, dimensions: dict[str, tuple[str, str]], metrics: list[str]) -> DataFrame:
        """Group the fact by ``dimensions`` (output name -> (dataset, column)) and compute ``metrics``."""
        edges: dict[str, list[Relationship]] = {}
        needed: dict[str, set[str]] = {}
        for ds, col in dimensions.values():
            needed.setdefault(ds, set()).add(col)
            if ds == fact:
                continue
            for r in self.path(fact, ds):
                bucket = edges.setdefault(r.source, [])
                if r not in bucket:
                    bucket.append(r)

        def build(name: str, prefix: str) -> DataFrame:
            df = self.datasets[name]
            own = {c: f"{prefix}{c}" for c in df.columns}
            out = df.select(*[F.col(c).alias(a) for c, a in own.items()])
            for r in edges.get(name, []):
                child = build(r.target, f"{prefix}{r.column}__{r.target}__")
                child_key = f"{prefix}{r.column}__{r.target}__{r.key}"
                out = out.join(child, out[own[r.column]] == child[child_key], "left")
            return out

        joined = build(fact, "")

        def resolve(ds: str, col: str) -> str:
            if ds == fact:
                return col
            prefix = "".join(f"{r.column}__{r.target}__" for r in self.path(fact, ds))
            return prefix + col

        dims = [F.col(resolve(ds, col)).alias(name) for name, (ds, col) in dimensions.items()]
        fact_cols = [F.col(c) for c in self.datasets[fact].columns]
        base = joined.select(*dims, *fact_cols)
        return base.groupBy(*dimensions).agg(*[self.metrics[m].alias(m) for m in metrics])

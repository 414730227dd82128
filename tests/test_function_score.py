"""Scores of the re-scored search against the same factors worked out in plain Python."""

import math

import pytest

from docweave.operators.documents import order_documents
from docweave.plans import search
from docweave.sources.tables import Sources


def test_scores_multiply_relevance_value_recency_and_country(spark, tiny):
    relevance = {r["order_id"]: r["score"] for r in search.relevance_rank(spark, tiny).collect()}
    scores = {r["order_id"]: r["score"] for r in search.function_score_search(spark, tiny).collect()}
    orders = order_documents(Sources(spark, tiny), line_leaves=("quantity",)).select(
        "order_id", "order_date", "total_amount", "customer.country").collect()
    seen = 0
    for order_id, date, total, country in orders:
        if order_id in relevance:
            days = abs((date - search.SCORE_AS_OF).total_seconds()) / 86400 if date else 0
            expected = (relevance[order_id] * math.log1p(float(total) / 1000) * 0.5 ** (days / 365)
                        * (2 if country == "USA" else 1))
            assert scores.get(order_id) == (pytest.approx(expected) if expected >= 1 else None)
            seen += expected >= 1
    assert seen

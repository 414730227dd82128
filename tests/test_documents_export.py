import glob
import json
import os

import pytest
from docweave.operators import documents as docs
from docweave.plans import documents as D
from docweave.plans import quality as Q
from docweave.plans import search as S

from tests.conftest import check_against_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_order_documents_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    check_against_sql(D.order_documents_build(spark, source), source, S.ORDER_DOCUMENTS_BUILD_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flatten_matches_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    check_against_sql(D.flatten_order_documents(spark, source), source, D.FLATTEN_ORDER_DOCUMENTS_SQL)


def test_lineage_audit_confirms_the_declared_sources(spark, tiny):
    audit = Q.lineage_audit(spark, tiny).collect()
    joined = {(r["field"], r["frame_column"]) for r in audit if r["verdict"] == "joined"}
    assert {("customer.companyName", "purchase_orders.customer_code"), ("employee.title", "purchase_orders.employee_id"),
            ("product.categoryName", "products.category_id"), ("orderDate", "order_details.order_id")} <= joined
    assert not joined & {("unitPrice", key) for key in Q.JOIN_KEYS}
    rows = [r for r in audit if r["verdict"] != "joined"]
    assert {r["verdict"] for r in rows} == {"confirmed"}
    declared = {(f.target, s) for f in docs.order_line_spec().fields for s in f.sources}
    assert {(r["field"], r["declared_sources"]) for r in rows} == declared


def test_lineage_audit_stores_no_copies_of_the_lines(spark, tiny, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("lines were stored")

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", refuse)
    assert {"confirmed", "joined"} == {r["verdict"] for r in Q.lineage_audit(spark, tiny).collect()}

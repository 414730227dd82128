from docweave.operators import documents as docs
from docweave.plans import documents as P
from docweave.sources.tables import Sources

from tests.conftest import assert_same_rows, check_against_sql, spark_rows


def test_order_line_documents_match_sql(spark, sf001):
    check_against_sql(P.order_line_documents(spark, sf001), sf001, P.ORDER_LINE_DOCUMENTS_SQL)


def test_order_line_documents_odd_rows(spark, odd):
    check_against_sql(P.order_line_documents(spark, odd), odd, P.ORDER_LINE_DOCUMENTS_SQL)


def test_country_revenue_match_sql(spark, sf001, odd):
    check_against_sql(P.country_revenue(spark, sf001), sf001, P.COUNTRY_REVENUE_SQL)
    check_against_sql(P.country_revenue(spark, odd), odd, P.COUNTRY_REVENUE_SQL)


def test_lines_counted_by_order_are_as_many_as_the_joined_lines(spark, tiny):
    src = Sources(spark, tiny)
    assert docs.count_order_lines(src.with_tables(order_details=src.order_details.limit(0))) == 0
    twice = {name: src.table(name).unionAll(src.table(name).limit(20)) for name in ("purchase_orders", "staff", "order_details")}
    for source in (src, src.with_tables(**twice)):
        assert docs.count_order_lines(source) == docs.order_lines(source).count() > 0


def test_many_lines_are_joined_in_tasks_of_bounded_size(spark, tiny, monkeypatch):
    def join_plan():
        return docs.order_lines(src)._jdf.queryExecution().optimizedPlan().toString()

    src = Sources(spark, tiny)
    expected = spark_rows(docs.order_lines(src))
    assert "RepartitionByExpression" not in join_plan()
    lines = src.order_details.count()
    monkeypatch.setattr(docs, "LINES_PER_TASK", 100)
    assert join_plan().count("RepartitionByExpression [order_id") == 2 and f", {lines // 100}" in join_plan()
    assert_same_rows(spark_rows(docs.order_lines(src)), expected)

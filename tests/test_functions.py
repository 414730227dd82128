import pytest

from docweave.plans import functions as Fn

from tests.conftest import check_against_sql

CASES = [
    (Fn.order_line_filters, Fn.ORDER_LINE_FILTERS_SQL),
    (Fn.customer_text_functions, Fn.CUSTOMER_TEXT_FUNCTIONS_SQL),
    (Fn.order_value_functions, Fn.ORDER_VALUE_FUNCTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    check_against_sql(job(spark, source), source, sql)

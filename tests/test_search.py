import pytest
from docweave.operators import search as s
from docweave.plans import search as S

from tests.conftest import check_against_sql, spark_rows

CASES = [
    (S.term_search, S.TERM_SEARCH_SQL),
    (S.range_date_search, S.RANGE_DATE_SEARCH_SQL),
    (S.prefix_search, S.PREFIX_SEARCH_SQL),
    (S.missing_field_search, S.MISSING_FIELD_SEARCH_SQL),
    (S.boolean_clause_search, S.BOOLEAN_CLAUSE_SEARCH_SQL),
    (S.min_should_match_search, S.MIN_SHOULD_MATCH_SEARCH_SQL),
    (S.nested_line_search, S.NESTED_LINE_SEARCH_SQL),
    (S.match_search, S.MATCH_SEARCH_SQL),
    (S.phrase_search, S.PHRASE_SEARCH_SQL),
    (S.synonym_search, S.SYNONYM_SEARCH_SQL),
    (S.keyword_normalized_terms, S.KEYWORD_NORMALIZED_TERMS_SQL),
    (S.autocomplete_search, S.AUTOCOMPLETE_SEARCH_SQL),
    (S.relevance_rank, S.RELEVANCE_RANK_SQL),
    (S.fuzzy_search, S.FUZZY_SEARCH_SQL),
    (S.multi_field_search, S.MULTI_FIELD_SEARCH_SQL),
    (S.search_request_sql, S.SEARCH_REQUEST_SQL_SQL),
    (S.search_request, S.SEARCH_REQUEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    check_against_sql(job(spark, source), source, sql)


def test_predicate_and_negation_partition_rows(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("b", None)], "k string, v int")
    p = s.leaf(df["k"] == "a")
    assert df.filter(p).count() + df.filter(~p).count() == df.count()


def test_unknown_fields_are_all_reported(spark):
    with pytest.raises(s.RequestError) as err:
        s.compile_request(("and", [("term", "Nope", 1), ("prefix", "Also", "x")]), {"Known": None})
    assert "Nope" in str(err.value) and "Also" in str(err.value)


def test_sql_profile_escapes_wildcards_and_drops_nulls(spark):
    df = spark.createDataFrame([("50%_off",), ("50xxoff",), (None,)], "name string")
    where = s.compile_request(("match", "Name", "50%_"), {"Name": df["name"]}, "sql")
    assert [r[0] for r in df.filter(where).collect()] == ["50%_off"]
    negated = s.compile_request(("not", ("match", "Name", "50%_")), {"Name": df["name"]}, "sql")
    assert [r[0] for r in df.filter(negated).collect()] == ["50xxoff"]


def test_date_math_rounds_down_for_lower_and_up_for_upper():
    import datetime as dt
    now = dt.datetime(2024, 12, 31, 12, 0, 0)
    assert s.date_math("now-90d/d", now, upper=False) == dt.datetime(2024, 10, 2)
    assert s.date_math("now/d", now, upper=True) == dt.datetime(2024, 12, 31, 23, 59, 59, 999999)
    assert s.date_math("now-1M/M", now, upper=True) == dt.datetime(2024, 11, 30, 23, 59, 59, 999999)


def plain_distance(a, b):
    d = {(i, j): max(i, j) for i in range(len(a) + 1) for j in range(len(b) + 1) if not i or not j}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_match_options_equal_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    check_against_sql(S.match_options_search(spark, path), path, S.MATCH_OPTIONS_SEARCH_SQL)


def test_autocomplete_ignores_input_words_longer_than_the_index(spark):
    products = spark.createDataFrame([(1, "Supercalifragilisticexpialidocious Jam")], "product_id bigint, product_name string")
    inputs = spark.createDataFrame([("supercalifragilisticexpi",), ("jam super",)], "input string")
    got = spark_rows(S.autocomplete(products, inputs))
    assert got == [("jam super", 1, "Supercalifragilisticexpialidocious Jam")]


def test_wildcards_treat_percent_and_underscore_literally(spark):
    df = spark.createDataFrame([("AxC-001",), ("A%C-00",), ("AC-00",), ("a_c-00",), ("AbCd-009 ",), (None,)], "c string")
    got = sorted(r[0] for r in df.filter(s.wildcard(df["c"], "A?C*-00*")).collect())
    assert got == ["A%C-00", "AbCd-009 ", "AxC-001"]
    pct = sorted(r[0] for r in df.filter(s.wildcard(df["c"], "A%C*")).collect())
    assert pct == ["A%C-00"]


def test_minimum_should_match_forms():
    assert s.min_should_required(4, 2) == 2
    assert s.min_should_required(4, -1) == 3
    assert s.min_should_required(4, "75%") == 3
    assert s.min_should_required(3, "75%") == 2
    assert s.min_should_required(4, "-25%") == 3
    assert s.min_should_required(3, "3<75%") == 3
    assert s.min_should_required(5, "3<75%") == 3
    assert s.min_should_required(2, 7) == 2

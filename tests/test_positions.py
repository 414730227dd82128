from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docweave.operators import positions as P



rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-3, 3), st.integers(0, 50)),
                         min_size=0, max_size=60)


def _frame(spark, rows):
    data = [(g, v, i, w) for i, (g, v, w) in enumerate(rows)]
    return spark.createDataFrame(data, "g string, v int, id int, w int").repartition(3)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy)
def test_row_numbers_and_ranks_match_sorting(spark, rows):
    df = _frame(spark, rows)
    got = {r["id"]: (r["row_number"], r["rank"]) for r in P.with_rank(
        P.with_row_number(df, [F.col("v").desc(), "id"], ["g"]), [F.col("v").desc(), "id"], ["v"], ["g"]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted(((v, i) for i, (gg, v, _) in enumerate(rows) if gg == g), key=lambda t: (-t[0], t[1]))
        for pos, (v, i) in enumerate(members):
            first = next(k for k, (vv, _) in enumerate(members) if vv == v)
            expected[i] = (pos + 1, first + 1)
    assert got == expected


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy)
def test_weights_before_are_prefix_sums(spark, rows):
    df = _frame(spark, rows)
    out = P.with_weights_before(df, ["v", "id"], {"before": F.col("w")}, row_number="n")
    got = {r["id"]: (r["before"], r["n"]) for r in out.collect()}
    ordered = sorted(range(len(rows)), key=lambda i: (rows[i][1], i))
    expected, acc = {}, 0
    for pos, i in enumerate(ordered):
        expected[i] = (acc, pos + 1)
        acc += rows[i][2]
    assert got == expected


def test_next_row_is_found_across_partitions(spark):
    from docweave.operators.positions import with_next

    # One group holds most rows, so it spans several sorted partitions.
    rows = [("hot", i) for i in range(3000)] + [("small", 7), ("small", 9), (None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(6)
    found = {(r.g, r.v): r.after for r in with_next(df, ["v"], ["g"], {"after": "v"}).collect()}
    assert found == {("hot", i): i + 1 if i < 2999 else None for i in range(3000)} | {
        ("small", 7): 9, ("small", 9): None, (None, 1): 2, (None, 2): None}

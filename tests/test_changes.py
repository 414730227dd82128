import datetime as dt

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docweave.operators import cdc
from docweave.operators import changes as ch
from docweave.plans import changes as C

from tests.conftest import assert_same_rows, check_against_sql, spark_rows

CASES = [
    (C.account_upsert, C.ACCOUNT_UPSERT_SQL),
    (C.account_insert_ignore, C.ACCOUNT_INSERT_IGNORE_SQL),
    (C.account_insert_returning, C.ACCOUNT_INSERT_RETURNING_SQL),
    (C.account_replace, C.ACCOUNT_REPLACE_SQL),
    (C.account_upsert_nullsafe, C.ACCOUNT_UPSERT_NULLSAFE_SQL),
    (C.customer_key_assign, C.CUSTOMER_KEY_ASSIGN_SQL),
    (C.freight_fix_update, C.FREIGHT_FIX_UPDATE_SQL),
    (C.bad_line_delete, C.BAD_LINE_DELETE_SQL),
    (C.account_diff, C.ACCOUNT_DIFF_SQL),
    (C.diff_apply, C.DIFF_APPLY_SQL),
    (C.change_latest_state, C.CHANGE_LATEST_STATE_SQL),
    (C.document_history, C.DOCUMENT_HISTORY_SQL),
    (C.snapshot_delta_events, C.SNAPSHOT_DELTA_EVENTS_SQL),
    (C.parent_fanout_rebuild, C.PARENT_FANOUT_REBUILD_SQL),
    (C.change_cutover, C.CHANGE_CUTOVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    check_against_sql(job(spark, source), source, sql)


def test_applying_the_whole_diff_gives_the_incoming_table(spark, odd):
    prev = spark.read.parquet(f"{odd}/accounts_prev.parquet")
    cur = spark.read.parquet(f"{odd}/accounts.parquet")
    nxt = ch.apply_diff(prev, ch.diff(prev, cur, ["customer_code"]), ["customer_code"]).drop("origin")
    assert_same_rows(spark_rows(nxt), spark_rows(cur))


def _events(rows):
    return pd.DataFrame(rows, columns=["doc_id", "version", "op", "source_ts", "arrived_at", "doc"])


def _brute_retention(pdf: pd.DataFrame, hours=72):
    """Sequential replay of the feed, one event at a time, as the specification describes."""
    pdf = pdf.assign(d=(pdf.op == "delete").astype(int)).sort_values(
        ["arrived_at", "version", "d"], ascending=[True, True, False], kind="mergesort")
    state, lost = {}, {}
    for r in pdf.itertuples():
        s = state.get(r.doc_id)
        if s and s["deleted"] and r.arrived_at > s["expires"]:
            lost[r.doc_id] = max(s["version"], lost.get(r.doc_id, s["version"]))
            state.pop(r.doc_id)
            s = None
        if s is None or r.version > s["version"] or (r.version == s["version"] and r.d):
            if r.version > lost.get(r.doc_id, r.version):
                del lost[r.doc_id]
            res = r.doc_id in lost and not r.d and r.version < lost[r.doc_id]
            state[r.doc_id] = {"version": r.version, "deleted": bool(r.d),
                               "expires": r.source_ts + pd.Timedelta(hours=hours) if r.d else None,
                               "res": bool(res or (s is not None and s["res"]))}
    last = pdf.arrived_at.max()
    return [(k, v["version"], v["deleted"], v["res"]) for k, v in state.items()
            if not (v["deleted"] and v["expires"] < last)]


def test_tombstone_retention_against_sequential_replay(spark, sf001):
    events = spark.read.parquet(f"{sf001}/line_changes.parquet")
    valid, _ = cdc.split_events(events)
    pdf = valid.toPandas()
    assert_same_rows(spark_rows(cdc.retention_state(valid)), _brute_retention(pdf))


def test_resurrection_needs_a_version_below_the_expired_one(spark):
    t0, hour = dt.datetime(2025, 1, 1), dt.timedelta(hours=1)
    # Events made up for this test: a delete at version 5 expires, then others arrive.
    gone = [(i, 5, "delete", t0, t0, None) for i in ("equal", "between")]
    late = t0 + 100 * hour
    rows = gone + [("equal", 5, "upsert", t0, late, "{}"), ("between", 2, "delete", late, late, None),
                   ("between", 3, "upsert", t0, late + hour, "{}")]
    events = spark.createDataFrame(rows, "doc_id string, version long, op string, source_ts timestamp_ntz, "
                                         "arrived_at timestamp_ntz, doc string")
    flags = {r["doc_id"]: r["resurrected"] for r in cdc.retention_state(events).collect()}
    assert flags == {"equal": False, "between": True}


def test_tombstone_expiry_allows_resurrection(spark):
    t0 = dt.datetime(2025, 1, 1)
    h = dt.timedelta(hours=1)
    # Made-up events for the test: a delete at version 5, then a late upsert at version 3 that
    # arrives after the 72-hour retention and resurrects the id.
    rows = [("a", 4, "upsert", t0, t0, "{}"), ("a", 5, "delete", t0 + h, t0 + h, None),
            ("a", 3, "upsert", t0, t0 + 80 * h, "{}"),
            ("b", 2, "delete", t0, t0, None), ("b", 1, "upsert", t0, t0 + 10 * h, "{}"),
            ("c", 1, "delete", t0, t0, None), ("d", 2, "delete", t0 + 90 * h, t0 + 90 * h, None),
            ("z", 1, "upsert", t0, t0 + 100 * h, "{}")]
    schema = "doc_id string, version bigint, op string, source_ts timestamp_ntz, arrived_at timestamp_ntz, doc string"
    got = {r[0]: r[1:] for r in spark_rows(cdc.retention_state(spark.createDataFrame(rows, schema)))}
    assert got["a"] == (3, False, True)
    assert "b" not in got and "c" not in got
    assert got["d"] == (2, True, False)
    assert got["z"] == (1, False, False)


def test_latest_state_ignores_order_and_duplicates(spark, sf001):
    events = spark.read.parquet(f"{sf001}/line_changes.parquet")
    valid, _ = cdc.split_events(events)
    once = spark_rows(cdc.latest_state(valid))
    twice = spark_rows(cdc.latest_state(valid.unionByName(valid).orderBy("arrived_at", ascending=False)))
    assert_same_rows(twice, once)


def test_history_shows_past_states_and_ignores_order_and_repeats(spark, odd):
    valid, _ = cdc.split_events(spark.read.parquet(f"{odd}/line_changes.parquet"))
    history = cdc.version_history(valid.unionByName(valid).orderBy("arrived_at", ascending=False))
    assert_same_rows(spark_rows(history), spark_rows(cdc.version_history(valid)))
    for version in [r[0] for r in valid.selectExpr("explode(percentile_approx(version, array(0.2, 0.7, 1.0)))").collect()]:
        then = cdc.latest_state(valid.where(f"version <= {version}")).where("not deleted")
        assert_same_rows(spark_rows(cdc.as_of_version(history, version).select("doc_id", "version", "deleted", "doc")), spark_rows(then))


_rows = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", "k4", "k5"]), st.sampled_from(["a", "b", None]),
                           st.sampled_from(["x", None])), max_size=6, unique_by=lambda r: r[0])


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(old=_rows, new=_rows)
def test_diff_and_upsert_laws(spark, old, new):
    schema = "k string, v string, w string"
    o, n = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    applied = ch.apply_diff(o, ch.diff(o, n, ["k"]), ["k"]).drop("origin")
    assert sorted(spark_rows(applied), key=str) == sorted([tuple(r) for r in new], key=str)
    up = spark_rows(ch.upsert(o, n, ["k"], ["v"]))
    assert sorted(r[0] for r in up) == sorted({r[0] for r in old} | {r[0] for r in new})
    new_by_key, old_by_key = {r[0]: r for r in new}, {r[0]: r for r in old}
    for k, v, w, action in up:
        if action == "updated":
            assert v == new_by_key[k][1] and w == old_by_key[k][2]


def test_cutover_winners_without_sorting_ids(spark):
    snapshot = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("d",)], "doc_id string")
    events = spark.createDataFrame(
        [("a", 4, "upsert"), ("b", 5, "upsert"), ("c", 5, "upsert"), ("c", 5, "delete"), ("d", 6, "delete"), ("d", 7, "upsert"),
         ("e", 1, "delete"), ("e", 1, "upsert")], "doc_id string, version long, op string")
    state = cdc.cutover_state(snapshot, events, 5)
    assert {tuple(r) for r in state.collect()} == {
        ("a", 5, False, "snapshot"), ("b", 5, False, "change"), ("c", 5, True, "change"), ("d", 7, False, "change"),
        ("e", 1, True, "change")}
    assert "SortAggregate" not in state._jdf.queryExecution().executedPlan().toString()

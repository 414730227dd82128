import pytest

from tests.conftest import assert_same_rows


def _chains(rows):
    """Brute-force reporting chains from (employee_id, reports_to) pairs."""
    parent = dict(rows)
    out = []
    for emp in parent:
        path, cur, complete = [emp], emp, False
        while True:
            nxt = parent[cur]
            if nxt is None:
                complete = True
                break
            if nxt not in parent or nxt in path:
                break
            path.append(nxt)
            cur = nxt
        out.append((emp, len(path) - 1, path[-1], tuple(reversed(path)), complete))
    return out


def test_reporting_chain_stops_at_loops_and_missing_managers(spark):
    staff = spark.createDataFrame([(1, None), (2, 1), (3, 4), (4, 3), (5, 99), (6, 5)],
                                  "employee_id bigint, reports_to bigint")
    from docweave.operators import hierarchy
    walked = hierarchy.climb(staff, "employee_id", "reports_to")
    got = {r["node"]: (list(r["path"]), r["stop"]) for r in walked.collect()}
    assert got[2] == ([2, 1], "root")
    assert got[3] == ([3, 4], "loop")
    assert got[6] == ([6, 5], "missing")


def test_long_chains_and_loops_are_followed_to_their_end(spark):
    from docweave.operators import hierarchy

    chain = [(i, i - 1 if i else None) for i in range(300)]
    loop = [(1000 + i, 1000 + (i + 1) % 7) for i in range(7)] + [(2000, 1003), (2001, 2000), (3000, 3000)]
    nodes = spark.createDataFrame(chain + loop, "employee_id bigint, reports_to bigint")
    walked = hierarchy.climb(nodes, "employee_id", "reports_to")
    found = [(r["node"], len(r["path"]) - 1, r["path"][-1], tuple(reversed(r["path"])), r["stop"] == hierarchy.ROOT) for r in walked.collect()]
    assert_same_rows(found, _chains(chain + loop))

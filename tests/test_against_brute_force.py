"""Jobs without an SQL statement, checked against the direct statement of the rule."""

import pytest

from linkrank.plans import ranking, vectors
from tests import brute

TOL = 1e-6


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def history(base):
    return brute.rounds(brute.link_edges(base), 10)


def close(a, b):
    return abs(a - b) <= TOL


def test_zero_rank_nodes(spark, base, history):
    got = {r["node"]: r["since"] for r in ranking.zero_rank_nodes(spark, base).collect()}
    want = {}
    for node, v in history[10].items():
        if v == 0.0:
            k = 10
            while k - 1 >= 0 and history[k - 1].get(node) == 0.0:
                k -= 1
            want[node] = k
    assert got == want and len(want) > 0


def test_round_deltas(spark, base, history):
    got = {r["iteration"]: r for r in ranking.round_deltas(spark, base).collect()}
    for k in range(1, 11):
        deltas = [abs(v - history[k - 1].get(n, 0.0)) for n, v in history[k].items()]
        assert close(got[k]["max_abs_delta"], max(deltas))
        assert abs(got[k]["sum_abs_delta"] - sum(deltas)) <= TOL * len(deltas)


def test_rounds_until_stable(spark, base):
    edges = brute.link_edges(base)
    hist = brute.rounds(edges, 100)
    k = next(
        (k for k in range(1, 101) if all(abs(v - hist[k - 1].get(n, 0.0)) <= 1e-6 for n, v in hist[k].items())), 100
    )
    got = ranking.rounds_until_stable(spark, base).collect()
    assert {r["rounds"] for r in got} == {k}
    assert all(close(r["rank"], hist[k][r["node"]]) for r in got)


def test_top_contributors(spark, base, history):
    edges = brute.link_edges(base)
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    sent = {}
    for s, t in edges:
        sent[(t, s)] = sent.get((t, s), 0.0) + (1.0 / out[s] * history[9].get(s, 0.0)) * brute.D
    per = {}
    for (t, s), m in sent.items():
        per.setdefault(t, []).append((-m, s.encode(), s, m))
    want = {(t, i + 1): (x[2], x[3]) for t, xs in per.items() for i, x in enumerate(sorted(xs)[:3])}
    got = {(r["node"], r["place"]): (r["src"], r["mass"]) for r in ranking.top_contributors(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-12 for k in want)


def test_damping_sweep_and_compare(spark, base):
    edges = brute.link_edges(base)
    got = {(r["damping"], r["node"]): r["rank"] for r in ranking.damping_sweep(spark, base).collect()}
    for d in ranking.SWEEP:
        want = brute.rounds(edges, 10, d)[10]
        assert all(close(got[(d, n)], v) for n, v in want.items())
        assert len([k for k in got if k[0] == d]) == len(want)
    cmp = ranking.compare_damping(spark, base).collect()
    a, b = brute.rounds(edges, 10, 0.85)[10], brute.rounds(edges, 10, 0.5)[10]
    assert len(cmp) == len(a)
    assert all(close(r["rank_a"], a[r["node"]]) and close(r["rank_b"], b[r["node"]]) for r in cmp)


def test_host_jobs(spark, base, history):
    edges = brute.link_edges(base)
    hosted = [(brute.host(s), brute.host(t)) for s, t in edges]
    hedges = [(s, t) for s, t in hosted if s is not None and t is not None]
    want = brute.rounds(hedges, 10)[10]
    got = {r["host"]: r["rank"] for r in ranking.host_rank(spark, base).collect()}
    assert got.keys() == want.keys() and all(close(got[h], want[h]) for h in want)
    totals = {}
    for n, v in history[10].items():
        h = brute.host(n)
        if h is not None:
            p, t, m = totals.get(h, (0, 0.0, 0.0))
            totals[h] = (p + 1, t + v, max(m, v))
    got_t = {r["host"]: (r["pages"], r["total_rank"], r["max_rank"]) for r in ranking.host_rank_totals(spark, base).collect()}
    assert got_t.keys() == totals.keys()
    assert all(got_t[h][0] == totals[h][0] and abs(got_t[h][1] - totals[h][1]) < 1e-6 * totals[h][0] for h in totals)
    best = ranking.top_pages_per_host(spark, base).collect()
    for r in best:
        same = sorted(
            ((-v, n.encode(), n) for n, v in history[10].items() if brute.host(n) == r["host"])
        )
        assert same[r["place"] - 1][2] == r["node"] or close(-same[r["place"] - 1][0], r["rank"])


def test_rank_from_vector(spark, base):
    import duckdb

    rows = duckdb.sql(f"SELECT vector_id, node, rank FROM '{base}/rank_vectors.parquet'").fetchall()
    count = {}
    for v, n, _ in rows:
        count[(v, n)] = count.get((v, n), 0) + 1
    vec = {
        n: x for v, n, x in rows
        if v == 1 and count[(v, n)] == 1 and x is not None and x == x and abs(x) != float("inf") and x >= 0
    }
    want = brute.rounds(brute.link_edges(base), 10, start=vec)[10]
    got = {r["node"]: r["rank"] for r in vectors.rank_from_vector(spark, base).collect()}
    assert got.keys() == want.keys() and all(close(got[n], want[n]) for n in want)
    step = {r["node"]: r["rank"] for r in vectors.step_from_vector(spark, base).collect()}
    one = brute.rounds(brute.link_edges(base), 1, start=vec)[1]
    ends = {e for pair in brute.link_edges(base) for e in pair} | set(vec)
    assert step.keys() == ends and all(close(step[n], one.get(n, 0.0)) for n in ends)

"""Trap detection against Tarjan's algorithm; estimates against exact values."""

import random

import duckdb
import pytest

from linkrank.operators import traps as trap_search
from linkrank.operators.traps import rank_traps
from linkrank.operators.walks import walk_estimate
from linkrank.plans import estimates
from tests import brute


def sink_components(edges):
    """Traps by Tarjan's strongly connected components: closed, with an inside link."""
    graph = {}
    for s, t in edges:
        graph.setdefault(s, set()).add(t)
        graph.setdefault(t, set())
    index, low, stack, on, comps = {}, {}, [], set(), []

    def visit(v):
        index[v] = low[v] = len(index)
        stack.append(v)
        on.add(v)
        for w in graph[v]:
            if w not in index:
                visit(w)
                low[v] = min(low[v], low[w])
            elif w in on:
                low[v] = min(low[v], index[w])
        if low[v] == index[v]:
            comp = set()
            while True:
                w = stack.pop()
                on.discard(w)
                comp.add(w)
                if w == v:
                    break
            comps.append(comp)

    for v in sorted(graph):
        if v not in index:
            visit(v)
    out = {}
    for comp in comps:
        closed = all(graph[v] <= comp for v in comp)
        inside = any(graph[v] & comp for v in comp)
        if closed and inside:
            for v in comp:
                out[v] = (min(comp, key=lambda x: x.encode()), len(comp))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_traps_match_tarjan(spark, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:02d}" for i in range(30)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(40)]
    edges += [("t1", "t2"), ("t2", "t1"), ("x", "t1"), ("s", "s"), ("d", "e")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: (r["trap"], r["size"]) for r in rank_traps(df).collect()}
    assert got == sink_components(edges)


def test_long_ways_take_few_steps_to_find_traps(spark, monkeypatch):
    """A ring, a chain into it, pages that link back and forth, and a chain to a dead end, each of 600 pages."""
    ring = [(f"r{i}", f"r{(i + 1) % 600}") for i in range(600)]
    into = [(f"i{i}", f"i{i + 1}") for i in range(599)] + [("i599", "r0")]
    both = [pair for i in range(599) for pair in ((f"b{i}", f"b{i + 1}"), (f"b{i + 1}", f"b{i}"))]
    lost = [(f"l{i}", f"l{i + 1}") for i in range(599)]
    stored, kept = [], trap_search.kept
    monkeypatch.setattr(trap_search, "kept", lambda frame, name: stored.append(name) or kept(frame, name))
    got = {r["node"]: (r["trap"], r["size"]) for r in rank_traps(spark.createDataFrame(ring + into + both + lost, "src string, dst string")).collect()}
    assert got == {f"r{i}": ("r0", 600) for i in range(600)} | {f"b{i}": ("b0", 600) for i in range(600)}
    assert len(stored) < 60


def test_traps_are_found_across_blocks_of_links(spark, monkeypatch):
    monkeypatch.setattr(trap_search, "_BLOCK", 5)
    edges = [(f"n{i}", f"n{(i + 1) % 12}") for i in range(12)] + [("x", "n3"), ("x", "y"), ("y", "x"), ("z", "z"), ("z", "end")]
    got = {r["node"]: (r["trap"], r["size"]) for r in rank_traps(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == sink_components(edges)


def test_walk_estimate_is_close_on_a_small_graph(spark):
    edges = [("A", "B"), ("A", "C"), ("A", "D"), ("B", "A"), ("B", "D"), ("C", "A"), ("D", "B"), ("D", "C"), ("C", "E")]
    df = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(edges)], "edge_id long, src string, dst string")
    est = {r["node"]: r["rank"] for r in walk_estimate(df, "edge_id", 4, walkers=4000).collect()}
    exact = brute.rounds(edges, 4)[4]
    assert all(abs(est.get(n, 0.0) - v) < 0.06 for n, v in exact.items())


def test_approx_node_count_within_bound(spark, data_root):
    base = f"{data_root}/sf0.01"
    edges = brute.link_edges(base)
    nodes = len({e for pair in edges for e in pair})
    pairs = len(set(edges))
    got = estimates.approx_node_count(spark, base).first()
    assert abs(got["nodes"] - nodes) <= 0.02 * nodes
    assert abs(got["edges"] - pairs) <= 0.02 * pairs


def test_heavy_hitters_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    edges = brute.link_edges(base)
    indeg = {}
    for _, t in edges:
        indeg[t] = indeg.get(t, 0) + 1
    n = len(edges)
    got = {r["node"]: r["links"] for r in estimates.approx_top_in_degree(spark, base).collect()}
    assert {v for v, c in indeg.items() if c >= 0.001 * n} <= set(got)
    assert all(indeg[v] >= 0.0005 * n and abs(got[v] - indeg[v]) <= 0.0001 * n for v in got)


def test_rank_quantiles_within_bound(spark, data_root):
    base = f"{data_root}/sf0.01"
    ranks = sorted(brute.rounds(brute.link_edges(base), 10)[10].values())
    n = len(ranks)
    for r in estimates.approx_rank_quantiles(spark, base).collect():
        lo = sum(1 for x in ranks if x < r["value"])
        hi = sum(1 for x in ranks if x <= r["value"])
        target = r["q"] * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_host_counts_within_bound(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = duckdb.sql(
        f"SELECT DISTINCT edge_id, src, dst, seen_at FROM '{base}/link_edges.parquet' "
        "WHERE src IS NOT NULL AND src <> '' AND dst IS NOT NULL AND dst <> ''"
    ).fetchall()
    per_day = {}
    for _, s, t, seen in rows:
        day = seen.date()
        for h in (brute.host(s), brute.host(t)):
            if h is not None:
                per_day.setdefault(day, set()).add(h)
    got = {r["day_start"].date(): r["hosts"] for r in estimates.approx_host_count(spark, base).collect()}
    assert got.keys() == per_day.keys()
    assert all(abs(got[d] - len(per_day[d])) <= 0.02 * len(per_day[d]) for d in per_day)


def test_link_share_sample(spark, data_root):
    got = estimates.approx_link_share(spark, f"{data_root}/sf0.1").collect()
    assert got and abs(sum(r["share"] for r in got) - 1.0) < 0.05
    again = estimates.approx_link_share(spark, f"{data_root}/sf0.1").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_trap_rank_share(spark, data_root):
    base = f"{data_root}/sf0.001"
    edges = brute.link_edges(base)
    traps = sink_components(edges)
    hist = brute.rounds(edges, 10)
    got = {(r["iteration"], r["trap"]): (r["size"], r["trap_rank"], r["share"]) for r in estimates.trap_rank_share(spark, base).collect()}
    want = {}
    for k, ranks in enumerate(hist):
        total = sum(ranks.values())
        for node, (trap, size) in traps.items():
            if node in ranks:
                s, held = want.get((k, trap), (size, 0.0))
                want[(k, trap)] = (size, held + ranks[node])
        for key in [key for key in want if key[0] == k]:
            size, held = want[key]
            want[key] = (size, held, held / total)
    assert got.keys() == want.keys() and len(want) > 0
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-6 for k in want)


def test_walk_estimate_from_sampled_sources_is_unbiased_in_total(spark):
    rng = random.Random(9)
    names = [f"v{i}" for i in range(200)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(1500)]
    df = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(edges)], "edge_id long, src string, dst string")
    exact = sum(brute.rounds(edges, 3)[3].values())
    est = walk_estimate(df, "edge_id", 3, walkers=200, source_fraction=0.5).agg({"rank": "sum"}).first()[0]
    assert abs(est - exact) < 0.1 * exact

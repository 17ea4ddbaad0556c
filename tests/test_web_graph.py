"""Other rankings of the web graph, the search index and closed groups of hosts."""

import datetime as dt
import random
import re
import unicodedata
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.operators import search
from linkrank.operators.surfer import random_surfer_ranks
from linkrank.operators.traps import host_traps, rank_traps
from linkrank.operators.versions import rank_versions
from linkrank.plans import web
from linkrank.sources.aliases import merge_aliases
from tests import brute
from tests.compare import assert_same, duck
from tests.test_estimates_and_traps import sink_components


def surfer(edges, d):
    names = sorted({e for pair in edges for e in pair})
    at = {v: i for i, v in enumerate(names)}
    out = Counter(s for s, _ in edges)
    m = np.zeros((len(at), len(at)))
    for s, t in edges:
        m[at[t], at[s]] += 1 / out[s]
    for v in at:
        if not out[v]:
            m[:, at[v]] = 1 / len(at)
    return dict(zip(names, np.linalg.solve(np.eye(len(at)) - d * m, np.full(len(at), 1 - d))))


@pytest.mark.parametrize("seed, d", [(1, 0.85), (2, 0.99), (3, 0.0)])
def test_random_surfer_solves_its_rule(spark, seed, d):
    """Random links with a trap, a ring, a hub, dead ends, parallel and self links."""
    r = random.Random(seed)
    edges = [(f"n{r.randrange(60)}", f"n{r.randrange(80)}") for _ in range(200)] + [("hub", f"n{i}") for i in range(50)]
    edges += [("t1", "t2"), ("t2", "t1"), ("n1", "t1"), ("n2", "c0"), ("s", "s"), ("a", "b"), ("a", "b"), ("a", "c")]
    edges += [(f"c{i}", f"c{(i + 1) % 5}") for i in range(5)]
    want = surfer(edges, d)
    got = {x["node"]: x["rank"] for x in random_surfer_ranks(spark.createDataFrame(edges, "src string, dst string"), d).collect()}
    assert got.keys() == want.keys() and all(abs(got[v] / want[v] - 1) < 1e-4 for v in want)
    assert sum(got.values()) == pytest.approx(len(want)) and min(got.values()) >= (1 - d) * (1 - 1e-4)


def test_random_surfer_of_no_links(spark):
    assert random_surfer_ranks(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_search_index(spark, data_root, out_dir):
    base = f"{data_root}/sf0.001"
    index = web.anchor_search_index(spark, base, out_dir)
    assert_same(index, duck(base, web.ANCHOR_SEARCH_INDEX_SQL, ["link_edges"]), ["term", "node"], tol=1e-6)
    term = index.groupBy("term").count().orderBy(F.desc("count"), "term").first()["term"]
    found = search.look_up(spark, out_dir, term.upper())
    assert [r.place for r in found.collect()] == list(range(1, index.where(F.col("term") == term).count() + 1))


def test_a_lookup_reads_only_slices_with_the_term(spark, out_dir):
    terms = spark.createDataFrame([(f"t{i % 40:02}", f"n{i}", 1) for i in range(4000)], "term string, node string, links long")
    ranks = spark.createDataFrame([(f"n{i}", i / 7) for i in range(4000)], "node string, rank double")
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merged, "false")  # so few rows would make one slice
    search.write_index(terms, ranks, out_dir)
    spark.conf.unset(merged)
    found = search.look_up(spark, out_dir, "t07")
    assert [r.node for r in found.collect()] == [f"n{i}" for i in range(3967, 0, -40)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*slice#", plan) and "EqualTo(term,t07)" in plan
    files = {r[0] for r in found.select(F.input_file_name()).distinct().collect()}
    every = {r[0] for r in spark.read.parquet(f"{out_dir}/terms").select(F.input_file_name()).distinct().collect()}
    assert len(every) >= 8 and 1 <= len(files) <= 2


def test_weekly_trend(spark, data_root, out_dir):
    base = f"{data_root}/sf0.001"
    sql = f"SELECT DISTINCT edge_id, src, dst, seen_at FROM '{base}/link_edges.parquet' WHERE src <> '' AND dst <> ''"
    links = [(s, t, seen.date() - dt.timedelta(days=seen.weekday())) for _, s, t, seen in duckdb.sql(sql).fetchall()]
    want, before = {}, {}
    for week in sorted({w for _, _, w in links}):
        ranks = brute.rounds([(s, t) for s, t, w in links if w <= week], 10)[10]
        places = brute.positions(ranks)
        want |= {(week, v): (ranks[v], places[v], before.get(v)) for v in ranks}
        before = places
    got = {(r.week, r.node): (r.rank, r.pos, r.previous_pos) for r in web.weekly_rank_trend(spark, base, out_dir).collect()}
    assert got == want and len({w for w, _ in want}) > 2


def test_many_versions_are_ranked_in_turns(spark, monkeypatch):
    monkeypatch.setattr("linkrank.operators.versions.VERSIONS_AT_ONCE", 3)
    r = random.Random(5)
    links = [(r.choice("abcdefgh"), r.choice("abcdefghij"), r.randrange(7)) for _ in range(60)]
    got = defaultdict(dict)
    for x in rank_versions(spark.createDataFrame(links, "src string, dst string, step int"), "step", 4).collect():
        got[x["step"]][x["node"]] = x["rank"]
    for step in range(7):
        want = brute.rounds([(s, t) for s, t, k in links if k <= step], 4)[4]
        assert got[step] == pytest.approx(want, abs=1e-6)


def test_merged_aliases(spark, data_root, out_dir):
    base = f"{data_root}/sf0.01"
    got = web.rank_merged_aliases(spark, base, out_dir)
    assert_same(got, duck(base, web.RANK_MERGED_ALIASES_SQL, ["link_edges"]), ["page"], tol=1e-6)
    assert got.where("ids > 1").count() > 10


def test_merging_pages_again_changes_nothing(spark):
    """Made-up spellings; lower-casing some of them takes them out of their normal form."""
    names = ["HTTP://Ex.org/Path?Q=A", " http://ex.org/Path?Q=A\r", "http://É.x/É", "http://e\u0301.x/E\u0301", "http://J\u030c.x", "No Scheme", " \t", "a://B?C://D/E"]
    links = spark.createDataFrame([(a, b) for a in names for b in names], "src string, dst string")
    merged, ids = merge_aliases(links)
    pages = {r.id: r.page for r in ids.collect()}
    assert pages[names[0]] == pages[names[1]] == "http://ex.org/Path?Q=A" and pages[names[2]] == pages[names[3]] == "http://é.x/É"
    assert pages[names[7]] == "a://b?C://D/E" and pages["No Scheme"] == "No Scheme" and names[6] not in pages
    assert all(unicodedata.is_normalized("NFC", p) for p in pages.values())
    again = {r.id: r.page for r in merge_aliases(merged.select("src", "dst"))[1].collect()}
    assert again == {p: p for p in pages.values()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_host_traps(spark, seed):
    r = random.Random(seed)
    pages = [f"h://{'Ab' if i % 2 else 'aB'}{i % 9}.x/{i}" for i in range(60)] + ["plain", "other"]
    edges = [(r.choice(pages), r.choice(pages)) for _ in range(75)] + [(p, p) for p in r.sample(pages, 6)] + [("s://1/a", "s://2/a"), ("s://2/a", "s://1/a"), ("s://2/b", "s://1/a")]
    traps, host, all_pages = sink_components(edges), brute.host, {e for pair in edges for e in pair}
    targets, members = defaultdict(set), defaultdict(Counter)
    for s, t in edges:
        targets[host(s)].add(host(t))
    for v, (trap, _) in traps.items():
        if host(v) is not None:
            members[trap][host(v)] += 1
    sizes = Counter(map(host, all_pages))
    want = {(t, h): (n, sizes[h], len(c), all(targets[x] <= set(c) for x in c)) for t, c in members.items() for h, n in c.items()}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(x.trap, x.host): (x.pages, x.host_pages, x.trap_hosts, x.closed) for x in host_traps(df, rank_traps(df)).collect()}
    assert got == want and any(closed for *_, closed in want.values())


def site_edges(base):
    return duckdb.sql(f"SELECT src, dst FROM '{base}/site_links.parquet' WHERE src <> '' AND dst <> ''").fetchall()


def test_triangles(spark, data_root):
    base = f"{data_root}/sf0.001"
    near = defaultdict(set)
    for a, b in brute.link_edges(base) + site_edges(base):
        near[a] |= {b} - {a}
        near[b] |= {a} - {b}
    want = {v: (len(n), sum(len(near[x] & n) for x in n) // 2) for v, n in near.items()}
    got = web.page_link_triangles(spark, base).collect()
    assert {r.node: (r.neighbours, r.triangles) for r in got} == want and len(got) == len(want)
    assert all(r.clustering == (r.triangles * 2 / (r.neighbours * (r.neighbours - 1)) if r.neighbours > 1 else 0) for r in got)


def test_click_depths(spark, data_root):
    base = f"{data_root}/sf0.001"
    edges, host = site_edges(base), brute.host
    sites = {host(a) for a, _ in edges} - {None, ""}
    pages = {v for pair in edges for v in pair if host(v) in sites}
    depth = {v: (0, None) for v in pages if v.partition("://")[2][len(host(v)) :] in ("", "/")}
    while True:
        last = max((d for d, _ in depth.values()), default=0)
        offers = [(b, a) for a, b in edges if host(a) == host(b) and b not in depth and depth.get(a, (-1,))[0] == last]
        if not offers:
            break
        depth |= {b: (last + 1, min((a for x, a in offers if x == b), key=str.encode)) for b, _ in offers}
    got = web.site_click_depth(spark, base).collect()
    assert {r.node: (r.host, r.clicks, r.via) for r in got} == {v: (host(v), *depth.get(v, (None, None))) for v in pages}
    assert len(got) == len(pages) and max(d for d, _ in depth.values()) > 2


def test_numbered_graph(spark, data_root, out_dir):
    base = f"{data_root}/sf0.001"
    rows = duckdb.sql(f"SELECT DISTINCT edge_id, src, dst FROM '{base}/link_edges.parquet' WHERE src <> '' AND dst <> ''").fetchall()
    number = {v: i for i, v in enumerate(sorted({e for _, s, t in rows for e in (s, t)}, key=str.encode))}
    got = web.numbered_graph_export(spark, base, out_dir).collect()
    assert sorted(map(tuple, got)) == sorted((i, number[s], number[t]) for i, s, t in rows)
    assert {r.node: r.number for r in spark.read.parquet(f"{out_dir}/nodes").collect()} == number
    lines = [r.value for r in spark.read.text(f"{out_dir}/edges").collect()]
    assert sorted(lines) == sorted(f"{r.source}\t{r.target}" for r in got)

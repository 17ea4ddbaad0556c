"""The round rule on small graphs with values derived by hand from the rule."""

import pytest
from pyspark.sql import functions as F

from linkrank.functions.numeric import Damping, round6
from linkrank.operators.joins import attach
from linkrank.operators.rank import RankGraph, rank_links
from tests.conftest import edges_frame

GRAPHS = {
    "cycle": "AB BC CA",
    "four": "AB AC AD BA BD CA DB DC",
    "chain": "AB BC",
    "multi": "AB AB AC BA CC",
}

EXPECTED = [
    ("cycle", 10, {"A": 1.0, "B": 1.0, "C": 1.0}),
    ("four", 1, {"A": 1.425, "B": 0.858333, "C": 0.858333, "D": 0.858333}),
    ("four", 2, {"A": 1.308125, "B": 0.897291, "C": 0.897291, "D": 0.897291}),
    ("four", 3, {"A": 1.340265, "B": 0.886578, "C": 0.886578, "D": 0.886578}),
    ("four", 10, {"A": 1.333333, "B": 0.888889, "C": 0.888889, "D": 0.888889}),
    ("chain", 0, {"A": 1.0, "B": 1.0}),
    ("chain", 1, {"A": 0.15, "B": 1.0, "C": 0.85}),
    ("chain", 2, {"A": 0.0225, "B": 0.2775, "C": 0.9775}),
    ("chain", 3, {"A": 0.003375, "B": 0.06075, "C": 0.3825}),
    ("chain", 10, {"A": 0.0, "B": 0.0, "C": 0.000009}),
    ("multi", 1, {"A": 1.0, "B": 0.716667, "C": 1.283333}),
    ("multi", 2, {"A": 0.759167, "B": 0.674167, "C": 1.566666}),
    ("multi", 10, {"A": 0.203819, "B": 0.166834, "C": 2.629346}),
]


def ranks_of(df):
    return {r["node"]: r["rank"] for r in df.collect()}


@pytest.mark.parametrize("graph,rounds,expected", EXPECTED)
def test_small_graph_rounds(spark, graph, rounds, expected):
    g = RankGraph.from_edges(edges_frame(spark, GRAPHS[graph]))
    assert ranks_of(g.run(None, rounds, 0.85)) == expected


@pytest.mark.parametrize("salt_rows", [1, 2])
def test_split_sources_give_the_same_ranks(spark, salt_rows):
    edges = edges_frame(spark, GRAPHS["four"] + " AA AB AC AB EA EB EC ED")
    plain = ranks_of(RankGraph.from_edges(edges).run(None, 5, 0.85))
    split = RankGraph.from_edges(edges, salt_rows=salt_rows)
    assert split.max_salt > 1
    assert ranks_of(split.run(None, 5, 0.85)) == plain


def test_ties_by_node_and_positions(spark):
    got = rank_links(edges_frame(spark, GRAPHS["cycle"]), 10).orderBy("pos").collect()
    assert [(r["pos"], r["node"]) for r in got] == [(1, "A"), (2, "B"), (3, "C")]


def test_supplied_vector_is_left_outer(spark):
    g = RankGraph.from_edges(edges_frame(spark, GRAPHS["multi"]))
    vec = spark.createDataFrame([("B", 2.0), ("Z", 1.0)], "node string, rank double")
    assert ranks_of(g.step(vec, 0.85)) == {"A": 1.7, "B": 0.3, "C": 0.0, "Z": 0.15}


def test_damping_is_float32(spark):
    edges = spark.createDataFrame([(f"s{i}", "H") for i in range(100)], "src string, dst string")
    got = ranks_of(RankGraph.from_edges(edges).run(None, 1, 0.85))
    assert got["H"] == 85.000002
    assert Damping.of(0.85).factor == 0.8500000238418579
    assert Damping.of(0.85).keep == 0.1499999761581421


@pytest.mark.parametrize("d,expected", [(0.0, {"A": 1.0, "B": 1.0, "C": 0.0}), (1.0, {"A": 0.0, "B": 1.0, "C": 1.0})])
def test_damping_limits(spark, d, expected):
    g = RankGraph.from_edges(edges_frame(spark, GRAPHS["chain"]))
    assert ranks_of(g.run(None, 1, d)) == expected


@pytest.mark.parametrize("bad", [-0.1, 1.5, float("nan")])
def test_bad_damping_is_refused(bad):
    with pytest.raises(ValueError):
        Damping.of(bad)


def test_round6_is_half_even_on_the_exact_value(spark):
    df = spark.createDataFrame([(0.0078125,), (0.0000025,), (0.0000035,), (1234.5678905,)], "x double")
    got = [r[0] for r in df.select(round6(F.col("x"))).collect()]
    assert got == [0.007812, 0.000003, 0.000003, round(1234.5678905, 6)]


def test_resume_law(spark):
    g = RankGraph.from_edges(edges_frame(spark, GRAPHS["multi"] + " CA DA"))
    direct = ranks_of(g.run(None, 5, 0.85))
    first = g.run(None, 2, 0.85)
    assert ranks_of(g.run(first, 3, 0.85)) == direct


def test_mass_balance_law(spark):
    edges = edges_frame(spark, GRAPHS["chain"] + " AD DE BE")
    g = RankGraph.from_edges(edges)
    sources = {r["src"] for r in g.sources.collect()}
    kept = []
    g.run(None, 6, 0.85, lambda i, r: kept.append(ranks_of(r)))
    d = Damping.of(0.85).factor
    for prev, cur in zip(kept, kept[1:]):
        dead = sum(v for n, v in prev.items() if n not in sources)
        assert abs(sum(cur.values()) - (sum(prev.values()) - d * dead)) <= 1e-6 * len(cur)


def test_probabilities_sum_to_one(spark):
    from linkrank.operators.graph import transition_probabilities

    edges = edges_frame(spark, GRAPHS["multi"] + " DA DB DB DC")
    sums = transition_probabilities(edges).groupBy("src").agg(F.sum("prob").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-12 for r in sums)


def test_round_plan_stays_on_the_jvm_and_reuses_the_cached_links(spark):
    g = RankGraph.from_edges(edges_frame(spark, GRAPHS["four"]))
    plan = g.step(g.seed())._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert "InMemoryTableScan" in plan
    ranks = g.run(None, 3, 0.85)
    later = g.step(ranks)._jdf.queryExecution().optimizedPlan().toString()
    assert later.count("\n") < 60


def test_links_of_a_hot_source_are_not_shuffled_to_its_degree(spark):
    """One source holds a tenth of all links; its degree is sent to the links instead."""
    links = [(f"s{i}", f"t{i % 97}") for i in range(900)] + [("hub", f"t{i}") for i in range(100)]
    edges = spark.createDataFrame(links, "src string, dst string").checkpoint()
    degrees = edges.groupBy("src").count().checkpoint()
    joined = attach(edges, degrees, "src", "count", hot_rows=50)
    plan = joined._jdf.queryExecution().toString()
    assert "Union" in plan and "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, edges.join(degrees, "src").collect()))
    split = RankGraph.from_edges(edges, salt_rows=20)
    per_bucket = split.transitions.groupBy("src", "salt").count().agg({"count": "max"}).first()[0]
    assert split.max_salt == 5 and per_bucket < 50


def test_runs_with_several_dampings_share_their_rounds(spark):
    g = RankGraph.from_edges(edges_frame(spark, GRAPHS["multi"] + " CA DA AE"))
    together = g.run_each(4, (0.0, 0.85, 1.0))
    for i, d in enumerate((0.0, 0.85, 1.0)):
        assert ranks_of(together.where(F.col("damping") == i)) == ranks_of(g.run(None, 4, d))

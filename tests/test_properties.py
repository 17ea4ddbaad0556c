"""Properties of the round rule on random multigraphs, and plan checks."""

import random

import pytest

from linkrank.operators.rank import RankGraph
from linkrank.plans import ranking
from tests import brute


def random_edges(seed, nodes=25, rows=80):
    rng = random.Random(seed)
    names = [f"p{i}" for i in range(nodes)] + ["A", "a", "a ", "é", "é"]
    return [(rng.choice(names), rng.choice(names)) for _ in range(rows)]


@pytest.mark.parametrize("seed,partitions", [(11, 1), (12, 3), (13, 8)])
def test_random_graphs_match_the_rule(spark, seed, partitions):
    edges = random_edges(seed)
    df = spark.createDataFrame(edges, "src string, dst string").repartition(partitions)
    g = RankGraph.from_edges(df, partitions=partitions, salt_rows=3)
    kept = []
    g.run(None, 4, 0.85, lambda i, r: kept.append({x["node"]: x["rank"] for x in r.collect()}))
    want = brute.rounds(edges, 4)
    ends = {e for pair in edges for e in pair}
    for k in range(5):
        assert kept[k].keys() == want[k].keys()
        assert all(abs(kept[k][n] - want[k][n]) <= 1e-6 for n in want[k])
        assert all(v >= 0 for v in kept[k].values())
    assert all(set(kept[k]) == ends for k in range(1, 5))


def test_redelivered_rows_do_not_change_ranks(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    records = spark.read.parquet(f"{base}/link_edges.parquet")
    doubled = records.unionByName(records)
    folder = tmp_path / "data"
    doubled.write.parquet(str(folder / "link_edges.parquet"))
    a = sorted(map(tuple, ranking.rank_link_table(spark, base, str(tmp_path / "a")).collect()))
    b = sorted(map(tuple, ranking.rank_link_table(spark, str(folder), str(tmp_path / "b")).collect()))
    assert a == b


def test_links_are_not_shuffled_in_a_round_and_the_plan_does_not_grow(spark):
    edges = spark.createDataFrame(random_edges(5, rows=400), "src string, dst string")
    g = RankGraph.from_edges(edges)
    first = g.step(g.seed())
    text = first._jdf.queryExecution().executedPlan().toString()
    lines = text.split("\n")
    join = next(i for i, ln in enumerate(lines) if "SortMergeJoin" in ln or "HashJoin" in ln)
    assert "InMemoryTableScan" in lines[join + 1], text
    assert "EvalPython" not in text
    sizes = []
    ranks = g.seed()
    for _ in range(4):
        ranks = g.step(ranks).checkpoint(eager=True)
        sizes.append(len(g.step(ranks)._jdf.queryExecution().optimizedPlan().toString()))
    assert max(sizes) - min(sizes) < 200

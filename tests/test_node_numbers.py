"""Graph jobs that work on numbers instead of names."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators.numbers import NodeNumbers
from linkrank.operators.rank import RankGraph
from linkrank.plans import ranking


def edges(spark):
    return spark.createDataFrame([("A", "a"), ("a", "é"), ("é", "A"), ("A", "a "), ("A", "a")], "src string, dst string")


def test_names_come_back(spark):
    nodes = NodeNumbers(edges(spark), spark.createDataFrame([("Z",)], "node string"))
    back = nodes.named(nodes.named(nodes.edges, "src"), "dst")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, edges(spark).collect()))
    other = nodes.numbered(spark.createDataFrame([("Z", 1.0)], "node string, rank double"))
    assert [tuple(r) for r in nodes.named(other).collect()] == [("Z", 1.0)]


def test_names_with_equal_hashes_get_other_numbers(spark, monkeypatch):
    """The first way of hashing is made up here: it gives every name the same number."""
    real = NodeNumbers.number
    monkeypatch.setattr(NodeNumbers, "number", lambda self, name: real(self, name) if self._seed else F.length(name) * F.lit(0).cast("long"))
    nodes = NodeNumbers(edges(spark))
    assert nodes.edges.select("src").distinct().count() == 3


def test_rounds_send_numbers_not_names(spark, monkeypatch):
    seen = []
    start = RankGraph.__init__
    monkeypatch.setattr(RankGraph, "__init__", lambda self, rows, **kw: (seen.append(rows.schema["src"].dataType.simpleString()), start(self, rows, **kw))[1])
    got = {r.node: r.rank for r in ranking.final_ranks(edges(spark), 1).collect()}
    assert seen == ["bigint"] and got["a"] == pytest.approx(0.716667, abs=2e-6)


def test_copies_of_a_record_are_dropped_and_parallel_links_stay(spark):
    rows = [(1, "A", "B"), (1, "A", "B"), (2, "A", "B"), (3, "B", "A")]
    nodes = NodeNumbers(spark.createDataFrame(rows, "delivery long, src string, dst string"), delivery="delivery")
    back = nodes.named(nodes.named(nodes.edges, "src"), "dst")
    assert sorted(map(tuple, back.collect())) == [("A", "B"), ("A", "B"), ("B", "A")]

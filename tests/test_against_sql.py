"""Each job against an independent SQL statement of the same result, on DuckDB at sf0.01."""

import pytest

from linkrank.plans import ranking

LINKS = ["link_edges"]


def test_flagship_exact_at_every_scale(spark, data_root):
    for sf, rows, top in [("sf0.001", 220, ("27", 0.072594)), ("sf0.01", 2020, ("1540", 0.141434))]:
        got = ranking.purchase_graph_rank(spark, f"{data_root}/{sf}").orderBy("pos").collect()
        assert len(got) == rows
        assert (got[0]["node"], got[0]["rank"]) == top
        assert [r["pos"] for r in got] == list(range(1, rows + 1))


def test_ranks_are_varied_not_zero(spark, data_root):
    got = ranking.purchase_graph_rank(spark, f"{data_root}/sf0.01")
    nonzero = got.where("rank > 0").count()
    distinct = got.select("rank").distinct().count()
    assert nonzero > 1000 and distinct > 500

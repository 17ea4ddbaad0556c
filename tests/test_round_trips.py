"""Stored folders and tables: exact round trips, file order, partition overwrite, reruns."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators.ordering import add_positions, rank_order
from linkrank.operators.rank import RankGraph
from linkrank.plans import ranking
from linkrank.sources import text_io as T


def test_text_edge_list_to_every_stored_dataset(spark, tmp_path):
    src = tmp_path / "edges"
    src.mkdir()
    (src / "a.tsv").write_text("# made-up links\nA\tB\nA\tC\r\nB\tC\nC\tA\nC\tD\n\n")
    (src / "b.tsv").write_text("D\tA\tweight\n\tE\tA\n")
    edges = T.read_edge_list(spark, str(src))
    assert edges.count() == 7
    graph = RankGraph.from_edges(edges)
    ranks = graph.run(None, 3, 0.85)
    T.write_ranks(ranks, str(tmp_path / "rank3"))
    back = T.read_ranks(spark, str(tmp_path / "rank3"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ranks.collect()))
    contrib = graph.contributions(ranks).select("node", "mass")
    T.write_contributions(contrib, str(tmp_path / "unit3"))
    assert sorted(map(tuple, T.read_contributions(spark, str(tmp_path / "unit3")).collect())) == sorted(
        map(tuple, contrib.collect())
    )
    from linkrank.operators.graph import adjacency_list

    adj = adjacency_list(edges.select("src", "dst")).select("src", "dsts")
    T.write_adjacency(adj, str(tmp_path / "transition"))
    assert sorted(map(tuple, T.read_adjacency(spark, str(tmp_path / "transition")).collect())) == sorted(
        map(tuple, adj.collect())
    )


def test_malformed_edge_file_is_an_error(spark, tmp_path):
    src = tmp_path / "bad"
    src.mkdir()
    (src / "x.tsv").write_text("A\tB\nA B\n")
    with pytest.raises(ValueError, match="x.tsv:2"):
        T.read_edge_list(spark, str(src))


def test_unsafe_ids_are_refused_by_text_sinks(spark, tmp_path):
    ranks = spark.createDataFrame([("a\tb", 1.0), ("ok", 0.5)], "node string, rank double")
    rejected = T.write_ranks(ranks, str(tmp_path / "r"))
    assert [r["node"] for r in rejected.collect()] == ["a\tb"]
    adj = spark.createDataFrame([("x", ["y,z"]), ("p", ["q"])], "src string, dsts array<string>")
    assert [r["src"] for r in T.write_adjacency(adj, str(tmp_path / "t")).collect()] == ["x"]


def test_ranking_part_files_are_in_global_order(spark, tmp_path):
    df = spark.range(5000).select(F.col("id").cast("string").alias("node"), (F.col("id") % 97 / 7.0).alias("rank"))
    ordered = add_positions(df.repartition(16), rank_order())
    T.write_ranking(ordered, str(tmp_path / "order"))
    lines = []
    for part in sorted(glob.glob(str(tmp_path / "order" / "part-*"))):
        with open(part) as fh:
            lines += [ln.rstrip("\n").split("\t") for ln in fh]
    keys = [(-float(r), n) for r, n in lines]
    assert len(lines) == 5000 and keys == sorted(keys)
    pos = [r["pos"] for r in ordered.collect()]
    assert pos == list(range(1, 5001))


def test_history_overwrites_only_its_partitions_and_prunes(spark, data_root, out_dir):
    base = f"{data_root}/sf0.001"
    history = ranking.export_history_table(spark, base, out_dir)
    before = {i: history.where(F.col("iteration") == i).count() for i in range(4)}
    changed = history.where(F.col("iteration") == 2).withColumn("rank", F.lit(9.0))
    ranking.write_history(changed.checkpoint(eager=True), f"{out_dir}/history")
    again = ranking.read_history(spark, f"{out_dir}/history")
    assert {i: again.where(F.col("iteration") == i).count() for i in range(4)} == before
    assert {r["rank"] for r in again.where(F.col("iteration") == 2).collect()} == {9.0}
    plan = again.where(F.col("iteration") == 1)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(iteration" in plan


def test_refuses_an_existing_output_folder(spark, data_root, tmp_path):
    os.makedirs(tmp_path / "taken")
    with pytest.raises(FileExistsError):
        ranking.rank_link_table(spark, f"{data_root}/sf0.001", str(tmp_path / "taken"))


def test_unreadable_rank_lines_are_an_error(spark, tmp_path):
    folder = tmp_path / "ranks"
    folder.mkdir()
    # made-up lines, the second one damaged on purpose
    (folder / "part-0").write_text("a\t1.5\nb\tnot a number\n")
    with pytest.raises(ValueError, match="not a number"):
        T.read_ranks(spark, str(folder))

"""Runs over text folders: all folders written, single steps, and runs that go on after a stop."""

import os

import pytest

from linkrank.operators.graph import adjacency_list
from linkrank.sources.text_io import numbered_lines, read_adjacency, read_ranks, write_ranking

EDGES = [("a", "b"), ("a", "c"), ("a", "b"), ("b", "a"), ("c", "d\rx"), ("c", "a"), ("d\rx", "e"), ("e,f", "a")]


@pytest.fixture
def edge_files(tmp_path):
    """Made-up edge files with a comment, a carriage return in an id, an unreadable line and a weight."""
    os.makedirs(tmp_path / "edges/more")
    (tmp_path / "edges/one.tsv").write_text("# links\n" + "".join(f"{s}\t{t}\n" for s, t in EDGES[:5]) + "only one field\n", newline="")
    (tmp_path / "edges/more/two.tsv").write_text("".join(f"{s}\t{t}\t7\r\n" for s, t in EDGES[5:]), newline="")
    return str(tmp_path / "edges")


def test_lines_are_numbered_over_blocks(spark, tmp_path):
    rows = [f"line {i}" * (i % 7) for i in range(3000)]
    (tmp_path / "f.txt").write_text("\n".join(rows))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "4096")
    lines = numbered_lines(spark, str(tmp_path / "f.txt"))
    assert lines.rdd.getNumPartitions() > 1
    got = {r.line_no: r.value for r in lines.collect()}
    spark.conf.set(size, before)
    assert got == dict(enumerate(rows, 1))


def test_unsafe_ids_are_left_out_of_a_stored_ranking(spark, tmp_path):
    rows = [(f"n{i}", float(-i)) for i in range(20)] + [("a\tb", -30.0), ("a\nb", -31.0), ("a\rb", -32.0)]
    refused = write_ranking(spark.createDataFrame(rows, "node string, rank double"), str(tmp_path / "order"))
    assert {r.node for r in refused.collect()} == {"a\tb", "a\nb", "a\rb"}
    lines = [r.value.split("\t") for r in spark.read.text(str(tmp_path / "order")).collect()]
    assert {(n, float(x)) for x, n in lines} == set(rows[:20])

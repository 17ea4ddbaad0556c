"""Text formats: edge lists, adjacency lists and rank folders, including dirty lines."""

from pyspark.sql import functions as F

from linkrank.sources.lines import edges_from_text, malformed_edge_text, parse_adjacency_text, parse_rank_text


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_edge_lines(spark):
    values = [
        "# comment",
        "A\tB\r",
        "\tA\tC",
        "A\tB\t7",
        " #x\ty",
        "01\t1",
        "A B",
        "   ",
        "A\t\tB",
        "A\tx,y",
        "A\tp?x=2",
        "",
        "only",
    ]
    df = lines(spark, values)
    got = sorted((r["line_id"], r["src"], r["dst"]) for r in edges_from_text(df).collect())
    assert got == [(1, "A", "B"), (2, "A", "C"), (3, "A", "B"), (4, "#x", "y"), (5, "01", "1"), (9, "A", "x,y"), (10, "A", "p?x=2")]
    bad = sorted((r["line_id"], r["reason"]) for r in malformed_edge_text(df).collect())
    assert bad == [(6, "one_field"), (8, "empty_field"), (12, "one_field")]


def test_adjacency_lines(spark):
    df = lines(spark, ["A", "A\t", "A\tB,C,", "B\tC,,D", "C\t  \t", " D\tE,E\r"])
    got = sorted((r["line_id"], r["src"], r["dsts"]) for r in parse_adjacency_text(df).collect())
    assert got == [(2, "A", ["B", "C"]), (3, "B", ["C", "D"]), (5, "D", ["E", "E"])]


def test_rank_lines(spark):
    values = ["a\t1.0", "b\t0.858333", "c\t1.0E-6", "d\tNaN", "e 0.5", "f\t0,5", "g\t", "h\t-0.25", "\t2.0", " i\t3.5 "]
    got = parse_rank_text(lines(spark, values)).where(F.col("valid"))
    assert sorted((r["node"], r["number"]) for r in got.collect()) == [
        ("a", 1.0), ("b", 0.858333), ("c", 1e-06), ("h", -0.25), ("i", 3.5)
    ]


def test_number_first_lines(spark):
    got = parse_rank_text(lines(spark, ["0.5\tx", "y\t0.5"]), number_first=True).where(F.col("valid")).collect()
    assert [(r["node"], r["number"]) for r in got] == [("x", 0.5)]

"""Stored rounds: checks against the rule, repairs in place, and histories that follow new links."""

import os
import random
import re

from linkrank.operators.updates import covered_until, start_history, stored_history, update_history
from linkrank.plans import estimates, stored
from tests import brute
from tests.compare import assert_same, duck

TABLES = ["rank_lines", "run_log", "rank_runs", "rank_vectors"]


def test_stored_rounds_are_verified(spark, data_root, out_dir):
    base = f"{data_root}/sf0.01"
    got = stored.verify_stored_rounds(spark, base, out_dir)
    assert_same(got, duck(base, stored.VERIFY_STORED_ROUNDS_SQL, TABLES), ["run_id", "iteration"])
    listed = spark.read.parquet(f"{out_dir}/mismatches").groupBy("outcome").count().collect()
    totals = got.agg({"differing": "sum", "missing": "sum", "unexpected": "sum"}).first().asDict()
    assert {f"sum({r['outcome']})": r["count"] for r in listed} == totals


def test_a_true_round_matches(spark, tmp_path):
    edges = [("a", "b"), ("a", "c"), ("b", "a"), ("c", "a"), ("c", "d")]
    zero, one = brute.rounds(edges, 1)
    unit = [(t, share * zero[s] * brute.D) for s, t, share in brute._shares(edges)]
    folders = {"rank0": zero.items(), "unit0": unit, "rank1": [*one.items(), ("x", 1.5)]}
    lines = [(i, 1, f, "p", i, f"{n}\t{float(v)!r}") for f, rows in folders.items() for i, (n, v) in enumerate(rows)]
    lines = [r if r[5] != f"d\t{one['d']!r}" else (*r[:5], "d\t9.0") for r in lines]
    spark.createDataFrame(lines, "line_id long, run_id long, folder string, file_name string, line_no int, value string").write.parquet(f"{tmp_path}/rank_lines.parquet")
    log = [(1, 1, "transition"), (2, 1, "unit0"), (3, 1, "rank1")]
    spark.createDataFrame([(*r, "succeeded", "s") for r in log], "event_id long, run_id long, folder string, state string, step string").write.parquet(f"{tmp_path}/run_log.parquet")
    run = [(1, "link_edges", "1", None, None, "r/1")]
    spark.createDataFrame(run, "run_id long, edge_source string, iterations_arg string, damping_arg string, start_vector long, out_dir string").write.parquet(f"{tmp_path}/rank_runs.parquet")
    spark.createDataFrame([], "vector_id long").write.parquet(f"{tmp_path}/rank_vectors.parquet")
    got = stored.verify_stored_rounds(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in got] == [(1, 1, 3, 1, 0, 1)]


def text_of(folder):
    return sorted(line for f in os.listdir(folder) if f.startswith("part-") for line in open(f"{folder}/{f}").read().splitlines())


def test_updates_in_a_row_equal_a_full_run(spark, out_dir):
    r = random.Random(8)
    links = [(f"n{r.randrange(40)}", f"n{r.randrange(50)}") for _ in range(160)] + [("x", "y"), ("y", "x")]
    day = "2026-03-0{} 00:00:00".format

    def frame(rows):
        return spark.createDataFrame(rows, "src string, dst string")

    start_history(frame(links[:100]), out_dir, day(1), 5)
    update_history(frame(links[:130]), frame(links[100:130]), out_dir, day(2))
    update_history(frame(links), frame(links[130:]), out_dir, day(3))
    want = {(k, v): x for k, ranks in enumerate(brute.rounds(links, 5)) for v, x in ranks.items()}
    got = {(h.iteration, h.node): h.rank for h in stored_history(spark, out_dir).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) <= 1e-6 for k in want)
    update_history(frame(links), frame([]), out_dir, day(4))
    assert covered_until(spark, out_dir)[0] == 3
    assert spark.read.parquet(f"{out_dir}/history").where("batch = 3").count() == 0


def test_incremental_update_goes_on_from_the_stored_history(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    full = brute.rounds(brute.link_edges(base), 10)[10]
    for name, cutoff in (("late", None), ("early", "2026-03-05 00:00:00")):
        out = str(tmp_path / name)
        got = {r.node: r.rank for r in estimates.incremental_rank_update(spark, base, cutoff, out).collect()}
        assert got.keys() == full.keys() and all(abs(got[v] - full[v]) <= 1e-6 for v in full)
        changed = spark.read.parquet(f"{out}/history").groupBy("batch").count().collect()
        assert {r["batch"] for r in changed} == {0, 1}
        estimates.incremental_rank_update(spark, base, cutoff, out)
        assert covered_until(spark, out)[0] == 1

"""Checks and repairs of the text folders that rank runs left behind.

A folder is complete if the run log has a succeeded event for it; ``rank0`` is written together with
``transition``.  The next ranks of a run follow from its last ranks and contributions, so a round can be
worked out again from the folders before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.numeric import round6
from linkrank.functions.text import unsafe_for_line
from linkrank.plans.runs import AUDITED_LINES_SQL, HISTORY_KEY, VALIDATE_RUN_ARGS_SQL, checked_runs, stored_ranks
from linkrank.session import fs_path, scratch_dir
from linkrank.sources import lines as L
from linkrank.sources.tables import read_table
from linkrank.sources.text_io import node_value_line

# Ranks are printed with six decimals; a difference of one unit may come from the order of a sum.
TOLERANCE = 1.5e-6


def complete_folders(log: DataFrame) -> DataFrame:
    """(run_id, folder, kind, iteration) of every complete rank and contribution folder."""
    done = log.where(F.col("state") == "succeeded").select(
        "run_id", F.when(F.col("folder") == "transition", "rank0").otherwise(F.col("folder")).alias("folder")
    )
    kind, iteration = L.folder_round()
    return done.distinct().select("*", kind.alias("kind"), iteration.alias("iteration")).where("kind is not null")


def expected_ranks(lines: DataFrame, ranks: DataFrame, rounds: DataFrame) -> DataFrame:
    """Ranks (run_id, iteration, node, rank) of ``rounds`` by the round rule, from the folders before them.

    ``rounds`` has run_id, iteration and damping, ``ranks`` the stored ranks.  A node in either folder before
    the round gets its contributions and the part of its own rank that it keeps.
    """
    kind, iteration = L.folder_round()
    units = L.parse_rank_text(lines.where(kind == "unit")).where("valid")
    sent = units.select("run_id", (iteration + 1).alias("iteration"), "node", F.col("number").alias("mass"), F.lit(True).alias("_sent"))
    own = ranks.select("run_id", (F.col("iteration") + 1).alias("iteration"), "node", F.col("rank").alias("mass"), F.lit(False).alias("_sent"))
    keep = F.expr("cast(cast(1 as float) - cast(damping as float) as double)")
    mass = F.when(F.col("_sent"), F.col("mass")).otherwise(F.col("mass") * keep)
    both = sent.unionByName(own).join(F.broadcast(rounds), ["run_id", "iteration"])
    return both.groupBy(*HISTORY_KEY).agg(round6(F.sum(mass)).alias("rank"))


def _dampings(spark: SparkSession, base: str) -> DataFrame:
    runs = checked_runs(read_table(spark, base, "rank_runs"), read_table(spark, base, "rank_vectors"))
    return runs.where("damping is not null").select("run_id", "damping")


def _sources_of_rounds(done: DataFrame) -> DataFrame:
    """(run_id, iteration): rounds whose rank and contribution folders before them are complete."""
    before = done.where("kind = 'rank'").select("run_id", (F.col("iteration") + 1).alias("iteration"))
    return before.join(done.where("kind = 'unit'").select("run_id", (F.col("iteration") + 1).alias("iteration")), ["run_id", "iteration"])


def verify_stored_rounds(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Work out every stored round again and count the ranks that match, differ, are missing or are unexpected.

    The nodes that do not match are stored with both ranks in the folder ``mismatches`` of the output.
    """
    out = out_dir or scratch_dir(spark, "verify_stored_rounds")
    lines = read_table(spark, base, "rank_lines")
    # One row for each folder of a run: control data that fits any task.
    done = complete_folders(read_table(spark, base, "run_log")).checkpoint()
    ranks = stored_ranks(lines, done.select("run_id", "folder")).checkpoint()
    rounds = done.where("kind = 'rank'").select("run_id", "iteration").join(_sources_of_rounds(done), ["run_id", "iteration"])
    rounds = rounds.join(_dampings(spark, base), "run_id").checkpoint()
    expected = expected_ranks(lines, ranks, rounds).withColumnRenamed("rank", "expected_rank")
    found = ranks.join(F.broadcast(rounds.drop("damping")), ["run_id", "iteration"]).withColumnRenamed("rank", "stored_rank")
    both = expected.join(found, HISTORY_KEY, "full").withColumn(
        "outcome",
        F.when(F.col("stored_rank").isNull(), "missing")
        .when(F.col("expected_rank").isNull(), "unexpected")
        .when(F.abs(F.col("stored_rank") - F.col("expected_rank")) <= TOLERANCE, "matching")
        .otherwise("differing"),
    ).checkpoint()
    both.where("outcome <> 'matching'").write.parquet(f"{out}/mismatches")
    outcomes = ["matching", "differing", "missing", "unexpected"]
    counts = both.groupBy("run_id", "iteration").agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in outcomes])
    return rounds.join(counts, ["run_id", "iteration"], "left").select(
        "run_id", "iteration", *[F.coalesce(F.col(o), F.lit(0)).cast("long").alias(o) for o in outcomes]
    )


def damaged_folders(lines: DataFrame, done: DataFrame) -> DataFrame:
    """(run_id, folder, iteration, complete) of rank folders that are incomplete, have an unreadable line or name a node twice."""
    kind, iteration = L.folder_round()
    parsed = L.parse_rank_text(lines.where(kind == "rank")).withColumn("iteration", iteration)
    per_node = parsed.groupBy("run_id", "folder", "iteration", F.when(F.col("valid"), F.col("node")).alias("node")).agg(
        F.count(F.lit(1)).alias("_lines")
    )
    bad = F.max(F.col("node").isNull() | (F.col("_lines") > 1))
    folders = per_node.groupBy("run_id", "folder", "iteration").agg(bad.alias("_bad"))
    known = done.select("run_id", "folder", F.lit(True).alias("complete"))
    folders = folders.join(known, ["run_id", "folder"], "left").withColumn("complete", F.coalesce("complete", F.lit(False)))
    return folders.where("_bad or not complete").drop("_bad")


def put_in_place(spark: SparkSession, staged: str, folder: str) -> None:
    """Let a finished folder take the place of ``folder``, whose old content is kept beside it.

    Folders are only renamed.  After a stop between the two steps the old content is in ``<folder>.damaged-...``.
    """
    files, new = fs_path(spark, staged)
    _, place = fs_path(spark, folder)
    files.mkdirs(place.getParent())
    if files.exists(place):
        _, aside = fs_path(spark, f"{folder}.damaged-{uuid.uuid4().hex[:8]}")
        if not files.rename(place, aside):
            raise OSError(f"cannot move {folder} aside")
    if not files.rename(new, place):
        raise OSError(f"cannot put {staged} in place of {folder}")


def rank_file_repair(spark: SparkSession, base: str, runs_dir: str | None = None) -> DataFrame:
    """Rewrite damaged rank folders: (run_id, iteration, node, rank) of every rewritten folder.

    Complete folders are rewritten from the last valid line of each node.  Incomplete ones are worked out from
    the ranks and contributions before them.  ``runs_dir`` holds the runs' output folders; a repaired folder is
    finished elsewhere before it takes its place there, earlier rounds first.  Folders that cannot be repaired
    and nodes that stay missing are listed in the folder ``repair`` of ``runs_dir``.
    """
    root = runs_dir or scratch_dir(spark, "rank_file_repair")
    report = f"{root}/repair/{uuid.uuid4().hex[:12]}"
    lines = read_table(spark, base, "rank_lines")
    done = complete_folders(read_table(spark, base, "run_log")).checkpoint()
    damaged = damaged_folders(lines, done).checkpoint()
    history = stored_ranks(lines, done.select("run_id", "folder")).checkpoint()
    key = ["run_id", "iteration"]
    again = damaged.where("not complete").select(*key).join(_sources_of_rounds(done), key).join(_dampings(spark, base), "run_id").checkpoint()
    copied = damaged.where("complete").select(*key)
    repaired = history.join(F.broadcast(copied), key).unionByName(expected_ranks(lines, history, again)).checkpoint()

    fixed = copied.unionByName(again.select(*key))
    damaged.join(fixed, key, "left_anti").select("run_id", "folder").write.parquet(f"{report}/folders")
    named = L.parse_rank_text(lines.join(F.broadcast(damaged.select("run_id", "folder", "iteration")), ["run_id", "folder"]))
    lost = named.where("not valid and node <> ''").select(*HISTORY_KEY).distinct().join(repaired, HISTORY_KEY, "left_anti")
    refused = repaired.where(unsafe_for_line(F.col("node"))).select(*HISTORY_KEY)
    lost.unionByName(refused).write.parquet(f"{report}/nodes")

    text = repaired.where(~unsafe_for_line(F.col("node"))).select(
        "run_id", "iteration", node_value_line(F.col("node"), F.col("rank")).alias("value")
    )
    text.repartition("run_id", "iteration", F.pmod(F.xxhash64("value"), F.lit(8))).write.partitionBy("run_id", "iteration").text(f"{report}/staged")
    folders = {r["run_id"]: r["out_dir"] for r in read_table(spark, base, "rank_runs").select("run_id", "out_dir").collect()}
    for run_id, i in sorted(map(tuple, text.select("run_id", "iteration").distinct().collect()), key=lambda r: (r[1], r[0])):
        if run_id in folders:
            put_in_place(spark, f"{report}/staged/run_id={run_id}/iteration={i}", f"{root}/{folders[run_id].strip('/')}/rank{i}")
    return repaired


# --- SQL statements of the same results, for checking the jobs on DuckDB -----------

_ROUNDS_SQL = AUDITED_LINES_SQL + f""",
ready AS (SELECT DISTINCT run_id, replace(folder, 'transition', 'rank0') AS folder FROM done),
ranks AS (SELECT run_id, CAST(substr(folder, 5) AS INTEGER) AS iteration, node, arg_max(CAST(num AS DOUBLE), (file_name, line_no)) AS rank
          FROM w JOIN ready USING (run_id, folder) WHERE ok AND regexp_full_match(folder, 'rank[0-9]+') GROUP BY run_id, folder, node),
args AS (SELECT run_id, damping FROM ({VALIDATE_RUN_ARGS_SQL}) WHERE damping IS NOT NULL),
before AS (SELECT a.run_id, CAST(substr(a.folder, 5) AS INTEGER) + 1 AS iteration, damping
           FROM ready a JOIN ready b ON a.run_id = b.run_id AND b.folder = 'unit' || substr(a.folder, 5) JOIN args ON args.run_id = a.run_id
           WHERE a.folder LIKE 'rank%'),
parts AS (SELECT run_id, CAST(substr(folder, 5) AS INTEGER) + 1 AS iteration, node, CAST(num AS DOUBLE) AS mass, 1.0::DOUBLE AS own
          FROM w WHERE ok AND regexp_full_match(folder, 'unit[0-9]+')
          UNION ALL SELECT run_id, iteration + 1, node, rank, NULL FROM ranks),
expected AS (SELECT run_id, iteration, node, printf('%.6f', sum(mass * coalesce(own, (1::FLOAT - damping::FLOAT)::DOUBLE)))::DOUBLE AS rank
             FROM parts JOIN before USING (run_id, iteration) GROUP BY ALL)
"""

VERIFY_STORED_ROUNDS_SQL = _ROUNDS_SQL + f""",
checked AS (SELECT run_id, iteration FROM before WHERE (run_id, 'rank' || iteration) IN (SELECT (run_id, folder) FROM ready)),
pairs AS (SELECT run_id, iteration, e.rank AS want, r.rank AS got FROM expected e FULL JOIN ranks r USING (run_id, iteration, node))
SELECT run_id, iteration, count(*) FILTER (WHERE abs(want - got) <= {TOLERANCE}) AS matching,
  count(*) FILTER (WHERE abs(want - got) > {TOLERANCE}) AS differing,
  count(*) FILTER (WHERE want IS NOT NULL AND got IS NULL) AS missing,
  count(*) FILTER (WHERE want IS NULL AND got IS NOT NULL) AS unexpected
FROM checked LEFT JOIN pairs USING (run_id, iteration) GROUP BY run_id, iteration"""

RANK_FILE_REPAIR_SQL = _ROUNDS_SQL + """,
folders AS (SELECT run_id, folder, CAST(substr(folder, 5) AS INTEGER) AS iteration,
              count(*) FILTER (WHERE NOT ok) > 0 OR count(*) FILTER (WHERE ok) > count(DISTINCT node) FILTER (WHERE ok) AS bad,
              (run_id, folder) IN (SELECT (run_id, folder) FROM ready) AS complete
            FROM w WHERE regexp_full_match(folder, 'rank[0-9]+') GROUP BY run_id, folder)
SELECT run_id, iteration, node, rank FROM ranks JOIN folders USING (run_id, iteration) WHERE complete AND bad
UNION ALL
SELECT run_id, iteration, node, rank FROM expected JOIN folders USING (run_id, iteration) WHERE NOT complete"""

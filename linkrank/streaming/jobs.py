"""Streaming jobs.  Each ``*_stream`` function runs its query until the source is
drained (``availableNow``) and returns the job's result table as a batch
DataFrame; calling it again with the same output folder resumes from the
checkpoint and processes only what arrived since."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.ordering import add_positions, rank_order
from linkrank.operators.numbers import NodeNumbers
from linkrank.operators.rank import RankGraph
from linkrank.sources.lines import parse_edge_text
from linkrank.sources.links import LINK_COLUMNS, link_reject_reason, valid_link
from linkrank.streaming.lateness import ArrivalState, flag_late, micros, state_after, state_before
from linkrank.streaming.source import LINE_SCHEMA, LINK_SCHEMA, LOG_SCHEMA, file_stream
from linkrank.streaming.storage import read_batches, read_upserts, write_batch

CLEAN_SCHEMA = "edge_id bigint, src string, dst string, seen_at timestamp, ingested_at timestamp"


def run_until_drained(
    stream: DataFrame, out: str, name: str, on_batch: Callable[[DataFrame, int], None], mode: str = "append"
) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out}/_checkpoints/{name}")
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _links(spark: SparkSession, source: str, files_per_trigger: int | None) -> DataFrame:
    return file_stream(spark, source, LINK_SCHEMA, files_per_trigger)


# --- ingestion ---------------------------------------------------------------------


def ingest_links_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Clean link table, once per delivery id across batches and restarts; bad records quarantined."""
    records = _links(spark, source, files_per_trigger).dropDuplicates(["edge_id"])

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        ok = valid_link(df)
        write_batch(df.where(ok).select(*LINK_COLUMNS), f"{out}/clean", batch_id)
        bad = df.where(~ok).select(*LINK_COLUMNS, link_reject_reason(F.col("src"), F.col("dst")).alias("reason"))
        write_batch(bad, f"{out}/quarantine", batch_id)
        df.unpersist()

    run_until_drained(records, out, "ingest", on_batch)
    return read_batches(spark, f"{out}/clean", CLEAN_SCHEMA).drop("batch")


def ingest_edge_files_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parsed edges of every edge-list file, each line read once; malformed lines quarantined.

    A file may arrive in several batches, so what counts as done is a line, not its file.
    """
    lines = file_stream(spark, source, LINE_SCHEMA, files_per_trigger)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        done = read_batches(spark, f"{out}/lines", "file_path string, line_no int", before=batch_id)
        new = df.dropDuplicates(["file_path", "line_no"]).join(done.select("file_path", "line_no"), ["file_path", "line_no"], "left_anti")
        parsed = parse_edge_text(new).persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(parsed.where(F.col("kind") == "edge").select("line_id", "file_path", "src", "dst"), f"{out}/edges", batch_id)
        write_batch(
            parsed.where(F.col("kind") == "malformed").select("line_id", "file_path", "line_no", "value", "reason"),
            f"{out}/quarantine",
            batch_id,
        )
        write_batch(parsed.select("file_path", "line_no").distinct(), f"{out}/lines", batch_id)
        parsed.unpersist()

    run_until_drained(lines, out, "edge_files", on_batch)
    return read_batches(spark, f"{out}/edges", "line_id bigint, file_path string, src string, dst string").drop("batch")


# --- running aggregates merged into tables ---------------------------------------


def _upsert_each_batch(out: str, table: str) -> Callable[[DataFrame, int], None]:
    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out}/{table}", batch_id)

    return on_batch


def out_degree_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Out-degree (distinct delivery ids) and last crawl time per source, upserted each batch."""
    links = _links(spark, source, files_per_trigger)
    ok = links.where(valid_link(links)).dropDuplicates(["edge_id"])
    agg = ok.groupBy("src").agg(F.count(F.lit(1)).alias("out_rows"), F.max("seen_at").alias("last_seen"))
    run_until_drained(agg, out, "out_degree", _upsert_each_batch(out, "degree"), mode="update")
    return read_upserts(spark, f"{out}/degree", "src string, out_rows bigint, last_seen timestamp", ["src"])


def first_seen_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Earliest crawl and arrival time of every page seen at either end of a link."""
    links = _links(spark, source, files_per_trigger)
    ok = links.where(valid_link(links))
    ends = ok.select(F.explode(F.array("src", "dst")).alias("node"), "seen_at", "ingested_at")
    agg = ends.groupBy("node").agg(F.min("seen_at").alias("first_seen"), F.min("ingested_at").alias("first_ingested"))
    run_until_drained(agg, out, "first_seen", _upsert_each_batch(out, "first_seen"), mode="update")
    return read_upserts(
        spark, f"{out}/first_seen", "node string, first_seen timestamp, first_ingested timestamp", ["node"]
    )


def run_status_stream(
    spark: SparkSession, source: str, runs: DataFrame, out: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Current status of every submitted run, from the step log read as a stream."""
    from linkrank.plans.runs import run_states, status_from_states

    events = file_stream(spark, source, LOG_SCHEMA, files_per_trigger)
    run_until_drained(run_states(events), out, "run_status", _upsert_each_batch(out, "states"), mode="update")
    states = read_upserts(
        spark, f"{out}/states", "run_id bigint, _last string, _ordered boolean, last_round int, attempts bigint", ["run_id"]
    )
    return status_from_states(runs, states)


# --- windowed counts with arrival-order lateness ---------------------------------


@dataclass(frozen=True)
class WindowSpec:
    """A windowed count over accepted (valid, on-time, first-delivery) link records."""

    name: str
    width: str
    keys: tuple[tuple[str, Column], ...]
    measures: tuple[tuple[str, Column], ...]
    having: Column | None = None


DELAY_US = 2 * 3600 * 1_000_000
DAY_US = 24 * 3600 * 1_000_000
JUDGED_SCHEMA = (
    "edge_id bigint, src string, dst string, seen_at timestamp, ingested_at timestamp, late boolean, lateness_seconds double, day timestamp"
)
STATE_SCHEMA = "arrival_us bigint, before_us bigint, newest_us bigint, judged_from bigint, windows_from bigint"
# Before any time that a record can have, in epoch microseconds.
NEVER_US = -(1 << 62)


def _window_counts(accepted: DataFrame, spec: WindowSpec) -> DataFrame:
    w = F.window("seen_at", spec.width)
    grouped = accepted.groupBy(w.alias("_w"), *[c.alias(n) for n, c in spec.keys])
    agg = grouped.agg(*[m.alias(n) for n, m in spec.measures])
    if spec.having is not None:
        agg = agg.where(spec.having)
    return agg


def _last_state(spark: SparkSession, out: str, before: int | None = None) -> ArrivalState:
    last = read_batches(spark, f"{out}/_arrivals", STATE_SCHEMA, before).orderBy(F.desc("batch")).first()
    return ArrivalState(*last[:3]) if last else ArrivalState()


def _standing(rows: DataFrame, time_us: Column, corrections: list, column: str) -> DataFrame:
    """Rows that no later batch wrote anew; a correction replaces all rows from a certain time on."""
    for c in corrections:
        rows = rows.where(~((F.col("batch") < F.lit(c["batch"])) & (time_us >= F.lit(c[column]))))
    return rows


def windowed_links_stream(
    spark: SparkSession, source: str, out: str, specs: tuple[WindowSpec, ...], files_per_trigger: int | None = None
) -> dict[str, DataFrame]:
    """Split records into on-time and late, store both, and emit each window once no more
    records can reach it: when the watermark of the last arrival time (largest crawl time
    that arrived before it, minus two hours) passes the window's end.

    Files may be read in any order.  If a batch brings records that arrived before others that were read
    already, it corrects these: all records that arrived since are judged again, and so are the windows
    that closed since.  In the usual order no batch looks at earlier records again."""
    records = _links(spark, source, files_per_trigger).dropDuplicates(["edge_id"])

    def corrections(before: int | None = None) -> list:
        state = read_batches(spark, f"{out}/_arrivals", STATE_SCHEMA, before)
        return state.where("judged_from is not null").select("batch", "judged_from", "windows_from").collect()

    def judged(redone: list, before: int | None = None) -> DataFrame:
        rows = read_batches(spark, f"{out}/judged", JUDGED_SCHEMA, before)
        return _standing(rows, micros(F.col("ingested_at")), redone, "judged_from")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.select("edge_id", "src", "dst", "seen_at", "ingested_at").persist(StorageLevel.MEMORY_AND_DISK)
        earlier, redone = _last_state(spark, out, before=batch_id), corrections(batch_id)
        oldest = df.agg(F.min(micros(F.col("ingested_at")))).first()[0]
        again = oldest is not None and earlier.arrival_us is not None and oldest < earlier.arrival_us
        todo = df
        if again:
            known = judged(redone, batch_id)
            arrived = micros(F.col("ingested_at"))
            earlier = state_before(known, oldest)
            todo = df.unionByName(known.where(arrived >= F.lit(oldest)).select(df.columns))
        flagged = flag_late(todo, earlier, DELAY_US).persist(StorageLevel.MEMORY_AND_DISK)
        days = flagged.withColumn("day", F.window("seen_at", "1 day").start)
        kept = days.select("edge_id", "src", "dst", "seen_at", "ingested_at", "late", "lateness_seconds", "day")
        kept.write.mode("overwrite").partitionBy("day").parquet(f"{out}/judged/batch={batch_id}")
        state = state_after(flagged, earlier)
        lo = None if earlier.before_us is None else earlier.before_us - DELAY_US
        correction = (oldest, NEVER_US if lo is None else lo + 1) if again else (None, None)
        if again:
            redone = [*redone, {"batch": batch_id, "judged_from": oldest}]
        if state.before_us is not None:
            hi = state.before_us - DELAY_US
            rows = judged(redone, batch_id + 1)
            # Only windows ending in (lo, hi] close now; their records lie in day partitions
            # from two days before lo up to hi, so the scan prunes the older partitions.
            rows = rows.where(F.col("day") <= F.timestamp_micros(F.lit(hi)))
            if lo is not None:
                rows = rows.where(F.col("day") >= F.timestamp_micros(F.lit(lo - 2 * DAY_US)))
            accepted = rows.where(~F.col("late") & valid_link(rows))
            for spec in specs:
                counts = _window_counts(accepted, spec)
                end = micros(F.col("_w.end"))
                closing = end <= F.lit(hi) if lo is None else (end > F.lit(lo)) & (end <= F.lit(hi))
                names = [n for n, _ in (*spec.keys, *spec.measures)]
                emitted = counts.where(closing).select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *names)
                write_batch(emitted, f"{out}/{spec.name}", batch_id)
        # Written last: what a batch corrected counts from then on.
        write_batch(spark.createDataFrame([(*state, *correction)], STATE_SCHEMA), f"{out}/_arrivals", batch_id)
        df.unpersist()
        flagged.unpersist()

    run_until_drained(records, out, "windowed", on_batch)
    results = {}
    final_mark, redone = _last_state(spark, out).before_us, corrections()
    rows = judged(redone)
    accepted_all = rows.where(~F.col("late") & valid_link(rows))
    for spec in specs:
        cols = ["window_start", *[n for n, _ in spec.keys], *[n for n, _ in spec.measures]]
        keys, measures = [f"{n} string" for n, _ in spec.keys], [f"{n} bigint" for n, _ in spec.measures]
        emitted = read_batches(spark, f"{out}/{spec.name}", ", ".join(["window_start timestamp, window_end timestamp", *keys, *measures]))
        emitted = _standing(emitted, micros(F.col("window_end")), redone, "windows_from").select(*cols)
        still_open = _window_counts(accepted_all, spec)
        if final_mark is not None:
            still_open = still_open.where(micros(F.col("_w.end")) > F.lit(final_mark - DELAY_US))
        results[spec.name] = emitted.unionByName(still_open.select(F.col("_w.start").alias("window_start"), *cols[1:]))
    results["late"] = rows.where("late").select("edge_id", "seen_at", "ingested_at", "lateness_seconds")
    return results


def hourly_new_links_spec() -> WindowSpec:
    return WindowSpec(
        "hourly_new_links", "1 hour", (), (("links", F.count(F.lit(1))), ("pages", F.countDistinct("src")))
    )


def daily_in_links_spec() -> WindowSpec:
    return WindowSpec("daily_in_links", "1 day", (("node", F.col("dst")),), (("links", F.count(F.lit(1))),))


def hub_alerts_spec(threshold: int = 500) -> WindowSpec:
    return WindowSpec(
        "hub_alerts", "1 hour", (("src", F.col("src")),), (("links", F.count(F.lit(1))),),
        having=F.col("links") >= threshold,
    )


# --- ranking refresh -----------------------------------------------------------------


def rank_refresh_stream(
    spark: SparkSession, source: str, out: str, rounds: int = 10, damping: float = 0.85, files_per_trigger: int | None = None
) -> DataFrame:
    """Publish a fresh ten-round ranking over every link received after each micro-batch."""
    links = _links(spark, source, files_per_trigger)
    ok = links.where(valid_link(links)).dropDuplicates(["edge_id"]).select("edge_id", "src", "dst")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out}/received", batch_id)
        received = read_batches(spark, f"{out}/received", "edge_id bigint, src string, dst string").where(
            F.col("batch") <= F.lit(batch_id)
        )
        nodes = NodeNumbers(received.select("src", "dst"))
        graph = RankGraph.from_edges(nodes.edges)
        ranking = add_positions(nodes.named(graph.run(None, rounds, damping)), rank_order()).select("pos", "node", "rank")
        ranking.write.mode("overwrite").parquet(f"{out}/rankings/refresh={batch_id}")
        graph.release()

    run_until_drained(ok, out, "rank_refresh", on_batch)
    published = spark.read.parquet(f"{out}/rankings")
    latest = published.agg(F.max("refresh")).first()[0]
    return published.where(F.col("refresh") == F.lit(latest)).select("pos", "node", "rank")

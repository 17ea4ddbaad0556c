"""Arrival-order lateness for link records.

Records arrive in ``ingested_at`` order and records with equal ``ingested_at``
arrive together.  A record is late when its ``seen_at`` lies more than the
allowed delay before the largest ``seen_at`` of all records that arrived
strictly earlier; that largest value is the record's *mark*.

Spark's built-in watermark advances only between micro-batches and drops rows by
window end, so the mark is computed explicitly.  Within a micro-batch it is a
prefix maximum over arrival groups, computed without funnelling the batch
through one task: one row per distinct arrival time, a running maximum inside
one-minute arrival buckets (bounded by the distinct arrival times per minute),
and a running maximum over the bucket maxima (bounded by the covered time
span).  What earlier batches brought is carried in from a state table.  Records with
one arrival time may be spread over batches, so the state also keeps the last arrival
time and the mark that holds for it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ARRIVAL_BUCKET = "1 minute"


def micros(col) -> F.Column:
    return F.unix_micros(col)


class ArrivalState(NamedTuple):
    """What all batches so far brought, in epoch microseconds; empty before the first one."""

    arrival_us: int | None = None  # the last arrival time
    before_us: int | None = None  # largest seen_at of what arrived strictly earlier than that
    newest_us: int | None = None  # largest seen_at of all records


def arrival_marks(batch: DataFrame, earlier: ArrivalState) -> DataFrame:
    """(ingested_at, mark_us): the largest seen_at (epoch micros) of strictly earlier arrivals."""
    groups = batch.groupBy("ingested_at").agg(F.max(micros(F.col("seen_at"))).alias("_g"))
    groups = groups.withColumn("_b", F.window("ingested_at", ARRIVAL_BUCKET).start)
    buckets = groups.groupBy("_b").agg(F.max("_g").alias("_bm"))
    before_bucket = buckets.select(
        "_b", F.max("_bm").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_pb")
    )
    inside = Window.partitionBy("_b").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    running = groups.select("ingested_at", "_b", F.max("_g").over(inside).alias("_pi"))
    before, newest, last = (F.lit(v).cast("long") for v in (earlier.before_us, earlier.newest_us, earlier.arrival_us))
    carried = F.when(micros(F.col("ingested_at")) <= last, before).otherwise(newest)
    return running.join(before_bucket, "_b").select(
        "ingested_at", F.greatest(F.col("_pi"), F.col("_pb"), carried).alias("mark_us")
    )


def flag_late(batch: DataFrame, earlier: ArrivalState, delay_us: int) -> DataFrame:
    """The batch with ``mark_us``, ``late`` and ``lateness_seconds`` columns."""
    marked = batch.join(arrival_marks(batch, earlier), "ingested_at", "left")
    gap = F.col("mark_us") - micros(F.col("seen_at"))
    return marked.select(
        "*",
        F.coalesce(gap > F.lit(delay_us), F.lit(False)).alias("late"),
        (gap / F.lit(1_000_000.0)).alias("lateness_seconds"),
    )


def state_after(flagged: DataFrame, earlier: ArrivalState) -> ArrivalState:
    """The state once a batch, as ``flag_late`` returns it, has been added to what came earlier."""
    arrival, before, newest = flagged.agg(
        F.max(micros(F.col("ingested_at"))), F.max_by("mark_us", "ingested_at"), F.max(micros(F.col("seen_at")))
    ).first()
    if arrival is None or (earlier.arrival_us is not None and arrival < earlier.arrival_us):
        arrival, before = earlier.arrival_us, earlier.before_us
    return ArrivalState(arrival, before, max((v for v in (newest, earlier.newest_us) if v is not None), default=None))


def state_before(records: DataFrame, arrival_us: int) -> ArrivalState:
    """The state as of just before an arrival time, from all records read so far."""
    arrived, seen = micros(F.col("ingested_at")), micros(F.col("seen_at"))
    earlier = records.where(arrived < F.lit(arrival_us))
    last, newest = earlier.agg(F.max(arrived), F.max(seen)).first()
    before = None if last is None else earlier.where(arrived < F.lit(last)).agg(F.max(seen)).first()[0]
    return ArrivalState(last, before, newest)

"""Approximate answers with bounded memory: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 0.5% keeps a 2% bound at four sigma.
DISTINCT_RSD = 0.005


def approx_distinct(col: Column, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float], accuracy: int = 100_000) -> DataFrame:
    """(q, value) per requested quantile from one Greenwald-Khanna summary per partition."""
    arr = df.agg(F.percentile_approx(column, list(qs), accuracy).alias("_v"))
    return arr.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias("_z")).select(
        F.col("_z.q").alias("q"), F.col("_z.value").alias("value")
    )


def _frequent_items(key: str, counters: int):
    """Per-partition Misra-Gries summary: at most ``counters`` (item, count) pairs."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[key].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({key: summary.index.astype(object), "_c": summary.values.astype("int64")})

    return summarise


def heavy_hitters(df: DataFrame, key: str, min_share: float, report_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their exact row counts.

    Pass one keeps a Misra-Gries summary of ``2 / min_share`` counters per
    partition; any key above ``min_share`` overall is above it in some
    partition and survives there.  The candidate set is therefore bounded by
    counters x partitions, and pass two counts only those keys exactly.  Keys
    below ``report_share`` are not reported.
    """
    counters = int(2 / min_share) + 1
    schema = f"{key} string, _c long"
    candidates = df.select(key).mapInPandas(_frequent_items(key, counters), schema).select(key).distinct()
    total = df.count()
    hits = df.join(F.broadcast(candidates), key).groupBy(key).agg(F.count(F.lit(1)).alias("links"))
    return hits.where(F.col("links") >= F.lit(report_share * total))


def bernoulli_sample(df: DataFrame, id_col: str, fraction: float, seed: int = 17) -> DataFrame:
    """Keep each distinct id independently with probability ``fraction``.

    The decision is a seeded hash of the id, so copies of one id are kept or
    dropped together and a rerun draws the same sample.
    """
    scale = 1 << 40
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(scale))
    return df.where(u < F.lit(int(fraction * scale)))

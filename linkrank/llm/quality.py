"""Quality decisions: plain counts of every text, and a likelihood ratio between trusted and raw text.

Words and runs of marks are hashed, alone and in pairs, into a fixed number of buckets.  One
multinomial over the buckets is estimated from trusted documents, one from the whole corpus.  A
document is kept when the mean log ratio of its n-grams reaches a fixed threshold, so equal texts
always share a decision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import mix, run_hashes, text_bytes, window_hashes

BUCKETS = 1 << 16
# Mean log ratio from which a document is kept.
THRESHOLD = -0.3
_SPACE = b" \t\n\r\x0b\x0c"
_MARKS = b"#*$%&|<>"
_WINDOW = 5
_FEWEST_WORDS, _MOST_REPEATED_PERCENT = 10, 20
# Letters and digits form one kind of run, marks another.
_PARTS = np.array([0 if c in _SPACE else 1 if c >= 128 or chr(c).isalnum() else 2 for c in range(256)], np.uint8)


def ngram_buckets(text: bytes) -> np.ndarray:
    """Buckets of a text's single parts and pairs of neighbouring parts."""
    one = run_hashes(text, _PARTS)
    return (np.concatenate([one, mix(mix(one[:-1]) + one[1:])]) % np.uint64(BUCKETS)).astype(np.int64)


def base_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of one text.

    ``n_repeat_words`` counts the words that lie in a run of five words found more than once.
    """
    words = text.split()
    inked = np.frombuffer(text.translate(None, _SPACE), np.uint8)
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows, repeated = window_hashes(run_hashes(text), _WINDOW), 0
    if len(windows) > 1:
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[which] > 1)
        if len(starts):
            repeated = _WINDOW + int(np.minimum(np.diff(starts), _WINDOW).sum())
    return (
        len(words),
        int(np.count_nonzero((inked & 0xC0) != 0x80)),
        len(text) - len(text.translate(None, _MARKS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def log_ratios(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """Log ratio of every bucket: trusted documents against all documents.

    ``trusted`` holds the ids of trusted documents; the caller bounds it, as it is broadcast.
    Without any trusted text all ratios are 0 and the method keeps everything.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            found = [[], []]
            for good, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                found[good].append(ngram_buckets(text))
            for i, each in enumerate(found):
                if each:
                    totals[i] += np.bincount(np.concatenate(each), minlength=BUCKETS)
        yield pa.record_batch(
            [pa.array(np.arange(BUCKETS)), pa.array(totals[0] + totals[1]), pa.array(totals[1])],
            names=["bucket", "raw", "good"],
        )

    ids = trusted.select(F.col(id_column).alias("row_id")).distinct().withColumn("good", F.lit(1))
    rows = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("body"))
    marked = rows.join(F.broadcast(ids), "row_id", "left").select(F.coalesce("good", F.lit(0)).alias("good"), "body")
    sums = marked.mapInArrow(count, "bucket long, raw long, good long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("good").alias("good")
    )
    found = sums.toPandas().sort_values("bucket")  # one row for each bucket
    if found.empty or not found["good"].sum():
        return np.zeros(BUCKETS)
    raw, good = found["raw"].to_numpy(float), found["good"].to_numpy(float)
    # The trusted counts are smoothed with the raw ones, by a fifth of their own weight or, with much
    # trusted text, one n-gram for each bucket.
    raw_share = (raw + 1) / (raw.sum() + BUCKETS)
    weight = min(BUCKETS, good.sum() / 5)
    good_share = (good + weight * raw_share) / (good.sum() + weight)
    return np.log(good_share / raw_share)


def judge_quality(
    docs: DataFrame,
    ratios: np.ndarray,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Counts and decision for every document.

    Returns the id column, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under ten words, or over a fifth of them repeated),
    ``log_ratio`` (mean over the n-grams) and ``kept``.

    Null, empty and blank texts count no words and are not kept.  Repeated rows are judged alike.
    """
    table = docs.sparkSession.sparkContext.broadcast(ratios)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio"]
        for batch in batches:
            texts = text_bytes(batch.column(1))
            counts = np.array([base_counts(t) for t in texts], np.int64).reshape(-1, 5)
            means = [float(table.value[b].mean()) if len(b) else 0.0 for b in map(ngram_buckets, texts)]
            yield pa.record_batch([batch.column(0), *map(pa.array, counts.T), pa.array(means)], names=names)

    rows = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("body"))
    judged = rows.mapInArrow(
        judge,
        f"row_id {rows.schema['row_id'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, log_ratio double",
    )
    failed = (F.col("n_words") < _FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > _MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        judged.withColumnRenamed("row_id", id_column)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("log_ratio") >= threshold))
    )

"""Packing documents into training sequences of power-of-two length.

A document's ids are cut into pieces whose lengths are the binary digits of its length: as many
pieces of the greatest length as fit, then one piece for each binary digit of the rest.  Every
piece is a sequence of its own, so no sequence crosses documents and none needs padding; batches
are drawn from one length bucket at a time.  Each row is handled alone, so the work has no
shuffle and no order, and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tokens import encoder
from linkrank.llm.words import text_bytes

# Rows in one Arrow batch handed back to Spark.
_BATCH_PIECES = 20_000
# A length bucket takes the top bits of a sequence id, so ids of one bucket lie together.
_BUCKET_SHIFT = 59


def piece_lengths(total: int, longest: int) -> list[int]:
    """Powers of two, none above ``longest`` and in descending order, that add up to ``total``."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in range(longest.bit_length(), -1, -1) if rest >> b & 1]


def pack_by_length(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    longest: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut every document into sequences of power-of-two length.

    Returns one row per piece: the id column, ``start`` (ids of the document before the piece),
    ``length``, ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens`` (ids of the document,
    its end id included), ``sequence_id`` (unique; grouped by length), ``offset`` (always 0, as a
    piece fills its sequence) and ``bucket`` (binary logarithm of the length).

    A null or empty text is the end id alone.  Repeated rows are packed each on their own, rows
    with a null id too.  Other columns are ignored; an empty table gives an empty table.
    """
    if longest < 1 or longest & (longest - 1) or longest > 1 << 15:
        raise ValueError(f"longest must be a power of two up to 32768, got {longest}")
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        names = ["row_id", "start", "length", "tokens", "doc_tokens"]
        for batch in batches:
            id_type, rows = batch.column(0).type, []

            def arrow(rows: list[tuple]) -> pa.RecordBatch:
                types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64()]
                return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

            for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                ids, start = encode(text) + end, 0
                total = len(ids) // 4
                for n in piece_lengths(total, longest):
                    rows.append((doc, start, n, ids[4 * start : 4 * (start + n)], total))
                    start += n
                if len(rows) >= _BATCH_PIECES:
                    yield arrow(rows)
                    rows = []
            if rows:
                yield arrow(rows)

    source = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("body"))
    id_type = source.schema["row_id"].dataType.simpleString()
    pieces = source.mapInArrow(
        pack, f"row_id {id_type}, start long, length long, tokens binary, doc_tokens long"
    )
    bucket = F.round(F.log2("length")).cast("int")
    return pieces.select(
        F.col("row_id").alias(id_column),
        "start",
        "length",
        "tokens",
        "doc_tokens",
        (F.shiftleft(bucket.cast("long"), _BUCKET_SHIFT) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        bucket.alias("bucket"),
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Store packed sequences as Parquet with one folder per length bucket, for a loader to draw from."""
    packed.write.partitionBy("bucket").parquet(path)

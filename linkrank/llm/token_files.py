"""Token ids in Huffman-coded files, decoded in independent blocks.

One canonical code, no longer than MAX_BITS, is made from the id counts of the whole corpus.  The
files hold documents in ascending id order.  A file is Parquet with one row per block: the coded
bits, the documents' ids and lengths, and the bit offset of every STRIDE-th token.  From those
checkpoints a block is decoded in parallel lanes by table lookup, and any block without the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.tokens import encoder
from linkrank.llm.words import text_bytes
from linkrank.session import scratch_dir, shuffle_partitions

MAX_BITS = 18
STRIDE = 128
# A block is closed after the document that brings it to this many tokens.
BLOCK_TOKENS = 1 << 18

_BLOCK = "shard int, block int, first long, docs array<{id}>, lengths array<long>, tokens long, bits binary, checkpoints binary"


def code_lengths(counts: np.ndarray, longest: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code in which no code is longer than ``longest`` (package-merge by levels).

    Ids that never occur get length 0.  A single id gets one bit.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} different ids need codes longer than {longest} bits")
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    levels, pairs = [], np.empty(0, np.int64)
    for _ in range(longest):
        merged = np.concatenate([weights, pairs])
        place = np.argsort(merged, kind="stable")
        levels.append(place < len(weights))
        merged = merged[place]
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    take, depth = 2 * (len(weights) - 1), np.zeros(len(weights), np.uint8)
    for single in reversed(levels):
        own = int(single[:take].sum())
        depth[:own] += 1
        take = 2 * (take - own)
    lengths[order] = depth
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id; fixed by the lengths alone."""
    codes = np.zeros(len(lengths), np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    width = lengths[order].astype(np.int64)
    # In units of the longest code, each code starts where the one before it ends.
    ends = np.cumsum(np.int64(1) << (MAX_BITS - width))
    codes[order] = (ends - (np.int64(1) << (MAX_BITS - width))) >> (MAX_BITS - width)
    return codes


def pack_bits(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """(bits, bit offset of every STRIDE-th id) of a run of ids."""
    width = lengths[ids].astype(np.int64)
    ends = np.cumsum(width)
    starts = ends - width
    word = starts >> 5
    shifted = codes[ids].astype(np.uint64) << (64 - width - (starts & 31)).astype(np.uint64)
    out = np.zeros((int(ends[-1]) >> 5) + 3, np.uint32)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    at = word[first]
    out[at] = np.add.reduceat(shifted >> np.uint64(32), first).astype(np.uint32)
    out[at + 1] |= np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first).astype(np.uint32)
    return out.astype(">u4").tobytes(), starts[::STRIDE].astype("<u4").tobytes()


class Decoder:
    """Lookup tables from the next MAX_BITS bits to the id and the length of its code."""

    def __init__(self, lengths: np.ndarray):
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        times = np.int64(1) << (MAX_BITS - lengths[order].astype(np.int64))
        self.ids = np.zeros(1 << MAX_BITS, np.uint32)
        self.widths = np.ones(1 << MAX_BITS, np.int64)
        self.ids[: times.sum()] = np.repeat(order, times)
        self.widths[: times.sum()] = np.repeat(lengths[order], times)

    def decode(self, bits: bytes, checkpoints: bytes, tokens: int) -> np.ndarray:
        """Ids of a block: all stretches between checkpoints advance together, one id at a time."""
        words = np.frombuffer(bits, ">u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at = np.frombuffer(checkpoints, "<u4").astype(np.int64)
        out = np.zeros((STRIDE, len(at)), np.uint32)
        last = tokens - STRIDE * (len(at) - 1)
        for i in range(STRIDE):
            if i == last:  # the final stretch may be shorter than the others
                at = at[:-1]
            window = (pairs[at >> 5] >> (64 - MAX_BITS - (at & 31)).astype(np.uint64)) & np.uint64((1 << MAX_BITS) - 1)
            out[i, : len(at)] = self.ids[window]
            at = at + self.widths[window]
        return out.T.ravel()[:tokens]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every document and write ``<path>/blocks`` and ``<path>/code``.

    Each document is followed by ``end_id``.  Documents lie in ascending id order, null ids first;
    rows with the same id follow each other in the order of their texts' hashes.  A null text counts
    as empty.  An empty table gives files without blocks.
    """
    spark = docs.sparkSession
    end = end_id.to_bytes(4, "little")
    rows = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("body"))
    kind = rows.schema["row_id"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            ids = [encode(t) + end for t in text_bytes(batch.column(1))]
            short = [np.frombuffer(i, "<u4") for i in ids]
            narrow = [s.astype("<u2").tobytes() if s.max() < 1 << 16 else i for s, i in zip(short, ids)]
            size = pa.array([len(s) for s in short], pa.int64())
            yield pa.record_batch([batch.column(0), size, pa.array(narrow, pa.binary())], names=["row_id", "n", "ids"])

    # Ids are stored once, with two bytes where that is enough: counting and coding both read them.
    scratch = scratch_dir(spark, "token-ids")
    tokens = rows.mapInArrow(tokenize, f"row_id {kind}, n long, ids binary")
    tokens.write.option("compression", "zstd").parquet(scratch)
    tokens = spark.read.parquet(scratch)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for n, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.bincount(_ids(ids, n), minlength=len(total))
                total = np.pad(total, (0, len(found) - len(total))) + found
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["token", "n"])

    counted = tokens.select("n", "ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = counted.toPandas()  # one row for each id of the vocabulary
    counts = np.zeros(int(found["token"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["token"].to_numpy(np.int64)] = found["n"]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    code = spark.range(1).select(F.lit(bytearray(lengths.tobytes())).alias("lengths"))
    code.write.parquet(f"{path}/code")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, block, first = TaskContext.get().partitionId(), 0, 0
        names, held, sizes, parts, total = None, [], [], [], 0

        def close() -> pa.RecordBatch:
            bits, checkpoints = pack_bits(np.concatenate(parts), codes, lengths)
            values = [[shard], [block], [first], [held], [sizes], [total], [bits], [checkpoints]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(names), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()]
            columns = ["shard", "block", "first", "docs", "lengths", "tokens", "bits", "checkpoints"]
            return pa.record_batch([pa.array(v, t) for v, t in zip(values, types)], names=columns)

        for batch in batches:
            names = batch.column(0).type
            for doc, n, ids in zip(*[c.to_pylist() for c in batch.columns]):
                held.append(doc)
                sizes.append(n)
                parts.append(_ids(ids, n).astype(np.int64))
                total += n
                if total >= BLOCK_TOKENS:
                    yield close()
                    block, first = block + 1, first + total
                    held, sizes, parts, total = [], [], [], 0
        if held:
            yield close()

    keyed = tokens.withColumn("_text", F.xxhash64("ids"))
    ordered = keyed.repartitionByRange(shuffle_partitions(spark), "row_id", "_text").sortWithinPartitions("row_id", "_text")
    blocks = ordered.select("row_id", "n", "ids").mapInArrow(write, _BLOCK.format(id=kind))
    blocks.write.option("compression", "uncompressed").parquet(f"{path}/blocks")
    delete_made(spark, scratch)


def _ids(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, "<u2" if len(data) == 2 * n else "<u4")


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this run wrote."""
    from linkrank.session import fs_path

    fs, folder = fs_path(spark, path)
    fs.delete(folder, True)


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Decode the files: one row per document with the id column, ``start`` (ids of all documents before
    it), ``n_tokens`` (its end id included) and ``tokens`` (little-endian unsigned 32-bit ids)."""
    blocks = spark.read.parquet(f"{path}/blocks")
    lengths = np.frombuffer(bytes(spark.read.parquet(f"{path}/code").first()["lengths"]), np.uint8)
    # One row for each file: few enough to be added up on the driver and handed to every task.
    sizes = {r["shard"]: r["n"] for r in blocks.groupBy("shard").agg(F.sum("tokens").alias("n")).collect()}
    before, total = {}, 0
    for shard in sorted(sizes):
        before[shard], total = total, total + sizes[shard]
    kind = blocks.schema["docs"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                docs = row["docs"].values
                size = np.array(row["lengths"].as_py(), np.int64)
                data = decoder.decode(row["bits"].as_py(), row["checkpoints"].as_py(), row["tokens"].as_py()).tobytes()
                ends = np.cumsum(size)
                starts = ends - size
                tokens = [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                start = starts + before[row["shard"].as_py()] + row["first"].as_py()
                yield pa.record_batch(
                    [docs, pa.array(start), pa.array(size), pa.array(tokens, pa.binary())],
                    names=["row_id", "start", "n_tokens", "tokens"],
                )

    return blocks.mapInArrow(decode, f"row_id {kind}, start long, n_tokens long, tokens binary").withColumnRenamed(
        "row_id", id_column
    )

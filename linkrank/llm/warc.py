"""Web archives (WARC 1.1) written with an index, and read back by byte ranges.

Every record is a gzip member of its own, so it can be read without the rest of its file.  The
index has one row per record: where it starts, how long it is, its URL and the digest of its
payload.  Readers pick rows of the index first; their byte ranges are then sorted, and ranges that
lie close together are fetched with one read.

Records whose payload another record holds already are short ``revisit`` records.

Tasks write archives under names of their own, and the index names only files of tasks that ended
well.  A repeated task therefore leaves at most a file that nothing refers to.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.storage import file_system, settled

# Smaller payloads are stored again each time: a revisit record would hardly be shorter.
REVISIT_BYTES = 1000
# A task starts another archive file after this many bytes.
FILE_BYTES = 1 << 30
# 64-bit words of the filter that tells which payloads may occur twice; 2**20 words are 8 MB of bits.
FILTER_WORDS = 1 << 20
# Ranges closer together than GAP_BYTES are read at once, up to READ_BYTES; TASK_BYTES are left to one task.
GAP_BYTES, READ_BYTES, TASK_BYTES = 1 << 16, 8 << 20, 64 << 20

_ID = "urn:x-page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(row_id: object) -> str:
    return f"<{_ID}{'' if row_id is None else quote(str(row_id), safe='')}>"


def _uri(url: str | None) -> str:
    """A URL as a header value: white space and control characters would end it."""
    return re.sub("[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")


def record_bytes(row: dict, date: str) -> bytes:
    """One record as a gzip member; ``body`` is None in a revisit."""
    revisit = row["body"] is None
    http = _HTTP.format(row["n_bytes"]).encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(row["row_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['sha']).decode()}",
    }
    if revisit:
        fields["WARC-Profile"] = _SAME
        fields["WARC-Refers-To"] = _name(row["first_id"])
        fields["WARC-Refers-To-Target-URI"] = _uri(row["first_url"])
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(http) + len(row["body"] or b"")
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    parts = (head.encode(), http, row["body"] or b"", b"\r\n\r\n")
    return b"".join([packer.compress(p) for p in parts] + [packer.flush()])


def parse_record(data: bytes) -> dict:
    """Type, digest (lower-case hex), payload and its size, and the id that a revisit refers to."""
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    first = fields.get("WARC-Refers-To", "").strip("<>").removeprefix(_ID)
    return {
        "record_type": fields["WARC-Type"],
        "payload_digest": digest.hex(),
        "payload_bytes": size,
        "payload": None if revisit else payload,
        "refers_to": unquote(first) or None,
    }


def _with_originals(rows: DataFrame) -> DataFrame:
    """``rows`` with ``first_id`` and ``first_url`` of the record they revisit, and ``body`` only where none is revisited.

    Of equal payloads only small rows without the body are matched by digest.  Bodies go straight
    through unless a bit filter says that their payload may occur twice.
    """
    large = rows.filter(F.col("n_bytes") >= REVISIT_BYTES)
    groups = settled(
        large.groupBy("sha")
        .agg(F.max("row_id").alias("first_id"), F.max_by("url", "row_id").alias("first_url"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1 and first_id is not null")
        .drop("n")
    )
    again = settled(large.drop("body").join(groups, "sha").filter("not row_id <=> first_id"))

    def placed(frame: DataFrame) -> DataFrame:
        h = F.xxhash64("sha")
        return frame.withColumn("_word", F.pmod(h, F.lit(FILTER_WORDS))).withColumn(
            "_bit", F.expr("shiftleft(1L, cast(shiftrightunsigned(xxhash64(sha), 58) as int))")
        )

    marks = placed(groups).groupBy("_word").agg(F.bit_or("_bit").alias("_mask"))
    tested = placed(rows).join(F.broadcast(marks), "_word", "left").withColumn(
        "_maybe", (F.col("n_bytes") >= REVISIT_BYTES) & (F.coalesce("_mask", F.lit(0)).bitwiseAND(F.col("_bit")) != 0)
    )
    known = again.select(F.col("row_id").alias("_id"), F.col("sha").alias("_sha"))
    maybe = tested.filter("_maybe").join(known, F.expr("row_id <=> _id and sha = _sha"), "left_anti")
    stored = tested.filter("not _maybe").select(rows.columns).unionByName(maybe.select(rows.columns))
    return stored.unionByName(again, allowMissingColumns=True)


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
    date: datetime | None = None,
) -> None:
    """Write one record per row to ``<path>/archives`` and the index to ``<path>/index``.

    Of equal payloads of at least REVISIT_BYTES, the row with the largest id is stored whole and the
    others refer to it.  A null payload counts as empty, a null URL as an empty one.  Rows that share
    the largest id are all stored whole, and so are rows of a payload that only rows without id have.
    An empty table gives an empty index.  Columns that are not named are ignored.
    """
    body = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("row_id"), F.col(url_column).alias("url"), body.alias("body")).select(
        "*", F.unhex(F.sha1("body")).alias("sha"), F.octet_length("body").cast("long").alias("n_bytes")
    )
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = f"{path}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        out, name, at = None, None, 0
        try:
            for batch in batches:
                places = []
                for row in (dict(zip(batch.schema.names, r)) for r in zip(*(c.to_pylist() for c in batch.columns))):
                    if out is None or at >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        files.create_dir(root, recursive=True)
                        out = files.open_output_stream(f"{root}/{name}", compression=None)
                    record = record_bytes(row, stamp)
                    out.write(record)
                    kind = "revisit" if row["body"] is None else "response"
                    places.append((name, at, len(record), kind, row["sha"].hex()))
                    at += len(record)
                columns = [pa.array(list(c), t) for c, t in zip(zip(*places), _PLACE)] if places else [pa.array([], t) for t in _PLACE]
                yield pa.record_batch([batch.column("row_id"), batch.column("url"), *columns], names=_INDEX)
        finally:
            if out is not None:
                out.close()

    kind = rows.schema["row_id"].dataType.simpleString()
    schema = f"row_id {kind}, url string, file string, offset long, length long, record_type string, digest string"
    _with_originals(rows).mapInArrow(write, schema).write.parquet(f"{path}/index")


_INDEX = ["row_id", "url", "file", "offset", "length", "record_type", "digest"]
_PLACE = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index: row_id, url, file, offset, length, record_type, digest."""
    return spark.read.parquet(f"{path}/index")


def nearby(places: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Stretches [a, b) of sorted places (file, offset, length) that one read can fetch."""
    a = 0
    for b in range(1, len(places) + 1):
        if b < len(places):
            (file, offset, length), (last, start, size) = places[b], places[b - 1]
            if file == last and offset - start - size <= GAP_BYTES and offset + length - places[a][1] <= READ_BYTES:
                continue
        yield a, b
        a = b


def read_archives(spark: SparkSession, path: str, selected: DataFrame | None = None, id_column: str = "page_id") -> DataFrame:
    """Records of the ``selected`` rows of the index, by default all of them.

    Returns the id column, url, record_type, payload_digest (SHA-1, lower-case hex), payload_bytes,
    payload (null in a revisit) and refers_to (the id a revisit refers to).  Digest and size are those
    of the full payload in either case.  A stored payload that does not match its digest is an error.
    """
    places = read_index(spark, path) if selected is None else selected
    total = places.agg(F.sum("length")).first()[0] or 0
    kind = places.schema["row_id"].dataType.simpleString()
    folder = f"{path}/archives"
    types = [pa.string(), pa.string(), pa.int64(), pa.binary(), pa.string()]
    names = ["record_type", "payload_digest", "payload_bytes", "payload", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        for batch in batches:
            where = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            for a, b in nearby(where):
                start = where[a][1]
                with files.open_input_file(f"{root}/{where[a][0]}") as source:
                    data = source.read_at(where[b - 1][1] + where[b - 1][2] - start, start)
                found = [parse_record(data[o - start : o - start + n]) for _, o, n in where[a:b]]
                columns = [pa.array([f[k] for f in found], t) for k, t in zip(names, types)]
                part = batch.slice(a, b - a)
                yield pa.record_batch([part.column("row_id"), part.column("url"), *columns], names=["row_id", "url", *names])

    ordered = places.select("row_id", "url", "file", "offset", "length").repartitionByRange(
        -(-total // TASK_BYTES) or 1, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    schema = f"row_id {kind}, url string, record_type string, payload_digest string, payload_bytes long, payload binary, refers_to string"
    return ordered.mapInArrow(read, schema).select(
        F.col("row_id").alias(id_column), "url", *names[:4], F.col("refers_to").cast(kind).alias("refers_to")
    )

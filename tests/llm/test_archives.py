"""Web archives: exact round trips, revisits, reads of single records, damaged files."""

import gzip
import hashlib
import os

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from linkrank.llm.warc import nearby, read_archives, read_index, write_archives

SAME, OTHER = "<p>same</p>" * 100, "ü" * 500


def pages(spark):
    # Made up: equal payloads, small ones, a repeated row, null and odd values, clashing column names.
    rows = [
        (1, "http://a/1", SAME), (2, "http://a/2", SAME), (9, "http://a/9 x\r\ny", SAME), (3, "http://b/ä", OTHER),
        (4, None, OTHER), (5, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "", ""), (None, "u", SAME), (3, "http://b/ä", OTHER),
        (None, "v", "w" * 2000), (None, "v", "w" * 2000), (10, "long", "x\r\n\r\n" * 200_000),
    ]
    extra = [(*r, "made up", 0) for r in rows]
    return spark.createDataFrame(extra, "page_id long, url string, html string, file string, length int")


def expected(rows):
    out = []
    for i, url, html in rows:
        body = (html or "").encode()
        ids = [j for j, _, other in rows if (other or "") == (html or "") and j is not None]
        first = max(ids, default=None) if len(body) >= 1000 else None
        again = first is not None and i != first
        out.append((i, url, "revisit" if again else "response", hashlib.sha1(body).hexdigest(), len(body), None if again else body, first if again else None))
    return sorted(map(repr, out))


def test_round_trip(spark, out_dir):
    table = pages(spark)
    write_archives(table, out_dir)
    got = [(*r[:5], None if r.payload is None else bytes(r.payload), r.refers_to) for r in read_archives(spark, out_dir).collect()]
    assert sorted(map(repr, got)) == expected([r[:3] for r in table.collect()])


def test_single_records_are_read_alone(spark, out_dir):
    write_archives(pages(spark), out_dir)
    some = read_index(spark, out_dir).filter("row_id in (5, 10)")
    assert {r.page_id: r.payload_bytes for r in read_archives(spark, out_dir, some).collect()} == {5: 5, 10: 1_000_000}


def test_files_are_plain_archives(spark, out_dir):
    write_archives(pages(spark).repartition(1), out_dir)
    files = [f"{out_dir}/archives/{f}" for f in os.listdir(f"{out_dir}/archives") if f.endswith(".gz")]
    text = b"".join(gzip.open(f).read() for f in files)
    assert text.count(b"WARC/1.1\r\n") == 14 and text.count(b"WARC-Type: revisit\r\n") == 5


def test_ranges_close_together_are_read_at_once():
    places = [("a", 0, 10), ("a", 10, 10), ("a", 100, 10), ("a", 200_000, 10), ("b", 200_010, 10), ("b", 200_020, 9 << 20)]
    assert list(nearby(places)) == [(0, 3), (3, 4), (4, 5), (5, 6)]
    assert list(nearby([])) == []


def test_a_damaged_payload_is_an_error(spark, out_dir):
    write_archives(pages(spark).filter("page_id = 5"), out_dir)
    wrong = read_index(spark, out_dir).withColumn("length", F.col("length") - 12)
    with pytest.raises(PythonException):
        read_archives(spark, out_dir, wrong).collect()


def test_empty_table(spark, out_dir):
    write_archives(pages(spark).limit(0), out_dir)
    assert read_archives(spark, out_dir).count() == 0

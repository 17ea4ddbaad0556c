"""Streaming jobs over record files that land in several batches.

All link records here are made up for the test.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from linkrank.sources.links import clean_links
from linkrank.streaming import jobs as J

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
LINK_TYPES = pa.schema(
    [
        ("edge_id", pa.int64()), ("src", pa.string()), ("dst", pa.string()), ("anchor", pa.string()),
        ("seen_at", pa.timestamp("us", tz="UTC")), ("ingested_at", pa.timestamp("us", tz="UTC")),
    ]
)


def record(i, src, dst, seen_h, ingested_h):
    return (i, src, dst, None, T0 + dt.timedelta(hours=seen_h), T0 + dt.timedelta(hours=ingested_h))


def land(folder, name, rows):
    cols = list(zip(*rows))
    table = pa.table({f.name: list(c) for f, c in zip(LINK_TYPES, cols)}, schema=LINK_TYPES)
    pq.write_table(table, f"{folder}/{name}.parquet")


BATCH_1 = [
    record(1, "a", "b", 0.0, 0.1),
    record(2, "a", "c", 0.5, 0.6),
    record(2, "a", "c", 0.5, 0.6),
    record(3, "b", None, 0.7, 0.8),
    record(4, "", "a", 0.9, 1.0),
    record(5, "c", "a", 5.0, 5.1),
    record(6, "c", "b", 2.5, 5.2),
]
BATCH_2 = [
    record(5, "c", "a", 5.0, 5.1),
    record(7, "b", "a", 2.9, 5.3),
    record(8, "b", "c", 3.5, 5.3),
    record(9, "a", "a", 6.0, 6.5),
    record(10, "c", "a", 1.0, 7.0),
]


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return str(folder)


def test_ingest_once_per_id_across_restarts(spark, landing, out_dir):
    land(landing, "f1", BATCH_1)
    first = J.ingest_links_stream(spark, landing, out_dir).collect()
    assert sorted(r["edge_id"] for r in first) == [1, 2, 5, 6]
    land(landing, "f2", BATCH_2)
    got = J.ingest_links_stream(spark, landing, out_dir)
    want = clean_links(spark.read.parquet(landing))
    assert sorted(r["edge_id"] for r in got.collect()) == sorted(r["edge_id"] for r in want.collect())
    bad = spark.read.parquet(f"{out_dir}/quarantine").collect()
    assert sorted((r["edge_id"], r["reason"]) for r in bad) == [(3, "null_dst"), (4, "empty_src")]


def replay_late(rows):
    """Late ids and gaps by replaying arrivals in ingested_at order."""
    firsts = {}
    for r in sorted(rows, key=lambda r: r[5]):
        firsts.setdefault(r[0], r)
    late = {}
    for r in firsts.values():
        earlier = [x[4] for x in rows if x[5] < r[5]]
        if earlier and (max(earlier) - r[4]) > dt.timedelta(hours=2):
            late[r[0]] = (max(earlier) - r[4]).total_seconds()
    return firsts, late


def test_lateness_and_hourly_windows_follow_arrival_order(spark, landing, out_dir):
    land(landing, "f1", BATCH_1)
    land(landing, "f2", BATCH_2)
    res = J.windowed_links_stream(spark, landing, out_dir, (J.hourly_new_links_spec(),), files_per_trigger=1)
    firsts, late = replay_late(BATCH_1 + BATCH_2)
    got_late = {r["edge_id"]: r["lateness_seconds"] for r in res["late"].collect()}
    assert got_late.keys() == late.keys() and all(abs(got_late[k] - late[k]) < 1e-6 for k in late)
    windows = {}
    for i, r in firsts.items():
        if i in late or not r[1] or not r[2]:
            continue
        start = r[4].replace(minute=0, second=0, microsecond=0)
        windows.setdefault(start, []).append(r)
    want = {k: (len(v), len({x[1] for x in v})) for k, v in windows.items()}
    got = {r["window_start"].replace(tzinfo=dt.timezone.utc): (r["links"], r["pages"]) for r in res["hourly_new_links"].collect()}
    assert got == want


def land_in_order(folder, parts):
    """Write files whose times put them in the given order, which is that in which a stream reads them."""
    for i, part in enumerate(parts):
        land(folder, f"f{i}", part)
        os.utime(f"{folder}/f{i}.parquet", (1_770_000_000 + i, 1_770_000_000 + i))


ARRIVALS = [record(1, "a", "b", 3, 4), record(2, "a", "c", 9, 10), record(3, "b", "c", 2, 10), record(4, "c", "a", 6, 11)]


@pytest.mark.parametrize("order", [None, (0, 1, 2, 3), (0, 1, 3, 2), (1, 3, 0, 2), (3, 2, 1, 0)])
def test_lateness_does_not_depend_on_batches(spark, landing, out_dir, order):
    """Records 2 and 3 arrive together, so neither makes the other late, in one batch or in several, read in any order."""
    land_in_order(landing, [[ARRIVALS[i]] for i in order] if order else [ARRIVALS])
    res = J.windowed_links_stream(spark, landing, out_dir, (J.hourly_new_links_spec(),), files_per_trigger=1)
    assert {r["edge_id"]: r["lateness_seconds"] for r in res["late"].collect()} == {4: 3 * 3600}
    hours = sorted((r["window_start"].replace(tzinfo=dt.timezone.utc) - T0).seconds // 3600 for r in res["hourly_new_links"].collect())
    assert hours == [2, 3, 9]


def test_upserted_tables_across_batches(spark, landing, out_dir):
    land(landing, "f1", BATCH_1)
    land(landing, "f2", BATCH_2)
    deg = {r["src"]: r["out_rows"] for r in J.out_degree_stream(spark, landing, out_dir, files_per_trigger=1).collect()}
    assert deg == {"a": 3, "b": 2, "c": 3}
    seen = J.first_seen_stream(spark, landing, out_dir + "-seen", files_per_trigger=1).collect()
    first = {r["node"]: r["first_seen"].replace(tzinfo=dt.timezone.utc) for r in seen}
    assert first["a"] == T0 and first["c"] == T0 + dt.timedelta(hours=0.5)


def test_edge_files_read_once(spark, tmp_path, out_dir):
    folder = tmp_path / "lines"
    folder.mkdir()
    types = pa.schema([("line_id", pa.int64()), ("file_path", pa.string()), ("line_no", pa.int32()), ("value", pa.string())])

    def put(name, rows):
        cols = list(zip(*rows))
        pq.write_table(pa.table({f.name: list(c) for f, c in zip(types, cols)}, schema=types), f"{folder}/{name}.parquet")

    put("p1", [(1, "x.tsv", 1, "a\tb"), (2, "x.tsv", 2, "bad line")])
    first = J.ingest_edge_files_stream(spark, str(folder), out_dir).collect()
    assert sorted(r["line_id"] for r in first) == [1]
    put("p2", [(3, "x.tsv", 1, "a\tb"), (4, "y.tsv", 1, "c\td")])
    got = J.ingest_edge_files_stream(spark, str(folder), out_dir).collect()
    assert sorted((r["line_id"], r["file_path"]) for r in got) == [(1, "x.tsv"), (4, "y.tsv")]


def test_rank_refresh_equals_batch_run(spark, data_root, out_dir):
    from linkrank.plans.ranking import rank_link_table

    base = f"{data_root}/sf0.001"
    got = J.rank_refresh_stream(spark, f"{base}/link_edges.parquet", out_dir)
    want = rank_link_table(spark, base, out_dir + "-batch")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_out_degree_restart_does_not_double_count(spark, landing, out_dir):
    land(landing, "f1", BATCH_1)
    J.out_degree_stream(spark, landing, out_dir).collect()
    land(landing, "f2", BATCH_2)
    resumed = {r["src"]: r["out_rows"] for r in J.out_degree_stream(spark, landing, out_dir).collect()}
    assert resumed == {"a": 3, "b": 2, "c": 3}


def test_edge_files_split_over_batches_lose_no_line(spark, tmp_path):
    lines = [(i, f"f{i % 2}", i, f"a{i}\tb{i}") for i in range(40)]
    frame = spark.createDataFrame(lines, "line_id long, file_path string, line_no int, value string")
    frame.repartition(5).write.parquet(str(tmp_path / "lines"))
    out = J.ingest_edge_files_stream(spark, str(tmp_path / "lines"), str(tmp_path / "out"), files_per_trigger=1)
    assert sorted(r.line_id for r in out.collect()) == list(range(40))

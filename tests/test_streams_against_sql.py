"""Final tables of the streaming jobs against SQL statements of the same results, at sf0.01."""

import datetime as dt

import pytest

from linkrank.plans import ranking, streams, structure
from tests.compare import assert_same, duck


def utc(rows):
    out = []
    for r in rows:
        out.append({k: (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v) for k, v in r.items()})
    return out


class Naive:
    """Spark rows with timestamps as naive UTC values, for comparison."""

    def __init__(self, df):
        self.df = df
        self.columns = df.columns

    def collect(self):
        class Row(dict):
            def asDict(self):
                return dict(self)

        return [Row(r.asDict()) for r in self.df.collect()]


CASES = [
    ("ingest", streams.stream_edge_ingest, structure.CLEAN_LINK_EDGES_SQL, ["link_edges"], ["edge_id"]),
    ("out_degree", streams.stream_out_degree, streams.OUT_DEGREE_SQL, ["link_edges"], ["src"]),
    ("first_seen", streams.stream_first_seen_nodes, streams.FIRST_SEEN_SQL, ["link_edges"], ["node"]),
    ("edge_files", streams.stream_edge_file_ingest, streams.EDGE_FILE_INGEST_SQL, ["edge_lines"], ["line_id"]),
    ("late", streams.stream_late_edges, streams.LATE_EDGES_SQL, ["link_edges"], ["edge_id"]),
    ("hourly", streams.stream_hourly_new_links, streams.HOURLY_NEW_LINKS_SQL, ["link_edges"], ["window_start"]),
    ("daily", streams.stream_in_degree_window, streams.DAILY_IN_LINKS_SQL, ["link_edges"], ["day_start", "node"]),
    ("hubs", streams.stream_hub_alerts, streams.HUB_ALERTS_SQL, ["link_edges"], ["src", "window_start"]),
    ("refresh", streams.stream_rank_refresh, ranking.LINK_TABLE_RANKING_SQL, ["link_edges"], ["node"]),
]


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_sql(spark, data_root, case):
    _, job, sql, tables, key = case
    base = f"{data_root}/sf0.01"
    assert_same(Naive(job(spark, base)), utc(duck(base, sql, tables)), key, tol=1e-9)

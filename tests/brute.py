"""A direct, single-machine statement of the round rule used to check the Spark jobs."""

from collections import Counter, defaultdict

import duckdb

D = 0.8500000238418579


def f32(x):
    import struct

    return struct.unpack("f", struct.pack("f", x))[0]


def link_edges(base):
    sql = (
        f"SELECT src, dst FROM (SELECT DISTINCT edge_id, src, dst FROM '{base}/link_edges.parquet') "
        "WHERE src IS NOT NULL AND src <> '' AND dst IS NOT NULL AND dst <> ''"
    )
    return duckdb.sql(sql).fetchall()


def rounds(edges, n, d=0.85, start=None):
    """Ranks after every round 0..n as a list of dicts, for (src, dst, share) rows."""
    df, keep = f32(d), f32(1.0 - f32(d))
    rows = edges if edges and len(edges[0]) == 3 else _shares(edges)
    r = dict(start) if start is not None else {s: 1.0 for s, _, _ in rows}
    out = [r]
    for _ in range(n):
        acc = defaultdict(float)
        for s, t, share in rows:
            acc[t] += (share * r.get(s, 0.0)) * df
        for v, x in r.items():
            acc[v] += x * keep
        r = {v: round(x, 6) for v, x in acc.items()}
        out.append(r)
    return out


def _shares(edges):
    out = Counter(s for s, _ in edges)
    return [(s, t, 1.0 / out[s]) for s, t in edges]


def positions(ranks):
    ordered = sorted(ranks.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    return {node: i + 1 for i, (node, _) in enumerate(ordered)}


def host(node):
    i = node.find("://")
    if i < 0:
        return None
    rest = node[i + 3 :]
    cut = [p for p in (rest.find("/"), rest.find("?")) if p >= 0]
    return (rest[: min(cut)] if cut else rest).lower()


SPACE = "".join(chr(c) for c in range(33))


def edge_lines(base):
    out = []
    for (v,) in duckdb.sql(f"SELECT value FROM '{base}/edge_lines.parquet'").fetchall():
        if v.startswith("#"):
            continue
        s = v.strip(SPACE)
        if not s:
            continue
        parts = s.split("\t")
        if len(parts) >= 2 and parts[0] and parts[1]:
            out.append((parts[0], parts[1]))
    return out


def adjacency_rows(base):
    rows = []
    for (v,) in duckdb.sql(f"SELECT value FROM '{base}/adjacency_lines.parquet'").fetchall():
        s = v.strip(SPACE)
        if "\t" not in s:
            continue
        src, rest = s.split("\t", 1)
        if not rest.strip(SPACE):
            continue
        items = [x for x in rest.rstrip(",").split(",") if x]
        rows += [(src, t, 1.0 / len(items)) for t in items]
    return rows


def vector(base, vector_id):
    rows = duckdb.sql(f"SELECT vector_id, node, rank FROM '{base}/rank_vectors.parquet'").fetchall()
    count = Counter((v, n) for v, n, _ in rows)
    return {
        n: x
        for v, n, x in rows
        if v == vector_id and count[(v, n)] == 1 and x is not None and x == x and abs(x) != float("inf") and x >= 0
    }

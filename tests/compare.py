"""Compare Spark results with rows from DuckDB, keyed, with a tolerance for doubles."""

import math

import duckdb


def duck(base, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_df, expected, key, tol=1e-9, columns=None):
    got = [r.asDict() for r in spark_df.collect()]
    columns = columns or spark_df.columns
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"

    def index(rows):
        out = {}
        for r in rows:
            k = tuple(r[c] for c in key)
            out.setdefault(k, []).append(tuple(r[c] for c in columns))
        return out

    g, e = index(got), index(expected)
    assert g.keys() == e.keys(), f"keys differ: {list(set(g) ^ set(e))[:5]}"
    bad = []
    for k in e:
        for a, b in zip(sorted(g[k], key=repr), sorted(e[k], key=repr)):
            if not all(_close(x, y, tol) for x, y in zip(a, b)):
                bad.append((k, a, b))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"

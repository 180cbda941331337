"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["offers", "profiles", "offer_events", "transcript_lines"]


def duck(data_dir, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-6):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_match(spark_rows, duck_rows, key_len, rel=1e-6):
    """Rows agree when keyed by their first ``key_len`` columns."""
    def key(r):
        return tuple("\x00" if v is None else str(_norm(v)) for v in r[:key_len])
    left = {key(r): tuple(r) for r in spark_rows}
    right = {key(r): tuple(r) for r in duck_rows}
    assert len(left) == len(spark_rows), "duplicate keys in Spark result"
    assert len(right) == len(duck_rows), "duplicate keys in SQL result"
    missing = set(right) - set(left)
    extra = set(left) - set(right)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = [(k, left[k], right[k]) for k in left
           if not all(_close(a, b, rel) for a, b in zip(left[k], right[k]))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def check(df, sql, data_dir, key_cols, rel=1e-6):
    cols = df.columns
    keys = [cols.index(k) for k in key_cols]
    order = keys + [i for i in range(len(cols)) if i not in keys]
    spark_rows = [tuple(r[i] for i in order) for r in df.collect()]
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    duck_rows = [tuple(r[i] for i in order) for r in res.fetchall()]
    rows_match(spark_rows, duck_rows, len(key_cols), rel)
    return len(spark_rows)

"""Row comparison for tests: multisets of rows, doubles to a tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def _key(row, digits=6):
    def part(x):
        if isinstance(x, float):
            x = round(x, digits)
        elif isinstance(x, tuple):
            x = str(x)
        return (x is None, str(type(x)), x if x is not None else 0)

    return tuple(part(x) for x in row)


def normalize(rows, digits=6):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def assert_same_rows(actual, expected, *, ordered=False, digits=6, rel=1e-9):
    """Same rows (as tuples), in order when ``ordered``; doubles equal to a relative
    ``rel`` or an absolute ``10**-digits``; unordered rows are matched after sorting."""
    a = normalize(actual, digits)
    e = normalize(expected, digits)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: widths differ {ra} vs {re_}"
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** (-digits - 3)), f"row {i}: {ra} vs {re_}"
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y), f"row {i}: {ra} vs {re_}"
                for u, w in zip(x, y):
                    if isinstance(u, float) and isinstance(w, float):
                        assert math.isclose(u, w, rel_tol=rel, abs_tol=10 ** (-digits - 3)), f"row {i}: {ra} vs {re_}"
                    else:
                        assert u == w, f"row {i}: {ra} vs {re_}"
            else:
                assert x == y, f"row {i}: {ra} vs {re_}"


def duck_rows(data_dir: str, sql: str, tables=None):
    """Runs ``sql`` in DuckDB over the Parquet tables of ``data_dir`` registered as views."""
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or [f[: -len(".parquet")] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for t in names:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).fetchall()

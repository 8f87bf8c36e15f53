"""Compare a Spark result with a DuckDB reference result, row for row."""

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
                and all(_close(x, y, tol) for x, y in zip(a, b)))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        da, db = (x.date() if isinstance(x, datetime.datetime) and isinstance(y, datetime.date)
                  and not isinstance(y, datetime.datetime) else x for x, y in ((a, b), (b, a)))
        return str(da)[:26] == str(db)[:26]
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key=None, tol=1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    g_rows = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False)]
    e_rows = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)]
    idx = [cols.index(k) for k in (key or cols)]

    def sort_key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in idx))

    g_rows.sort(key=sort_key)
    e_rows.sort(key=sort_key)
    bad = []
    for g, e in zip(g_rows, e_rows):
        for c, a, b in zip(cols, g, e):
            if not _close(a, b, tol):
                bad.append((c, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"

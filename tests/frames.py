"""Order-insensitive comparison of query results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        return round(float(v), 9)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows(records, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def spark_rows(df, columns=None) -> Counter:
    columns = columns or df.columns
    return rows([r.asDict() for r in df.collect()], columns)


def duck_rows(con, sql, columns) -> Counter:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return rows([dict(zip(names, r)) for r in cur.fetchall()], columns)


def assert_same(got: Counter, want: Counter, label: str = "") -> None:
    if got == want:
        return
    extra = got - want
    missing = want - got
    raise AssertionError(
        f"{label}: {sum(extra.values())} unexpected rows, {sum(missing.values())} missing rows; "
        f"e.g. unexpected {list(extra)[:3]}, missing {list(missing)[:3]}"
    )

"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("d", str(v.quantize(Decimal("0.0001"))))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql, label=""):
    got = normalise([tuple(r) for r in spark_df.collect()])
    want = normalise(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{label}: {len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"{label}: first difference {g} != {w}"

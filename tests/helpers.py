"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (tuple, list)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def norm_rows(rows):
    return [tuple(norm(v) for v in r) for r in rows]


def sort_key(row):
    def key(v):
        if v is None:
            return (True, "", 0)
        if isinstance(v, tuple):
            return (False, "tuple", repr(v))
        return (False, str(type(v)), v)

    return tuple(key(v) for v in row)


def assert_same_bag(actual, expected, context=""):
    a = sorted(norm_rows(actual), key=sort_key)
    e = sorted(norm_rows(expected), key=sort_key)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y), f"{context}: width {len(x)} vs {len(y)}"
        for i, (p, q) in enumerate(zip(x, y)):
            if isinstance(p, float) and isinstance(q, float):
                assert math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9), f"{context}: column {i}: {x} vs {y}"
            else:
                assert p == q, f"{context}: column {i}: {x} vs {y}"

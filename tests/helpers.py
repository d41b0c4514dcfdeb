"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import math


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def sorted_rows(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(actual, expected, rel=1e-6):
    """Compare two row lists ignoring order, with a float tolerance."""
    a, e = sorted_rows(actual), sorted_rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= rel * max(1.0, abs(x)), (ra, re_)
            else:
                assert x == y, (ra, re_)

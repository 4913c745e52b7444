"""Comparison helpers for tests."""

from __future__ import annotations

import math


def norm(v, places: int = 7):
    """Makes a value hashable and rounds floats, for order-insensitive comparison."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def rows(df_or_rows, places: int = 7) -> list:
    """Sorted, normalised rows of a Spark DataFrame or a list of tuples."""
    data = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return sorted((norm(tuple(r), places) for r in data), key=_sort_key)


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    return v


def _close(x, y, rel: float, abs_: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel, abs_) for a, b in zip(x, y))
    return x == y


def rows_close(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    """Whether two row sets match, floats within a relative or absolute tolerance.

    Rows are paired by their non-float values (with rounded floats as a tie-break).
    """
    def key(r):
        return (tuple((x is None, str(type(x)), x) for x in r if not isinstance(x, float)),
                tuple(round(x, 3) for x in r if isinstance(x, float)))
    ra = sorted((_plain(tuple(r)) for r in (a.collect() if hasattr(a, "collect") else a)), key=key)
    rb = sorted((_plain(tuple(r)) for r in (b.collect() if hasattr(b, "collect") else b)), key=key)
    return len(ra) == len(rb) and all(_close(x, y, rel, abs_) for x, y in zip(ra, rb))

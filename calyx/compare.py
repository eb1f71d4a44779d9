"""Comparing two result sets as bags of rows, with a tolerance for doubles.

Used by the tests to check a job against its reference SQL: rows are
matched after sorting on a key that puts nulls and NaN in a fixed place,
and doubles agree within a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence


def _key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        if math.isnan(value):
            return (1, 0)
        return (2, round(value, 6))
    if isinstance(value, bool):
        return (3, int(value))
    if isinstance(value, (int,)):
        return (2, value)
    if isinstance(value, (dt.datetime, dt.date)):
        return (4, value.isoformat())
    return (5, str(value))


def normalise(value):
    """Make values from Spark and DuckDB comparable (decimals become floats)."""
    from decimal import Decimal
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    a, b = normalise(a), normalise(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(left: Iterable[Sequence], right: Iterable[Sequence], rel: float = 1e-9,
              abs_tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two bags of rows (empty when they match)."""
    lrows = sorted((tuple(normalise(v) for v in r) for r in left), key=lambda r: [_key(v) for v in r])
    rrows = sorted((tuple(normalise(v) for v in r) for r in right), key=lambda r: [_key(v) for v in r])
    if len(lrows) != len(rrows):
        return [f"row counts differ: {len(lrows)} vs {len(rrows)}"]
    out = []
    for a, b in zip(lrows, rrows):
        if len(a) != len(b) or not all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b)):
            out.append(f"{a} != {b}")
            if len(out) >= limit:
                break
    return out

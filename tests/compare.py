"""Row-set comparison with float tolerance, used by the oracle tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9, abs_: float = 1e-9, cents: set[int] = frozenset()):
    """Compare two row lists as multisets; columns listed in ``cents`` may differ by one cent.

    Money rounded to cents after a sum may land on the other side of a half
    cent when the float sum runs in another order.
    """
    a = sorted([tuple(normalize(v) for v in r) for r in actual], key=_key)
    e = sorted([tuple(normalize(v) for v in r) for r in expected], key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"width differs at row {i}: {ra} vs {re_}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            tol = 0.0100001 if j in cents else abs_
            assert _close(x, y, rel, tol), f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"

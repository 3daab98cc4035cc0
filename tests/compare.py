"""Order-insensitive comparison of Spark rows with reference rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections.abc import Iterable, Sequence


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return round(float(v), digits) if isinstance(v, decimal.Decimal) else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def normalized(rows: Iterable[Sequence], digits: int = 9) -> list[tuple]:
    """Rows as sorted tuples with numbers rounded to ``digits`` significant digits."""
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence], digits: int = 9) -> None:
    a = normalized(actual, digits)
    e = normalized(expected, digits)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: widths differ"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-7, abs_tol=1e-9), f"row {i} col {j}: {u} != {v}\n{x}\n{y}"
            else:
                assert u == v, f"row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"

"""Comparison helpers shared by the tests."""

from __future__ import annotations

from decimal import Decimal


def norm(value):
    if isinstance(value, float):
        return Approx(value)
    if isinstance(value, Decimal):
        return str(value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def _key(row):
    return tuple((v is None, f"{v.value:.3f}" if isinstance(v, Approx) else str(v)) for v in row)


class Approx:
    """A float that equals another within a relative 1e-9 (summation order noise)."""

    def __init__(self, value: float):
        self.value = value

    def __eq__(self, other):
        import math

        if not isinstance(other, Approx):
            return NotImplemented
        if math.isnan(self.value) or math.isnan(other.value):
            return math.isnan(self.value) and math.isnan(other.value)
        return math.isclose(self.value, other.value, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0

    def __repr__(self):
        return repr(self.value)


def write_landing_file(root: str, delivery: str, name: str, lines: list[str], landed: float) -> str:
    """Write one landing file ``<root>/<delivery>/<name>`` and stamp its landing time."""
    import os

    path = os.path.join(root, delivery, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.utime(path, (landed, landed))
    return path

"""Merge a table's many small files into few, arranged by two columns.

Both columns are cut into groups of about equally many rows.  A Hilbert curve
visits the resulting cells so that neighbours on the curve are neighbours in
both columns; each file holds a stretch of it.  A filter on either column then
skips most files by their smallest and largest values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.sources.tables import Lakehouse, replace_table

FILES = 64
_SIDE = 32


def hilbert_place(x: int, y: int, side: int = _SIDE) -> int:
    """Where the curve through a square of ``side`` cells a side (a power of two) visits cell (x, y)."""
    place, half = 0, side // 2
    while half:
        right, upper = int(x & half > 0), int(y & half > 0)
        place += half * half * ((3 * right) ^ upper)
        if not upper:
            if right:
                x, y = side - 1 - x, side - 1 - y
            x, y = y, x
        half //= 2
    return place


def _group(rows: DataFrame, column: str) -> Column:
    """The value's group, from 0; NULL joins the first."""
    shares = [n / _SIDE for n in range(1, _SIDE)]
    bounds = rows.agg(F.percentile_approx(column, shares, 10_000)).first()[0] or []
    above = [(F.col(column) > F.lit(bound)).cast("int") for bound in bounds]
    return F.coalesce(sum(above, F.lit(0)), F.lit(0))


def arranged(rows: DataFrame, first: str, second: str, files: int = FILES) -> DataFrame:
    """``rows`` in ``files`` partitions along the curve; a value that most rows share is spread over several."""
    curve = F.array(*[F.lit(hilbert_place(x, y)) for x in range(_SIDE) for y in range(_SIDE)])
    place = F.get(curve, _group(rows, first) * _SIDE + _group(rows, second))
    return (rows.withColumn("_place", place).repartitionByRange(files, "_place", F.xxhash64(*rows.columns))
            .sortWithinPartitions("_place").drop("_place"))


def compact_table(house: Lakehouse, layer: str, name: str, first: str, second: str, files: int = FILES) -> str:
    """Rewrite a table into at most ``files`` files under the same name.

    The new files are complete before the table points to them, and the old
    ones stay for readers that still use them.  Only the table's writer may
    call this, between two writes: rows appended meanwhile would be missed.
    A stream that reads the table as its source takes the new files for new
    rows, so it has to start afresh.
    """
    return replace_table(house, arranged(house.read(layer, name), first, second, files), layer, name)

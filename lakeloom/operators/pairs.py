"""Pair every row of one table with every row of a small one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_SMALL_ROWS = 100_000
MOST_PAIRS = 10 ** 12


class TooManyPairsError(ValueError):
    """Pairing two tables would give more rows than the caller allows."""


def every_pair(rows: DataFrame, small: DataFrame, most_small: int = MOST_SMALL_ROWS, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """All pairs, with the columns of both tables.

    ``small`` is counted first and sent to every task only if it has at most
    ``most_small`` rows; ``rows`` stays where it is.  Fails before any pair is
    made when there would be more than ``most_pairs``.
    """
    count = small.limit(most_small + 1).count()
    if count > most_small:
        raise TooManyPairsError(f"the smaller table has over {most_small} rows")
    if count * rows.count() > most_pairs:
        raise TooManyPairsError(f"there are over {most_pairs} pairs")
    return rows.crossJoin(F.broadcast(small))

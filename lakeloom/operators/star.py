"""Star join: enrich a fact table from key-unique dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str, dict[str, str]]],
              how: str = "left") -> DataFrame:
    """Join ``fact`` to each ``(dim, fact_key, dim_key, renames)`` in turn.

    Each dimension must be unique on ``dim_key``, so a left join never
    multiplies fact rows; unmatched or NULL keys keep the fact row with NULL
    attributes.  ``renames`` maps dimension columns to output names and
    selects them.  The join strategy is left to Spark: small dimensions are
    broadcast when their measured size is under the broadcast threshold
    (adaptive execution re-checks it at run time), large ones shuffle-join
    with skew splitting.
    """
    out = fact
    for i, (dim, fact_key, dim_key, renames) in enumerate(dims):
        key = f"_dim{i}_key"
        side = dim.select(F.col(dim_key).alias(key),
                          *[F.col(src).alias(dst) for src, dst in renames.items()])
        out = out.join(side, out[fact_key] == side[key], how).drop(key)
    return out

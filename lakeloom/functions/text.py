"""Text expressions: label templates and word splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_label(name="product_name", category="product_category") -> Column:
    """``'Name (Category)'``; the name alone without a category; NULL without a name."""
    name_c, cat_c = _col(name), _col(category)
    return F.when(cat_c.isNull(), name_c).otherwise(F.concat(name_c, F.lit(" ("), cat_c, F.lit(")")))


def words(c) -> Column:
    """Lower-cased words of a text: maximal runs of Unicode letters."""
    parts = F.filter(F.split(_col(c), r"[^\p{L}]+"), lambda w: F.length(w) > 0)
    return F.transform(parts, lambda w: F.lower(w))

"""Typed Python user functions, vectorised through Arrow.

Built-in expressions stay the default; these exist for logic a user wants to
write in Python and call from DataFrames or SQL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


@pandas_udf(IntegerType())
def age_plus_ten(age: pd.Series) -> pd.Series:
    """Age plus ten as a 32-bit integer; NULL stays NULL.

    A sum outside the 32-bit range fails the task instead of wrapping.
    """
    total = age.astype("Int64") + 10
    out_of_range = total.notna() & ((total < INT32_MIN) | (total > INT32_MAX))
    if bool(out_of_range.any()):
        raise ValueError(f"age + 10 does not fit a 32-bit integer: {total[out_of_range].iloc[0]}")
    return total.astype("Int32")


def register_age_plus_ten(spark: SparkSession, name: str = "age_plus_ten") -> str:
    """Register :func:`age_plus_ten` for SQL under ``name``."""
    spark.udf.register(name, age_plus_ten)
    return name

"""Percentages computed in exact integer arithmetic, halves rounded up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_one_decimal(n, base) -> Column:
    """100*n/base to one decimal, halves up; null when base is 0 or null."""
    n, base = F.col(n) if isinstance(n, str) else n, F.col(base) if isinstance(base, str) else base
    tenths = F.floor((F.lit(2000) * n + base) / (F.lit(2) * base))
    return F.when(base > 0, (tenths / F.lit(10)).cast("double"))


def percent_whole(n, base) -> Column:
    """100*n/base rounded to a whole number, halves up; null when base is 0."""
    n, base = F.col(n) if isinstance(n, str) else n, F.col(base) if isinstance(base, str) else base
    return F.when(base > 0, F.floor((F.lit(200) * n + base) / (F.lit(2) * base)).cast("bigint"))

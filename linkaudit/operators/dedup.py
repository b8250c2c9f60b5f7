"""Order-dependent deduplication that stays skew-safe.

"Keep the first row per key" is written as a grouped ``min`` over a struct
whose leading fields are the ordering columns.  Unlike a ``row_number``
window, the aggregate combines map-side, so a key holding a large share of
the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  count_as: str | None = None, last: bool = False) -> DataFrame:
    """One row per distinct key (nulls forming their own key): the row that
    sorts first by ``order`` (or last, with ``last=True``).  Ties between
    exact copies are harmless; other ties resolve on the remaining columns.
    ``count_as`` adds the number of rows of each key."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    pick = (F.max if last else F.min)(packed).alias("_row")
    aggs = [pick] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("_row")[c].alias(c) for c in list(order) + rest]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols).select(*(list(df.columns) + ([count_as] if count_as else [])))


def first_non_null_per_key(df: DataFrame, key: str, order: Sequence[str],
                           columns: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per key; each column independently takes its earliest non-null
    value by ``order`` (null when all are null)."""
    aggs = [F.min(F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(c).alias("v"))))
            ["v"].alias(c) for c in columns]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(key).agg(*aggs)

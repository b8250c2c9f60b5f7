"""Lookup joins that stay balanced when one key holds a large share of rows.

A link table can point a tenth or more of its rows at one registry target (a
catch-all record), and a connected component can hold a large share of all
nodes.  A plain shuffle join sends every row of such a key to one task.
``salted_lookup`` splits those keys instead:

1. A grouped count over the key column alone (the scan reads that column
   only, and the count combines map-side) finds the keys holding more than
   ``rows_per_split`` rows.  There are at most ``rows / rows_per_split`` of
   them, so this table is small and is broadcast.
2. Each fact row gets a salt.  Rows of a hot key holding ``n`` rows take one
   of ``ceil(n / rows_per_split)`` salts from a hash of the columns
   ``spread_by``, so the salt is the same when a lost task is recomputed, and
   the scan reads no column for the salt's sake alone.  Rows of other keys
   take salt 0.  Rows with a null key can never match; the hash itself is
   their salt, so they spread over all tasks.
3. The other side, usually a dimension unique on its key, is repeated once
   per salt of each hot key (for a unique dimension at most
   ``rows / rows_per_split`` extra rows in total) and joined on (key, salt).

Every fact row meets exactly the dimension rows of its key, so results equal
those of a plain join; only the work is spread.  The session's setting
``linkaudit.skew.rowsPerSplit`` sizes a split to the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_SPLIT_CONF = "linkaudit.skew.rowsPerSplit"
DEFAULT_ROWS_PER_SPLIT = 2_000_000


def _hashable(df: DataFrame) -> list:
    """The columns whose values feed the row hash: every column of an atomic
    type (maps cannot be hashed, and nested values only cost time)."""
    atomic = [F.col(f.name) for f in df.schema.fields
              if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    return atomic or [F.col(f.name) for f in df.schema.fields if not isinstance(f.dataType, T.MapType)]


def hot_keys(df: DataFrame, key: str, rows_per_split: int | None = None) -> DataFrame:
    """(``_hot_key``, ``_salts``): the keys of ``df`` holding more than
    ``rows_per_split`` rows, with the number of salts each is split into."""
    rows_per_split = rows_per_split or int(df.sparkSession.conf.get(ROWS_PER_SPLIT_CONF, str(DEFAULT_ROWS_PER_SPLIT)))
    counts = (df.where(F.col(key).isNotNull())
              .groupBy(F.col(key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_rows")))
    return counts.where(F.col("_rows") > rows_per_split).select(
        "_hot_key", F.ceil(F.col("_rows") / F.lit(rows_per_split)).cast("long").alias("_salts"))


def salted_lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "left",
                  hot: DataFrame | None = None, spread_by: Sequence[str] = ()) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``facts[fact_key] == dim[dim_key]``, with
    the hot keys of ``facts`` split over several tasks.

    ``dim`` is usually unique on its key, but need not be: every fact row
    meets each ``dim`` row of its key exactly once (in the fact row's salt),
    so repeats multiply as in a plain join.  ``how`` is 'left', 'inner',
    'left_semi', 'left_anti' or 'right'.  For 'right' (every ``dim`` row
    kept), the copies of a ``dim`` row that meet no fact row in their salt
    are dropped when the key is hot: a hot key always has fact rows, so the
    row is paired elsewhere.  ``dim`` rows with a null key are spread over
    tasks by a row hash, like null-key fact rows.  The result has the
    columns a plain join of that kind would have.

    The hot table is computed inside the query, as a broadcast that runs
    alongside the other scans; when it is empty every key has salt 0 and
    nothing is copied.

    ``hot`` is the result of ``hot_keys`` for this key.  When ``facts`` is
    itself the output of joins, pass the hot table of the base rows (the same
    keys with the same counts), so that the joins are not run twice just to
    count keys.  ``spread_by`` names narrow columns of ``facts`` that vary
    within a key; without it every column feeds the salt.
    """
    if how not in ("left", "inner", "left_semi", "left_anti", "right"):
        raise ValueError(f"unsupported join kind {how!r}")
    hot = F.broadcast(hot if hot is not None else hot_keys(facts, fact_key))
    row_hash = F.xxhash64(*(spread_by or _hashable(facts)))
    salted = facts.join(hot, F.col(fact_key) == hot["_hot_key"], "left")
    salt = (F.when(F.col(fact_key).isNull(), row_hash)
            .when(F.col("_salts").isNull(), F.lit(0))
            .otherwise(F.pmod(row_hash, F.col("_salts"))))
    salted = salted.withColumn("_fact_salt", salt).drop("_hot_key", "_salts")
    copies = F.sequence(F.lit(0).cast("long"), F.coalesce("_salts", F.lit(1)) - 1)
    if how == "right":  # otherwise rows of ``dim`` without a key go before the join
        copies = F.when(F.col(dim_key).isNull(), F.array(F.xxhash64(*_hashable(dim)))).otherwise(copies)
    spread = (dim.join(hot, dim[dim_key] == hot["_hot_key"], "left")
              .withColumn("_dim_salt", F.explode(copies))
              .withColumn("_dim_hot", F.col("_salts").isNotNull())
              .drop("_hot_key", "_salts"))
    cond = (salted[fact_key] == spread[dim_key]) & (salted["_fact_salt"] == spread["_dim_salt"])
    joined = salted.join(spread, cond, how)
    if how == "right":
        joined = joined.where(~(F.col("_dim_hot") & F.col("_fact_salt").isNull()))
    return joined.drop("_fact_salt", "_dim_salt", "_dim_hot")

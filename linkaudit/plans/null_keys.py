"""How benchmark figures move when null keys match each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import first_digit_run, partner_key
from linkaudit.operators import compare as C
from linkaudit.operators.links import dedup_partner_ids
from linkaudit.plans.common import tables
from linkaudit.plans.crosswalk_partner import automatic_side, crosswalk_pairs
from linkaudit.plans.direct_partner import direct_pairs

BUCKETS = {
    "crosswalk": (C.AGREED, C.DIVERGENT, C.FALSE_NOLINK, C.MISSED),
    "direct": (C.AGREED, C.DIVERGENT, C.FALSE_NOLINK, C.AGREED_NOLINK, C.MISSED, C.LEFTOVER),
}


def _counted(pairs: DataFrame) -> DataFrame:
    """(bucket, n_off, more): pairs per bucket, and those that null targets add."""
    found = pairs.groupBy(C.bucket_of().alias("bucket"), C.both_without_target().alias("null_targets")).agg(F.count("*").alias("n"))
    off = found.where("bucket is not null").select("bucket", F.col("n").alias("n_off"), F.lit(0).cast("long").alias("more"))
    more = found.where("null_targets").select(F.lit(C.AGREED).alias("bucket"), F.lit(0).cast("long").alias("n_off"), F.col("n").alias("more"))
    return off.unionAll(more)


def _without_number(partner_links: DataFrame, crosswalk: DataFrame, matcher: DataFrame) -> DataFrame:
    """(bucket, n_off, more) of the pairs that arise when lines without a
    partner number match each with each.  They are counted from the numbers of
    lines per target, and never made."""
    lines = dedup_partner_ids(partner_links).where(first_digit_run("rero_id").isNull())
    targets = lines.groupBy(F.col("idref_id").alias("partner_target")).agg(F.count("*").alias("same"))
    total = lines.count()
    walk = crosswalk.where(partner_key("id_rero", "id_rero_a").isNull()).select("id")
    rows = matcher.join(walk, matcher["source_id"] == walk["id"]).groupBy("matcher", "matcher_target").agg(F.count("*").alias("n"))
    rows = rows.join(targets, rows["matcher_target"].eqNullSafe(targets["partner_target"]), "left")
    same = F.coalesce("same", F.lit(0))
    # Null targets on both sides agree, and stay divergent.
    other = total - F.when(F.col("matcher_target").isNull(), 0).otherwise(same)
    of = lambda bucket, n: F.struct(F.lit(bucket).alias("bucket"), (F.col("n") * n).cast("long").alias("more"))
    found = F.when(F.col("matcher") == "auto_link", F.array(of(C.AGREED, same), of(C.DIVERGENT, other))) \
        .when(F.col("matcher") == "auto_nolink", F.array(of(C.FALSE_NOLINK, F.lit(total)))) \
        .otherwise(F.array(of(C.MISSED, F.lit(total))))
    return rows.select(F.inline(found)).select("bucket", F.lit(0).cast("long").alias("n_off"), "more")


def null_key_effects(spark: SparkSession, folder: str) -> DataFrame:
    """(benchmark, bucket, n_off, n_on): the size of every bucket without and
    with the option ``null_keys_match`` of both benchmarks, to compare figures
    with those of tools that join nulls."""
    reports, pending, partner_links, crosswalk, sure, nolinks = tables(
        spark, folder, "link_reports", "pending_reports", "partner_links", "crosswalk", "sure_links", "partner_nolinks")
    parts = {
        "crosswalk": _counted(crosswalk_pairs(partner_links, crosswalk, reports, pending)).unionAll(
            _without_number(partner_links, crosswalk, automatic_side(reports, pending))),
        "direct": _counted(direct_pairs(sure, nolinks, reports, pending)),
    }
    every = spark.createDataFrame([(name, bucket, 0, 0) for name, buckets in BUCKETS.items() for bucket in buckets],
                                  "benchmark string, bucket string, n_off long, more long")
    counts = reduce(DataFrame.unionAll, (part.select(F.lit(name).alias("benchmark"), "*") for name, part in parts.items()), every)
    return counts.groupBy("benchmark", "bucket").agg(F.sum("n_off").alias("n_off"), (F.sum("n_off") + F.sum("more")).alias("n_on"))

"""Per-instance counts: decisions, progress, agreement, distinct targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import instance_of
from linkaudit.functions.rates import percent_one_decimal
from linkaudit.operators.decisions import AUTO, EXTERNAL, MANUAL, is_nolink

DECISIONS = (AUTO, MANUAL, EXTERNAL)


def tag_instance(reports: DataFrame) -> DataFrame:
    """Report rows with the matcher instance taken from their file name."""
    return reports.withColumn("instance", instance_of("file_name"))


def decision_counts(reports: DataFrame) -> DataFrame:
    """(instance, outcome, decision, n); null decisions are not counted."""
    return (reports.where(F.col("decision").isNotNull())
            .groupBy(instance_of("file_name").alias("instance"),
                     F.when(is_nolink(), F.lit("nolink")).otherwise(F.lit("link")).alias("outcome"),
                     "decision")
            .agg(F.count(F.lit(1)).alias("n")))


def _progress_columns(kind_col: str = "kind") -> list:
    kind = F.col(kind_col)
    report = kind == "report"
    link, nolink = report & ~is_nolink(), report & is_nolink()
    d = F.col("decision")
    cols = []
    for outcome, cond in (("links", link), ("nolinks", nolink)):
        for value in DECISIONS:
            cols.append(F.sum(F.when(cond & (d == value), 1).otherwise(0)).cast("bigint")
                        .alias(f"{outcome}_{value}"))
        cols.append(F.sum(F.when(cond & d.isNotNull() & ~d.isin(*DECISIONS), 1).otherwise(0))
                    .cast("bigint").alias(f"{outcome}_other"))
    cols.append(F.sum(F.when(kind == "pending", 1).otherwise(0)).cast("bigint").alias("pending"))
    return cols


def progress_rows(reports: DataFrame, pending: DataFrame) -> DataFrame:
    """Reports and pending rows stacked with only the columns progress needs."""
    return reports.select(F.lit("report").alias("kind"), "file_name", "candidates", "decision") \
        .unionByName(pending.select(F.lit("pending").alias("kind"), "file_name",
                                    F.lit(None).cast("string").alias("candidates"),
                                    F.lit(None).cast("string").alias("decision")))


def progress_report(reports: DataFrame, pending: DataFrame) -> DataFrame:
    """One row per instance seen in either table: link and no-link counts by
    decision, and pending records.  One stacked aggregation, no join."""
    rows = progress_rows(reports, pending)
    return rows.groupBy(instance_of("file_name").alias("instance")).agg(*_progress_columns())


def agreement_counts(auto: DataFrame, sure: DataFrame) -> DataFrame:
    """Per instance of the automatic links: pairs with the partner's links of
    the same source, and pairs pointing to the same target."""
    pairs = sure.select(F.col("source_id").alias("partner_source"), "partner_target").join(
        auto.select("file_name", "source_id", "target_id"),
        F.col("partner_source") == F.col("source_id"), "inner")
    same = F.coalesce(F.col("target_id") == F.col("partner_target"), F.lit(False))
    return (pairs.groupBy(instance_of("file_name").alias("instance"))
            .agg(F.count(F.lit(1)).alias("overlap"), F.count_if(same).alias("agreed"))
            .withColumn("pct", percent_one_decimal("agreed", "overlap")))


def approx_distinct_targets(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per instance: estimated distinct linked targets (HyperLogLog++, relative
    standard deviation ``rsd``) and the exact row count."""
    linked = F.when(~is_nolink(), F.col("target_id"))
    return (reports.groupBy(instance_of("file_name").alias("instance"))
            .agg(F.approx_count_distinct(linked, rsd).cast("bigint").alias("targets_est"),
                 F.count(F.lit(1)).alias("rows")))

"""Human review decisions checked against automatic links or a consensus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import PLACEHOLDER_TARGET, clean_identifier
from linkaudit.functions.rates import percent_one_decimal
from linkaudit.operators.decisions import AUTO

CONFIRMED = "confirmed"
DIVERGENT = "divergent"
CONTRADICTED = "nolink_contradicted"


def clean_review_ids(review: DataFrame) -> DataFrame:
    """Review rows with invisible punctuation and white space removed from ids."""
    return review.withColumns({"source_id": clean_identifier("source_id"),
                               "target_id": clean_identifier("target_id")})


def review_part():
    """'link' for a reviewed link, 'nolink' for a reviewed no-link, null for
    rows that are neither (placeholder targets, automatic null targets)."""
    target, decision = F.col("target_id"), F.col("decision")
    return (F.when(target.isNotNull() & (target != PLACEHOLDER_TARGET), F.lit("link"))
            .when(target.isNull() & ~decision.eqNullSafe(AUTO), F.lit("nolink")))


def split_review_set(review: DataFrame) -> DataFrame:
    """Cleaned review rows with their part; other rows are dropped."""
    return clean_review_ids(review).withColumn("part", review_part()).where(F.col("part").isNotNull())


def review_pairs(reference: DataFrame, review: DataFrame) -> DataFrame:
    """Pair split review rows with reference links of the same non-null
    source.  ``reference`` has ``source_id`` and ``ref_target``; review rows
    bring ``review_target``, ``review_target_heading``, ``review_decision``,
    ``reviewer`` and ``part``.  Repeats multiply."""
    rev = split_review_set(review).select(
        F.col("source_id").alias("review_source"), F.col("target_id").alias("review_target"),
        F.col("target_heading").alias("review_target_heading"),
        F.col("decision").alias("review_decision"), "reviewer", "part")
    pairs = rev.join(reference, rev["review_source"] == reference["source_id"], "inner").drop("review_source")
    same = F.coalesce(F.col("ref_target") == F.col("review_target"), F.lit(False))
    bucket = (F.when(F.col("part") == "nolink", F.lit(CONTRADICTED))
              .when(same, F.lit(CONFIRMED)).otherwise(F.lit(DIVERGENT)))
    return pairs.withColumn("bucket", bucket)


def review_rates(pairs: DataFrame, review: DataFrame) -> DataFrame:
    """(metric, n, base, pct): confirmed and divergent over all link pairs,
    contradicted over all reviewed no-links."""
    pair_counts = pairs.agg(
        F.count_if(F.col("bucket") == CONFIRMED).alias("confirmed"),
        F.count_if(F.col("bucket") == DIVERGENT).alias("divergent"),
        F.count_if(F.col("bucket") == CONTRADICTED).alias("contradicted"),
        F.lit(0).alias("k"))
    nolinks = split_review_set(review).agg(F.count_if(F.col("part") == "nolink").alias("nolinks"),
                                           F.lit(0).alias("k"))
    both = pair_counts.join(nolinks, "k")
    def row(metric: str, n, base):
        return F.struct(F.lit(metric).alias("metric"), n.alias("n"), base.alias("base"))

    links = F.col("confirmed") + F.col("divergent")
    rows = F.array(row("confirmed", F.col("confirmed"), links), row("divergent", F.col("divergent"), links),
                   row("nolink_contradicted", F.col("contradicted"), F.col("nolinks")))
    return both.select(F.inline(rows)).withColumn("pct", percent_one_decimal("n", "base"))


def reviewer_agreement(auto: DataFrame, review: DataFrame) -> DataFrame:
    """Per reviewer: reviewed links paired with automatic links of the same
    source, and how many point to the same target."""
    reference = auto.select("source_id", F.col("target_id").alias("ref_target"))
    pairs = review_pairs(reference, review).where(F.col("part") == "link")
    return (pairs.groupBy("reviewer")
            .agg(F.count(F.lit(1)).alias("overlap"), F.count_if(F.col("bucket") == CONFIRMED).alias("confirmed"))
            .withColumn("pct", percent_one_decimal("confirmed", "overlap")))

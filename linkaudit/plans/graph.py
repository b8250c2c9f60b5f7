"""Link clusters and the learned doubt score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.operators import components as CO
from linkaudit.operators import doubt as DO
from linkaudit.operators import rules as RU
from linkaudit.operators.decisions import auto_links
from linkaudit.plans.common import tables
from linkaudit.plans.validation import attach_evidence
from linkaudit.sources.stored import StoredTables


def link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Local records and registry targets grouped by the links of all link
    sets; a component with several local records or targets shows links
    that conflict."""
    reports, sure, exp = tables(spark, folder, "link_reports", "sure_links", "experimental_links")
    return CO.link_components(reports, sure, exp)


def learned_link_doubt(spark: SparkSession, folder: str, reg: float = 0.01) -> DataFrame:
    """Every automatic link with its features, its review label where
    one exists, and ``doubt``, the probability that the link is wrong
    according to a model trained on the reviewed links."""
    reports, review = tables(spark, folder, "link_reports", "review_decisions")
    checked = RU.apply_rules(attach_evidence(spark, folder, auto_links(reports)))
    # Training and scoring both read the features: store them once rather than checking every link twice.
    features = StoredTables(spark, "doubt").save(DO.link_features(checked).select(
        "file_name", "line_no", "source_id", "target_id", "verdict", *DO.FEATURES), "features")
    labels = DO.review_labels(auto_links(reports), review)
    train = DO.training_set(features, labels)
    model = DO.fit_doubt_model(train, reg)
    scored = DO.score_links(model, features)
    labelled = scored.join(labels, (scored["source_id"] == labels["source_id"])
                           & scored["target_id"].eqNullSafe(labels["matcher_target"]), "left")
    return labelled.select(scored["file_name"], scored["line_no"], scored["source_id"], scored["target_id"],
                           "verdict", *DO.FEATURES, F.col("wrong").alias("review_wrong"), "doubt")

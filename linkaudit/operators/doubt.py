"""A learned doubt score for automatic links.

Reviewed decisions say which automatic links were wrong: a reviewed link to
another target, or a reviewed no-link, contradicts the matcher.  Features of
each automatic link come from the link checks (name distance, life-date and
meeting evidence, record availability, candidate count).  A logistic
regression trained with Spark ML on the reviewed links scores every
automatic link with the probability that it is wrong.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit.operators import rules as RU
from linkaudit.operators.review import CONFIRMED, review_pairs

FEATURES = ["f_distance", "f_no_distance", "f_dates_ok", "f_dates_conflict", "f_score", "f_corporate",
            "f_has_target", "f_has_local", "f_candidates", "f_heading_error", "f_author_title"]


def link_features(checked: DataFrame) -> DataFrame:
    """Numeric features of checked links (output of ``rules.apply_rules``)."""
    dist = F.col("similarity_distance")
    return checked.withColumns({
        "f_distance": F.least(F.coalesce(dist, F.lit(1.0)), F.lit(2.0)),
        "f_no_distance": dist.isNull().cast("double"),
        "f_dates_ok": F.col("dates_label").eqNullSafe(RU.OK_DATES).cast("double"),
        "f_dates_conflict": F.col("dates_label").eqNullSafe(RU.CHECK_DATES).cast("double"),
        "f_score": (F.col("score") / 10.0).cast("double"),
        "f_corporate": F.col("corporate_label").eqNullSafe(RU.CHECK_FORM).cast("double"),
        "f_has_target": F.col("has_target_record").cast("double"),
        "f_has_local": F.col("has_local_record").cast("double"),
        "f_candidates": F.log1p(F.coalesce(F.col("candidates").try_cast("double"), F.lit(0.0))),
        "f_heading_error": F.col("error").cast("double"),
        "f_author_title": F.col("author_label").isNotNull().cast("double"),
    })


def review_labels(auto: DataFrame, review: DataFrame) -> DataFrame:
    """(source_id, matcher_target, wrong) from reviewed decisions paired with
    automatic links of the same source; ``wrong`` is 1.0 when the review
    contradicts the matcher.  A link reviewed several times keeps the share
    of contradicting reviews, so the label never multiplies rows."""
    ref = auto.select("source_id", F.col("target_id").alias("ref_target")).distinct()
    pairs = review_pairs(ref, review)
    return pairs.groupBy("source_id", F.col("ref_target").alias("matcher_target")).agg(
        F.avg(F.when(F.col("bucket") == CONFIRMED, 0.0).otherwise(1.0)).alias("wrong"))


def training_set(features: DataFrame, labels: DataFrame) -> DataFrame:
    joined = features.join(labels, (features["source_id"] == labels["source_id"])
                           & features["target_id"].eqNullSafe(labels["matcher_target"]), "inner")
    return joined.select(features["*"], F.round("wrong").alias("label"))


def fit_doubt_model(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    return Pipeline(stages=[assembler, model]).fit(train)


def score_links(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every feature row with ``doubt``, the modelled probability of a wrong link."""
    # The formula of the fitted model: the model itself holds its session, which can't be sent to tasks in every state.
    fitted = model.stages[-1]
    weighted = (F.lit(float(w)) * F.col(name) for w, name in zip(fitted.coefficients.toArray(), FEATURES))
    return features.withColumn("doubt", 1 / (1 + F.exp(-sum(weighted, F.lit(float(fitted.intercept))))))

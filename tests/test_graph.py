"""Link components against union-find, and the doubt model on held-out reviews."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkaudit.operators import components as CO
from linkaudit.plans import graph
from tests.conftest import data_dir


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_union_find(spark, scale):
    folder = str(data_dir() / scale)
    got = {r["node"]: (r["component"], r["size"]) for r in graph.link_components(spark, folder).collect()}
    reports, sure, exp = (spark.read.parquet(f"{folder}/{n}.parquet")
                          for n in ("link_reports", "sure_links", "experimental_links"))
    edges = [(r["src"], r["dst"]) for r in CO.link_edges(reports, sure, exp).collect()]
    assert got == _union_find(edges)


def test_components_of_a_long_chain(spark):
    # a path of 40 nodes needs many rounds without pointer jumping
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(39)], "src string, dst string")
    got = {r["node"]: r["component"] for r in CO.connected_components(edges).collect()}
    assert set(got.values()) == {"n000"} and len(got) == 40


def test_doubt_ranks_held_out_reviews(spark):
    """Trained on the reviews of some sources, the doubt score separates
    wrong from right links among the reviews of the others (AUC > 0.6)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from linkaudit.operators import doubt as DO
    from linkaudit.operators.decisions import auto_links
    from linkaudit.plans.validation import checked_links
    folder = str(data_dir() / "sf0.01")
    reports = spark.read.parquet(f"{folder}/link_reports.parquet")
    review = spark.read.parquet(f"{folder}/review_decisions.parquet")
    feats = DO.link_features(checked_links(spark, folder)).persist()
    labelled = DO.training_set(feats, DO.review_labels(auto_links(reports), review))
    held = F.abs(F.xxhash64("source_id")) % 5 == 0
    model = DO.fit_doubt_model(labelled.where(~held))
    scored = DO.score_links(model, labelled.where(held))
    auc = BinaryClassificationEvaluator(rawPredictionCol="doubt", labelCol="label").evaluate(scored)
    assert scored.count() > 20
    assert auc > 0.6, auc

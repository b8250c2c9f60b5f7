"""Held-out accuracy of the toxicity score, and odd rows."""

from pyspark.sql import functions as F

from linkaudit.llm import toxicity
from tests.conftest import data_dir


def _auc(rows):
    ranked = sorted((r["score"], r["toxic"]) for r in rows)
    good, bad, below = 0, 0, 0.0
    for _, label in ranked:
        if label:
            bad += 1
            below += good
        else:
            good += 1
    return below / (good * bad)


def test_held_out_documents(spark):
    folder = str(data_dir() / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.scored_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 300
    assert _auc(rows) > 0.97, _auc(rows)
    assert sum(r["predicted"] == r["toxic"] for r in rows) / len(rows) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "Bad bad", "x"), (1, "1 2 %", "x"), (3, "bad " * 50_000, "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (3, 1), (2, 0), (9, 1)], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.train(docs, labels)).where("score between 0 and 1").count() == 5
    assert toxicity.score(docs.limit(0), toxicity.train(docs, labels.limit(0))).count() == 0

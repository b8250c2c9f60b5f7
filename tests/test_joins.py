"""The salted lookup join returns exactly what a plain join returns, also
when hot keys are split into many salts and when keys are null."""

from collections import Counter

import pytest

from linkaudit.operators import components as CC
from linkaudit.operators.joins import ROWS_PER_SPLIT_CONF, hot_keys, salted_lookup
from linkaudit.operators.records import left_lookup


def _facts(spark):
    rows = ([("hot", i, f"h{i % 7}") for i in range(400)]          # one key with most of the rows
            + [("warm", i, "w") for i in range(60)]
            + [("cold", 1, "c"), ("cold", 1, "c"), ("absent", 2, "a")]  # exact copies, a key with no match
            + [(None, i, "n") for i in range(50)])                     # null keys never match
    return spark.createDataFrame(rows, "k string, n int, payload string")


def _dim(spark):
    return spark.createDataFrame([("hot", "H"), ("warm", "W"), ("cold", "C"), ("lonely", "L")],
                                 "dk string, value string")


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set(ROWS_PER_SPLIT_CONF, "25")
    yield
    spark.conf.unset(ROWS_PER_SPLIT_CONF)


def test_every_hot_key_is_found_and_sized(spark, tiny_splits):
    got = {r["_hot_key"]: r["_salts"] for r in hot_keys(_facts(spark), "k").collect()}
    assert got == {"hot": 16, "warm": 3}          # 400 and 60 rows, 25 per split


def _repeating_dim(spark):
    return spark.createDataFrame([("hot", "H1"), ("hot", "H2"), ("warm", "W"), ("cold", "C1"), ("cold", "C1"),
                                  ("lonely", "L"), (None, "N1"), (None, "N2")], "dk string, value string")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti", "right"])
def test_salted_equals_plain_join_with_repeating_keys(spark, tiny_splits, how):
    facts, dim = _facts(spark), _repeating_dim(spark)
    plain = facts.join(dim, facts["k"] == dim["dk"], how)
    salted = salted_lookup(facts, dim, "k", "dk", how)
    assert salted.columns == plain.columns
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti", "right"])
def test_salted_equals_plain_join(spark, tiny_splits, how):
    facts, dim = _facts(spark), _dim(spark)
    plain = facts.join(dim, facts["k"] == dim["dk"], how)
    salted = salted_lookup(facts, dim, "k", "dk", how)
    assert salted.columns == plain.columns
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))


def test_hot_key_rows_spread_over_salts(spark, tiny_splits):
    facts = _facts(spark)
    hot = hot_keys(facts, "k")
    from pyspark.sql import functions as F
    salted = facts.join(F.broadcast(hot), facts["k"] == hot["_hot_key"]).select(
        F.pmod(F.xxhash64("k", "n", "payload"), F.col("_salts").cast("long")).alias("salt"))
    assert salted.distinct().count() > 8


def test_left_lookup_keeps_every_fact_row(spark, tiny_splits):
    facts, dim = _facts(spark), _dim(spark)
    out = left_lookup(facts, dim, "k", "dk")
    assert out.count() == facts.count()
    assert out.where("k = 'hot' AND value = 'H'").count() == 400


def test_components_with_split_hub(spark, tiny_splits):
    # A hub target linked from many sources, plus a chain and a separate pair.
    edges = ([(f"s:{i:03d}", "t:hub") for i in range(80)]
             + [("s:900", "t:a"), ("s:901", "t:a"), ("s:901", "t:b"), ("s:950", "t:z")])
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in CC.connected_components(df).collect()}
    assert {got[f"s:{i:03d}"] for i in range(80)} == {"s:000"} and got["t:hub"] == "s:000"
    assert got["s:900"] == got["s:901"] == got["t:a"] == got["t:b"] == "s:900"
    assert got["s:950"] == got["t:z"] == "s:950"


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti", "right"])
def test_join_without_hot_keys_equals_plain_join(spark, how):
    facts, dim = _facts(spark), _repeating_dim(spark)
    assert hot_keys(facts, "k").isEmpty()
    plain = facts.join(dim, facts["k"] == dim["dk"], how)
    salted = salted_lookup(facts, dim, "k", "dk", how)
    assert salted.columns == plain.columns
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))

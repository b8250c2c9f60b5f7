"""The most credible target of every record that several voices speak on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import PLACEHOLDER_TARGET
from linkaudit.operators import settle as S
from linkaudit.operators.current import current_decisions
from linkaudit.operators.decisions import is_auto, is_nolink
from linkaudit.operators.links import partner_link_table
from linkaudit.operators.review import split_review_set
from linkaudit.plans.common import tables
from linkaudit.sources import sinks
from linkaudit.sources.stored import StoredTables


def _opinions(df: DataFrame, voice: Column, refused: Column) -> DataFrame:
    """Opinions of one table; a link that names no target says nothing."""
    named = (F.col("target_id") != "") & (F.col("target_id") != PLACEHOLDER_TARGET)
    return df.where((F.col("source_id") != "") & (refused | named)).select(
        "source_id", F.when(~refused, F.col("target_id")).alias("target_id"), voice.alias("voice"))


def settle_links(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """(source_id, target_id, voices, belief, chosen): every target named for a
    source, by whom, how credible it is, and whether it is the one to take.

    The matcher's current automatic decisions, manual ones, the partners' links
    and refusals and the reviews have a voice each.  With ``out`` the trust in
    each voice is written there."""
    reports, sure, exp, nolinks, partner_links, crosswalk, review = tables(
        spark, folder, "link_reports", "sure_links", "experimental_links", "partner_nolinks", "partner_links", "crosswalk", "review_decisions")
    partners = partner_link_table(partner_links, crosswalk, sure, exp, nolinks)
    direct = F.when(F.col("kind").isin("sure", "nolink"), "direct").otherwise(F.col("kind"))
    opinions = _opinions(current_decisions(reports), F.when(is_auto(), "matcher").otherwise("manual"), is_nolink()).unionAll(
        _opinions(partners, direct, F.col("kind") == "nolink")).unionAll(
        _opinions(split_review_set(review), F.lit("review"), F.col("part") == "nolink"))
    # Read twice: for the trust in the voices, and for the result.
    opinions = StoredTables(spark, "settled-links").save(S.distinct_opinions(opinions), "opinions")
    trust = S.trust_of_voices(S.patterns(opinions))
    if out is not None:
        sinks.write_csv(spark.createDataFrame(sorted(trust.items()), "voice string, trust double").coalesce(1), out)
    return S.settle(opinions, trust)

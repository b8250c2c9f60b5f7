"""Settling links on which several voices disagree.

Every voice (matcher, reviewers, partners) names targets for sources.  A target
is believed as far as the voices behind it are trusted, as a share of all trust
in the source's targets; a voice is trusted as far as its targets are believed,
on average over the sources on which others speak too.  The two follow from
each other, so they are worked out in turns until they no longer change.

Beliefs depend only on which voices stand behind a source's targets.  Sources
alike in this are counted once, and the turns take place on these few patterns,
not on the sources.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOLERANCE = 1e-9

#: The voices behind each target of a source, and the number of such sources.
Pattern = tuple[tuple[tuple[str, ...], ...], int]


def distinct_opinions(opinions: DataFrame) -> DataFrame:
    """(source_id, target_id, voices) from (source_id, target_id, voice); a
    null target says that there is no counterpart."""
    return opinions.groupBy("source_id", "target_id").agg(F.array_sort(F.collect_set("voice")).alias("voices"))


def patterns(opinions: DataFrame) -> list[Pattern]:
    """How often each combination of voices occurs among the sources."""
    sources = opinions.groupBy("source_id").agg(F.array_sort(F.collect_list("voices")).alias("targets"))
    return [(tuple(map(tuple, row["targets"])), row["n"]) for row in sources.groupBy("targets").agg(F.count("*").alias("n")).collect()]


def trust_of_voices(found: Iterable[Pattern]) -> dict[str, float]:
    """The trust in each voice, 1 if it never speaks on a source with others."""
    found = sorted(found)
    trust = {voice: 1.0 for targets, _ in found for voices in targets for voice in voices}
    shared = [(targets, n) for targets, n in found if len({voice for voices in targets for voice in voices}) > 1]
    while True:
        beliefs, counts = defaultdict(list), defaultdict(int)
        for targets, n in shared:
            weights = [sum(trust[voice] for voice in voices) for voices in targets]
            for voices, weight in zip(targets, weights):
                for voice in voices:
                    beliefs[voice].append(n * weight / sum(weights))
                    counts[voice] += n
        new = trust | {voice: math.fsum(own) / counts[voice] for voice, own in beliefs.items()}
        change = max((abs(new[voice] - trust[voice]) for voice in trust), default=0)
        trust = new
        if change <= TOLERANCE:
            return trust


def settle(opinions: DataFrame, trust: dict[str, float]) -> DataFrame:
    """Add ``belief`` and ``chosen`` to distinct opinions: of equally believed
    targets the smallest is chosen, no counterpart first."""
    known = F.create_map(*(F.lit(x) for pair in trust.items() for x in pair)) if trust else F.lit(None).cast("map<string,double>")
    weight = F.aggregate("voices", F.lit(0.0), lambda total, voice: total + known[voice])
    source = Window.partitionBy("source_id")
    believed = opinions.withColumn("weight", weight).withColumn("belief", F.col("weight") / F.sum("weight").over(source))
    close = F.col("belief") >= F.max("belief").over(source) - TOLERANCE
    first = F.row_number().over(source.orderBy(F.col("close").desc(), F.col("target_id").asc_nulls_first())) == 1
    return believed.withColumn("close", close).withColumn("chosen", first).select("source_id", "target_id", "voices", "belief", "chosen")

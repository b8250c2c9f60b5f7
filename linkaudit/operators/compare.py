"""Comparison of matcher decisions with a partner's links: one classified join.

The matcher side stacks report rows (classed ``auto_link``, ``auto_nolink``
or ``non_auto``) and pending rows (``pending``).  The partner side stacks its
links (``link``) and refusals (``nolink``).  A single left join on the source
id pairs every partner row with every matcher row of the same non-null source
(repeats multiply), and a partner row without any pair is kept once as
``absent``.  Each pair then falls into one cell of the matrix below; the
benchmark buckets are filters on that one result.

======================  =========================  =====================
matcher \\ partner       link                       nolink
======================  =========================  =====================
auto_link               communs / divergences      divergences (contested)
auto_nolink             divergences-nonalignements communs-nonalignements
non_auto                counted only (ignored)     not reported
pending                 manquants                  manquants
absent                  restes                     not reported
======================  =========================  =====================
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkaudit.functions.rates import percent_one_decimal
from linkaudit.operators.decisions import decision_class

REPORT_CLASSES = ("auto_link", "auto_nolink", "non_auto")

# Output bucket names of the partner benchmarks.
AGREED = "communs"
DIVERGENT = "divergences"
FALSE_NOLINK = "divergences-nonalignements"
AGREED_NOLINK = "communs-nonalignements"
MISSED = "manquants"
LEFTOVER = "restes"


def matcher_side(reports: DataFrame, pending: DataFrame | None = None,
                 classes: tuple[str, ...] = REPORT_CLASSES) -> DataFrame:
    """Matcher rows: (source_id, matcher, matcher_target, source_heading,
    target_heading, decision, reviewer, instance_file)."""
    rows = reports.select(
        "source_id", decision_class().alias("matcher"), F.col("target_id").alias("matcher_target"),
        "source_heading", "target_heading", "decision", "reviewer",
        F.col("file_name").alias("matcher_file"))
    if set(classes) != set(REPORT_CLASSES):
        rows = rows.where(F.col("matcher").isin(list(classes)))
    if pending is not None:
        rows = rows.unionByName(pending.select(
            "source_id", F.lit("pending").alias("matcher"),
            F.lit(None).cast("string").alias("matcher_target"), "source_heading",
            F.lit(None).cast("string").alias("target_heading"),
            F.lit(None).cast("string").alias("decision"), F.lit(None).cast("string").alias("reviewer"),
            F.col("file_name").alias("matcher_file")))
    return rows


def partner_side(links: DataFrame | None, nolinks: DataFrame | None = None) -> DataFrame:
    """Partner rows from link sets with ``source_id`` and ``partner_target``:
    links tagged ``link`` and refusals tagged ``nolink``."""
    parts = []
    if links is not None:
        parts.append(links.withColumn("partner", F.lit("link")))
    if nolinks is not None:
        parts.append(nolinks.withColumn("partner", F.lit("nolink")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.withColumnRenamed("source_id", "partner_source")


def same_target() -> Column:
    return F.coalesce(F.col("matcher_target") == F.col("partner_target"), F.lit(False))


def pair(partner: DataFrame, matcher: DataFrame, keep_absent: bool = True) -> DataFrame:
    """Pair partner rows with matcher rows of the same non-null source.

    With ``keep_absent`` a partner row without a pair is kept once with
    matcher ``absent``.  ``answer`` is 'same_target', 'other_target' or
    'nolink' from the partner's side of the pair.
    """
    joined = partner.join(matcher, partner["partner_source"] == matcher["source_id"],
                          "left" if keep_absent else "inner")
    answer = (F.when(F.col("partner") == "nolink", F.lit("nolink"))
              .when(F.col("matcher").isin(list(REPORT_CLASSES)) & same_target(), F.lit("same_target"))
              .otherwise(F.lit("other_target")))
    return (joined
            .withColumn("matcher", F.coalesce(F.col("matcher"), F.lit("absent")))
            .withColumn("answer", answer)
            .drop("source_id")
            .withColumnRenamed("partner_source", "source_id"))


def bucket_of() -> Column:
    """Benchmark bucket of a pair, null for cells that are not reported."""
    m, p = F.col("matcher"), F.col("partner")
    return (F.when((m == "auto_link") & (p == "link") & same_target(), F.lit(AGREED))
            .when((m == "auto_link"), F.lit(DIVERGENT))
            .when((m == "auto_nolink") & (p == "link"), F.lit(FALSE_NOLINK))
            .when((m == "auto_nolink") & (p == "nolink"), F.lit(AGREED_NOLINK))
            .when(m == "pending", F.lit(MISSED))
            .when((m == "absent") & (p == "link"), F.lit(LEFTOVER)))


def both_without_target() -> Column:
    """Whether a pair is an automatic link and a partner link, neither with a target."""
    return ((F.col("matcher") == "auto_link") & (F.col("partner") == "link")
            & F.col("matcher_target").isNull() & F.col("partner_target").isNull())


def in_buckets(pairs: DataFrame, null_keys_match: bool = False) -> DataFrame:
    """The reported pairs with their ``bucket``.  With ``null_keys_match``
    links that both lack a target also count as agreed, besides their bucket."""
    if null_keys_match:
        found = F.array_compact(F.array(bucket_of(), F.when(both_without_target(), F.lit(AGREED))))
        return pairs.withColumn("bucket", F.explode(found))
    return pairs.withColumn("bucket", bucket_of()).where(F.col("bucket").isNotNull())


def cell_set() -> Column:
    """Name of the benchmark set a pair counts in (see ``set_counts``)."""
    m, p = F.col("matcher"), F.col("partner")
    return (F.when((m == "auto_link") & (p == "link") & same_target(), F.lit("agreed_links"))
            .when((m == "auto_link") & (p == "link"), F.lit("divergent_links"))
            .when((m == "auto_link") & (p == "nolink"), F.lit("contested_links"))
            .when((m == "auto_nolink") & (p == "link"), F.lit("false_nolinks"))
            .when((m == "auto_nolink") & (p == "nolink"), F.lit("agreed_nolinks"))
            .when((m == "pending") & (p == "link"), F.lit("missed_links"))
            .when((m == "pending") & (p == "nolink"), F.lit("missed_nolinks"))
            .when((m == "non_auto") & (p == "link"), F.lit("ignored_manual"))
            .when((m == "absent") & (p == "link"), F.lit("leftover_links")))


BENCHMARK_SETS = (
    "source_overlap", "agreed_links", "divergent_links", "false_nolinks", "missed_links",
    "agreed_nolinks", "contested_links", "missed_nolinks", "ignored_manual", "leftover_links",
)


def pair_counts() -> dict[str, Column]:
    """Aggregates of pairs: the size of every benchmark set."""
    counts = {name: F.count_if(cell_set() == name) for name in BENCHMARK_SETS}
    counts["source_overlap"] = F.count_if(cell_set().isin("agreed_links", "divergent_links"))
    return counts


def observe_counts(pairs: DataFrame, found: Observation) -> DataFrame:
    """The same pairs, whose sets are counted as the next write passes them."""
    return pairs.observe(found, *(count.alias(name) for name, count in pair_counts().items()))


def observed_counts(spark: SparkSession, found: Observation) -> DataFrame:
    """(set_name, n) of the pairs that a finished write has passed."""
    return spark.createDataFrame([*found.get.items()], "set_name string, n long")


def long_counts(names: list[str], counts: dict[str, Column], source: DataFrame) -> DataFrame:
    """One global aggregation of ``source`` turned into (set_name, n) rows,
    so every name gets a row even when its count is 0."""
    agg = source.agg(*[counts[n].alias(f"c{i}") for i, n in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(n).alias("set_name"), F.coalesce(F.col(f"c{i}"), F.lit(0))
                              .cast("bigint").alias("n")) for i, n in enumerate(names)])
    return agg.select(F.inline(rows))


def rate_rows(counts: DataFrame, spec: list[tuple[str, str, str]]) -> DataFrame:
    """(metric, n, base, pct) rows from a (set_name, n) table; ``spec`` lists
    (metric, numerator set, base set)."""
    wide = counts.groupBy().pivot("set_name", sorted({s for _, a, b in spec for s in (a, b)})).agg(F.sum("n"))
    rows = F.array(*[F.struct(F.lit(m).alias("metric"),
                              F.coalesce(F.col(f"`{a}`"), F.lit(0)).cast("bigint").alias("n"),
                              F.coalesce(F.col(f"`{b}`"), F.lit(0)).cast("bigint").alias("base"))
                     for m, a, b in spec])
    return wide.select(F.inline(rows)).withColumn("pct", percent_one_decimal("n", "base"))


DIRECT_RATES = [
    ("agreement", "agreed_links", "source_overlap"),
    ("divergence", "divergent_links", "source_overlap"),
    ("nolink_agreement", "agreed_nolinks", "auto_nolink"),
    ("contested", "contested_links", "auto_link"),
    ("false_nolink", "false_nolinks", "auto_nolink"),
]


def benchmark_counts(pairs: DataFrame | None, reports: DataFrame | None = None,
                     pending: DataFrame | None = None, partner_links: DataFrame | None = None,
                     partner_nolinks: DataFrame | None = None) -> DataFrame:
    """(set_name, n) for the inputs, matcher classes and benchmark sets.

    All counts come from one stacked aggregation: each input contributes
    rows tagged with the set they count in; the pairs contribute their cell.
    Without pairs only the inputs and matcher classes are counted.
    """
    parts = [("partner_links", partner_links), ("partner_nolinks", partner_nolinks), ("pending", pending)]
    parts = [(name, df) for name, df in parts if df is not None]
    tags = [(pairs, cell_set()), (reports, decision_class()), *((df, F.lit(name)) for name, df in parts)]
    tagged = reduce(DataFrame.unionAll, (df.select(tag.alias("s")) for df, tag in tags if df is not None))
    names = []
    if reports is not None:
        names += ["reports"]
    names += [name for name, _ in parts]
    if reports is not None:
        names += ["auto_link", "auto_nolink", "non_auto"]
    names += list(BENCHMARK_SETS) if pairs is not None else []
    counts = {n: F.count_if(F.col("s") == n) for n in names}
    if reports is not None:
        counts["reports"] = F.count_if(F.col("s").isin(list(REPORT_CLASSES)))
    if pairs is not None:
        counts["source_overlap"] = F.count_if(F.col("s").isin("agreed_links", "divergent_links"))
    return long_counts(names, counts, tagged)

"""Connected components of the graph that all link sets draw between local
records and registry targets.

Contraction: every round each node is merged into the neighbour that comes
first in a pseudo-random order, edges are drawn anew between the merged nodes,
and loops and repeats are dropped.  The number of nodes falls by a constant
factor a round whatever the shape of the graph, so later rounds are cheap.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit.functions.identifiers import PLACEHOLDER_TARGET, embedded_source_id, strip_space
from linkaudit.operators.decisions import is_nolink
from linkaudit.sources.stored import StoredTables

log = logging.getLogger(__name__)


def link_edges(reports: DataFrame, sure_links: DataFrame, experimental_links: DataFrame) -> DataFrame:
    """Distinct (src, dst) edges between 's:<local id>' and 't:<registry id>'."""
    rep = reports.where(F.col("target_id").isNotNull() & (F.col("target_id") != PLACEHOLDER_TARGET)
                        & ~is_nolink()).select(strip_space("source_id").alias("s"), F.col("target_id").alias("t"))
    sure = sure_links.select(embedded_source_id("id_ec").alias("s"), F.col("idref").alias("t"))
    exp = experimental_links.select(F.col("auth_id").alias("s"), F.col("idref_candidat").alias("t"))
    edges = rep.unionByName(sure).unionByName(exp).where(F.col("s").isNotNull() & F.col("t").isNotNull())
    return edges.select(F.concat(F.lit("s:"), "s").alias("src"), F.concat(F.lit("t:"), "t").alias("dst")).distinct()


def _neighbour_labels(edges: DataFrame) -> DataFrame:
    """(node, label): for every node the one of itself and its neighbours
    that comes first in a pseudo-random order."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    rank = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))
    first = both.groupBy("src").agg(F.min(rank("dst")).alias("best"))
    return first.select(F.col("src").alias("node"), F.least(rank("src"), "best")["node"].alias("label"))


def _relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Edges between the labels of their ends, without loops and repeats."""
    for end in ("src", "dst"):
        edges = edges.join(labels.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("label", end)
    return edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list of columns
    ``src`` and ``dst``; the component is the least node reachable.

    Every round merges each node into a neighbour, so the edge list shrinks
    until no edge is left; the labels of the rounds are then chained.  An edge
    from a node to itself only lists the node.  Null ends are ignored.
    """
    store = StoredTables(edges.sparkSession, "components")
    edges = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    rounds = []
    while True:
        k = len(rounds)
        edges = store.save(edges.distinct() if k == 0 else _relabel(edges, rounds[-1]), f"edges-{k}")
        if k:
            store.drop(f"edges-{k - 1}")
        if edges.isEmpty():
            break
        rounds.append(store.save(_neighbour_labels(edges), f"labels-{k}"))
        log.info("connected components: round %d", k + 1)
    if not rounds:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    chained = rounds.pop()
    while rounds:
        later = chained.select(F.col("node").alias("label"), F.col("label").alias("later"))
        chained = rounds.pop().join(later, "label", "left").select("node", F.coalesce("later", "label").alias("label"))
    least = chained.groupBy("label").agg(F.min("node").alias("component"))
    return chained.join(least, "label").select("node", "component")


def link_components(reports: DataFrame, sure_links: DataFrame, experimental_links: DataFrame) -> DataFrame:
    """(node, component, size) for every node of the link graph."""
    comps = connected_components(link_edges(reports, sure_links, experimental_links))
    sizes = comps.groupBy(F.col("component").alias("c")).agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, comps["component"] == sizes["c"]).select("node", "component", "size")

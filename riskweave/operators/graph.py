"""Connected components of accounts linked through shared values.

Accounts and the values they share (IP addresses, devices) form a bipartite
graph.  Labels flow account -> value -> account as minimum aggregations, so
a value shared by millions of accounts is one group-by key and never a list
of account pairs.  After each round every account also adopts the label of
its label (pointer jumping), so long chains need far fewer rounds than
their length.  Each round's labels are checkpointed to the session's
shared checkpoint folder to cut the lineage and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import checkpoint_root


def components(pairs: DataFrame, node: str, link: str, max_rounds: int = 200) -> DataFrame:
    """Per node with a non-null link: ``label``, the smallest node of its component.

    ``pairs`` holds (node, link) rows; two nodes are connected when they
    share a link value.  Repeats and order of the pairs do not matter.
    Iterates until no label changes; raises if ``max_rounds`` pass without
    convergence rather than returning a partial answer.
    """
    spark = pairs.sparkSession
    checkpoint_root(spark)
    edges = (pairs.where(F.col(node).isNotNull() & F.col(link).isNotNull())
             .select(node, link).distinct().checkpoint())
    labels = edges.select(node).distinct().select(node, F.col(node).alias("label")).checkpoint()
    for _ in range(max_rounds):
        at_link = (edges.join(labels, node).groupBy(link).agg(F.min("label").alias("label")))
        at_node = (edges.join(at_link, link).groupBy(node).agg(F.min("label").alias("label")))
        hop = at_node.select(F.col(node).alias("_via"), F.col("label").alias("_hop"))
        jumped = (at_node.join(hop, at_node["label"] == hop["_via"], "left")
                  .select(node, F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.select(node, F.col("label").alias("_old")), node)
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def groups(pairs: DataFrame, node: str, link: str, min_size: int = 2) -> DataFrame:
    """Per node in a component of at least ``min_size`` nodes: ``group_id``
    (the component's smallest node) and ``group_size``."""
    labels = components(pairs, node, link)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes.where(F.col("group_size") >= min_size), "label")
            .select(node, F.col("label").alias("group_id"), F.col("group_size").cast("long")))


def spread_values(pairs: DataFrame, known: DataFrame, node: str, link: str, value: str, rounds: int = 10) -> DataFrame:
    """Estimate ``value`` for nodes without one from those they share links with.

    ``pairs`` holds distinct (node, link) rows and ``known`` a value for some
    nodes.  Unknown nodes start at the mean of the known ones.  In each round
    a link takes the mean of its nodes, then an unknown node the mean of its
    links.  Returns the unknown nodes with their number of links ``links`` and
    ``value``, which is null if no node with links is known.

    What known nodes give to a link never changes and is summed once; a link
    with millions of nodes is one row of sums, never a list of pairs.
    """
    checkpoint_root(pairs.sparkSession)
    edges = pairs.join(known.select(node, value), node, "left").checkpoint()
    fixed = edges.where(F.col(value).isNotNull()).groupBy(link).agg(F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    start = edges.where(F.col(value).isNotNull()).select(node, value).distinct().agg(F.avg(value)).first()[0]
    free = edges.where(F.col(value).isNull()).select(node, link).join(fixed, link, "left").select(
        node, link, F.coalesce("_sum", F.lit(0.0)).alias("_sum"), F.coalesce("_n", F.lit(0)).alias("_n")).checkpoint()
    current = free.groupBy(node).agg(F.count(F.lit(1)).alias("links")).withColumn(value, F.lit(start).cast("double"))
    for _ in range(rounds):
        means = free.join(current, node).groupBy(link).agg(
            ((F.first("_sum") + F.sum(value)) / (F.first("_n") + F.count(F.lit(1)))).alias(value))
        current = free.join(means, link).groupBy(node).agg(F.count(F.lit(1)).alias("links"), F.avg(value).alias(value)).checkpoint()
    return current

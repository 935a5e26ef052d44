"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import store, store_counted


def contract(links: DataFrame, pointers: DataFrame) -> DataFrame:
    """The links between different nodes once each end is replaced by the node it points to, if any."""
    for end in ("a", "b"):
        links = links.join(pointers.select(F.col("node").alias(end), "to"), end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
    return links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per linked node of ``links`` (a, b): ``node`` and ``component``, its smallest reachable node.

    With ``known``, an earlier result, its nodes are returned too and its components are joined by ``links``.

    Each round points every node to its smallest neighbour and follows the pointers to their end, doubling
    the stride each time; then the ends replace the nodes of all links. An end has a neighbour that points
    elsewhere, so at least half of the linked nodes go in each round. Pointing uses a minimum per node, so
    that a node with very many links costs one row per task, not one group in memory.
    """
    links = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).filter("a != b")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    if known is None:
        links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    else:
        links = contract(links, known.withColumnRenamed("component", "to"))
        labels = known.union(labels.join(known, "node", "left_anti"))
    links, left = store_counted(links)
    while left:
        both = links.union(links.select("b", "a"))
        choice = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to"))
        choice, moving = store(choice), 1
        while moving:
            onward = choice.select(F.col("node").alias("to"), F.col("to").alias("next"))
            step, moving = store_counted(choice.join(onward, "to").select("node", "to", "next"), F.col("to") != F.col("next"))
            choice = step.select("node", F.col("next").alias("to"))
        labels = labels.join(choice.withColumnRenamed("node", "component"), "component", "left")
        labels = labels.select("node", F.coalesce("to", "component").alias("component"))
        links, left = store_counted(contract(links, choice))
    return store(labels)

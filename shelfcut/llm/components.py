"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfcut.llm.rows import add_labels


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a <> b").distinct()


def stars(links: DataFrame) -> DataFrame:
    """Rewrite links (a, b) so that each node but a component's smallest links to that smallest.

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to its smallest neighbour, then its smaller ones.  Both only need a minimum per
    node and a join that deals the links of a node with very many to several tasks.
    Each step is checkpointed: plans stay short and lost executors cost one step.
    """
    links = _distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))).checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = _distinct(add_labels(both.where("b > a"), "a", least, "inner").select(F.col("b").alias("a"), F.col("m").alias("b"))).checkpoint()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = add_labels(larger, "a", least, "inner").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        links = _distinct(smaller).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links
        state = now

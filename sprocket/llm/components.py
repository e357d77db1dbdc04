"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprocket.llm.tables import stored

#: A node with very many neighbours is spread over this many groups.
SALTS = 16


def _toward_smallest(links: DataFrame, keep) -> DataFrame:
    """Link each node's neighbours that `keep` selects, and the node, to the smallest of them all."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
    salted = smallest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    near = links.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int")).join(salted, ["a", "salt"])
    return near.where(keep).select(F.col("b").alias("a"), F.col("to").alias("b")).unionByName(
        smallest.select("a", F.col("to").alias("b"))).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Nodes of the links (a, b) with the smallest node that each can reach: columns node, component.

    Alternates two steps until nothing changes: larger neighbours of a node
    are linked to its smallest neighbour, then smaller ones are. Every round
    is stored in the shared folder. Links from a node to itself and repeated
    links change nothing; nodes without other links are left out.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _toward_smallest(both, F.col("b") > F.col("a"))
        links = stored(_toward_smallest(larger, F.lit(True)), "links")

"""Connected components of a link table, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.staging import staged


def _to_least(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Point the neighbours of every node at the least of them and itself.

    links holds both directions when keep_larger is set (then each node hands
    its larger neighbours over), else only those from larger to smaller nodes.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("a", "least"))
    joined = links.join(least, "a")
    if keep_larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    passed = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return passed.unionByName(own).where("a <> b")


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); component: its least node.

    Alternates between handing larger and smaller neighbours to the least one
    until every node points straight at its component. Only two ids per link
    move, and a node with very many links meets partial aggregates and splittable
    joins alone.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    down = staged(down.distinct(), "links")
    state = _fingerprint(down)
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both, keep_larger=True).distinct()
        down = staged(_to_least(large, keep_larger=False).distinct(), "links")
        before, state = state, _fingerprint(down)
        if state == before:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
    return tuple(row)

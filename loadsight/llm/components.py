"""Connected components of a link table, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsight.llm.common import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b: two linked long ids), the smallest id it can reach: node, root.

    Alternates two steps until nothing changes. In the first, every larger
    neighbour of a node links to the smallest id around that node; in the
    second, the smaller ones do. Both keep the components as they are, and the
    links end as stars around each smallest id, after a number of passes that
    grows with the logarithm of the longest chain. Minima are combined before
    the shuffle, so a node with many links does no harm. Links are joined by
    shuffle, however few Spark takes them to be: broadcasts of many passes would
    add up in the driver. An empty table gives an empty result.
    """
    edges = stored(_downward(links), "links")
    state = _state(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionAll(
        edges.select(F.col("low").alias("u"), F.col("high").alias("v")))
    nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").hint("merge").join(nearest, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    nearest = edges.groupBy("high").agg(F.min("low").alias("m"))
    moved = edges.hint("merge").join(nearest, "high").select(F.col("low").alias("high"), F.col("m").alias("low")).where("high != low")
    return moved.unionAll(nearest.select("high", F.col("m").alias("low"))).distinct()

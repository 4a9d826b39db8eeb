"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans.common import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: columns ``node, component``."""
    return contract(spark, links).select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("component")),
        F.struct(F.col("b").alias("node"), F.col("b").alias("component")))).alias("n")).select("n.*").distinct()


def contract(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Replace ``links(a, b)`` by one link per node ``a`` to the smallest node ``b`` it can reach.

    The order within a pair and repeated pairs do not matter; the smallest
    node of a component has no row of its own. ``links`` is read twice, so it
    should be a stored table.
    Each step points nodes at their smallest neighbour (first the larger
    neighbours of a node, then the smaller ones) until each has one link and
    nothing points at a node that points on, which takes a number of steps
    logarithmic in the longest chain. Every step is two group minima and
    joins, so a node with very many links is pre-aggregated and its rows can
    be split.
    """
    links = links.where("a != b")
    while True:
        both = _ends(links, ("a", "b"), ("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = _ends(large.join(nearest, "a"), ("a", "m"), ("b", "m")).where("a != b").distinct()
        links = materialize(spark, small, "links")
        roles = links.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.lit(1).alias("below")),
            F.struct(F.col("b").alias("node"), F.lit(0).alias("below")))).alias("n")).select("n.*")
        unfinished = roles.groupBy("node").agg(F.sum("below").alias("below"), F.count("*").alias("n"))
        if not unfinished.agg(F.count_if(F.expr("below > 0 and n > 1"))).first()[0]:
            return links


def _ends(links: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """One row ``a, b`` per link and given pair of its columns."""
    return links.select(F.explode(F.array(*(
        F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ends))).alias("e")).select("e.*")

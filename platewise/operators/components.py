"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder


def _written(pairs: DataFrame) -> DataFrame:
    path = f"{run_folder(pairs.sparkSession, 'components')}/pairs"
    pairs.write.parquet(path)
    return pairs.sparkSession.read.schema(pairs.schema).parquet(path)


def _hook(edges: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours to the smallest id around each node: those above the node with ``upward``,
    else the node and those below it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = both.join(least, "a")
    if upward:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return (linked.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every id in the pairs ``a``, ``b``.

    Alternates the "large star" and "small star" steps of Kiveris et al. (2014): the number of pairs
    never grows and the rounds grow with the logarithm of the longest path. Each round aggregates
    before it joins, so a node with very many links is no single task's work. Pairs of an id with
    itself and repeated pairs do no harm; pairs with a null are left out."""
    edges = _written(edges.select("a", "b").where("a != b").distinct())
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or now[0] == 0:
            # Every id now points straight at the smallest of its component.
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        seen = now
        edges = _written(_hook(_hook(edges, upward=True), upward=False))

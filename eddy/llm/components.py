"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.inputs import stored


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself."""
    if larger_only:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = sides.join(least, "a")
    if larger_only:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (two columns of one integer type).

    ``root`` is the smallest node of the component; it has a row of its own.  Each round
    turns the links of a node into links to its smallest neighbour, first for its larger
    and then for its smaller neighbours, until every component is a star.  The number of
    rounds grows with the logarithm of the longest chain.  Links are never gathered in one
    task: a node with many links is reduced by a partial minimum and a plain join.
    """
    links = edges.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark, before = None, ()
    while mark != before:
        before = mark
        links = stored(_towards_least(_towards_least(links, True), False))
        row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        mark = tuple(row)
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return links.toDF("node", "root").unionByName(roots)

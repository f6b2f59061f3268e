"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node of its component) for
    every node in ``links`` (columns ``a`` and ``b``, never null).

    Alternates two star steps: every node hangs its larger neighbours, then
    itself and its smaller ones, under the smallest neighbour. The links
    become one star per component after a number of steps that grows with the
    logarithm of the component's size. A step only aggregates and joins, so a
    node with very many links is spread over tasks.
    """
    links = stored(links.where("a != b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both, both.where("b > a"))
        links = stored(_hang(large, large), "component-links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")))
            .groupBy("node").agg(F.min("root").alias("root")))


def _hang(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the ``moved`` neighbours of each node ``a``, and ``a`` itself, to
    the smallest of ``a`` and its neighbours."""
    least = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (moved.join(least, on="a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b")))
            .where("a != b").distinct())

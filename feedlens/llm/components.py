"""Connected components of a table of links, as repeated joins over written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.sources.stages import drop_stage, materialize_with_path


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the component's smallest node.

    Two kinds of step alternate: each node's larger neighbours move to its smallest
    neighbour, then each node's smaller neighbours do. Both keep components whole, and the
    links end as stars around the roots after about log(n) rounds. Each round is written,
    so a lost executor costs one round at most.
    """
    spark = links.sparkSession

    def step(edges: DataFrame, larger: bool) -> DataFrame:
        # (u, v): v is a neighbour of u that moves to u's smallest neighbour or u itself
        sides = edges.union(edges.select("b", "a")) if larger else edges
        sides = sides.toDF("u", "v")
        least = sides.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        moved = sides.join(least, "u")
        if larger:
            moved = moved.filter("v > u").select("v", "m")
        else:
            moved = moved.select("v", "m").union(least.select("u", "m"))
        return moved.filter("v <> m").toDF("a", "b").distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, path = materialize_with_path(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    before, now = None, state(edges)
    while now != before:
        edges, new_path = materialize_with_path(step(step(edges, True), False), "links")
        drop_stage(spark, path)
        before, now, path = now, state(edges), new_path
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())

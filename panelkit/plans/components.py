"""Collaboration clusters: connected components of artists listed together."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import list_column
from panelkit.operators.joins import resplit


def star_edges(catalog: DataFrame) -> DataFrame:
    """Undirected edges linking every artist of a catalog row to the row's smallest name.

    A star per row connects the same names as all pairs would, with one edge
    per name instead of a quadratic number, so a long list stays linear.
    """
    names = catalog.select(F.array_distinct(list_column("artists")).alias("names")).where(F.size("names") > 0)
    hub = names.select(F.array_min("names").alias("hub"), F.explode("names").alias("name"))
    edges = hub.select(F.col("name").alias("src"), F.col("hub").alias("dst"))
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _towards_smallest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    ``edges`` run from the larger node (src) to the smaller (dst), and so do the results.
    Either each node's smaller neighbours are linked and the node itself, or its larger ones.
    """
    near = edges if smaller_only else edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = near.groupBy("src").agg(F.min("dst").alias("least")).select("src", F.least("src", "least").alias("least"))
    links = near.join(resplit(least, "src", "least"), "src")
    if smaller_only:
        ends = F.explode(F.array("src", "dst"))
    else:
        links, ends = links.where(F.col("dst") > F.col("src")), F.col("dst")
    return links.select(ends.alias("src"), F.col("least").alias("dst")).where(F.col("src") > F.col("dst")).distinct()


def connected_components(spark: SparkSession, edges: DataFrame, work_dir: str) -> DataFrame:
    """Per node of an undirected graph given as (src, dst) edges: the smallest node of its component.

    Alternating large-star and small-star steps turn every component into a star around its
    smallest node, in a number of rounds that grows with the logarithm of the longest path.
    Each round is written below ``work_dir``, so no lineage builds up and a lost executor
    costs one round at most. Nodes are compared as they are; edges from a node to itself
    give it a component of its own.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(work_dir, name))
        return spark.read.schema(df.schema).parquet(os.path.join(work_dir, name))

    given = stored(edges.select("src", "dst"), "edges")
    current = given.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    before, rounds = None, 0
    while True:
        current = stored(_towards_smallest(_towards_smallest(current, smaller_only=False), smaller_only=True), f"round-{rounds}")
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before:
            break
        before, rounds = state, rounds + 1
    nodes = given.select(F.col("src").alias("node")).union(given.select("dst")).distinct()
    return nodes.join(current.withColumnRenamed("src", "node"), "node", "left").select("node", F.coalesce("dst", "node").alias("label"))


def artist_collaboration_components(spark: SparkSession, catalog: DataFrame, work_dir: str) -> DataFrame:
    """Per artist name: the smallest name of its collaboration cluster and the cluster's size."""
    labels = connected_components(spark, star_edges(catalog), work_dir)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("artist"), F.col("label").alias("component"), "component_size")

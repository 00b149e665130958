"""Connected components by contracting edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import checkpoint_root


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "id") -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has a column ``vertex``; ``edges`` has columns ``src`` and
    ``dst`` (undirected), which are such vertices or null.  Each round merges
    every vertex that has a smaller neighbour into the smallest one, and the
    edges move along.  Edges shrink to nothing in a number of rounds that grows
    with the logarithm of the longest chain, not with its length.  Each round's
    tables are checkpointed to the shared checkpoint folder, so lineage stays
    short and a lost executor recomputes one round only.
    Output: ``vertex``, ``component``.
    """
    checkpoint_root(vertices.sparkSession)
    labels = vertices.select(F.col(vertex).alias("v"), F.col(vertex).alias("label"))
    left = edges.select("src", "dst").where("src != dst").distinct().checkpoint()
    while not left.isEmpty():
        both_ways = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        merged = (
            both_ways.groupBy("src").agg(F.min("dst").alias("to")).where(F.col("to") < F.col("src")).checkpoint()
        )
        step = lambda name: merged.select(F.col("src").alias(name), F.col("to").alias(f"{name}_to"))
        labels = labels.join(step("label"), "label", "left").select(
            "v", F.coalesce("label_to", "label").alias("label")
        ).checkpoint()
        left = (
            left.join(step("src"), "src", "left").join(step("dst"), "dst", "left")
            .select(F.coalesce("src_to", "src").alias("src"), F.coalesce("dst_to", "dst").alias("dst"))
            .where("src != dst").distinct().checkpoint()
        )
    return labels.select(F.col("v").alias(vertex), F.col("label").alias("component"))

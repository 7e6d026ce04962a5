"""Connected components using iterative joins, for graphs of any size and topology."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.llm.tables import store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute ``(item, component)`` from edges ``(item, other)``, using each component's smallest item as its id.

    That item is omitted from the result, as are isolated items. In each iteration, an item keeps only its smallest
    neighbour and reattaches the others to it, while every edge advances to its grandparent (pointer jumping). Paths
    halve in length, and no step collects all the edges of an item or component.
    """
    edges = _canonicalize_edges(
        input_edges.withColumn("moved", F.lit(True)), F.col("item"), F.col("other")
    )
    while not edges.filter("moved").isEmpty():
        min_neighbours = store(
            edges.groupBy("item").agg(F.min("parent").alias("best")),
            "smallest-neighbours",
        )
        joined = edges.join(min_neighbours, "item").join(
            min_neighbours.toDF("parent", "grandparent"), "parent", "left"
        )
        src = F.when(F.col("parent") == F.col("best"), F.col("item")).otherwise(
            F.col("best")
        )
        dst = F.coalesce("grandparent", "parent")
        edges = _canonicalize_edges(
            joined.withColumn(
                "moved", (src != F.col("item")) | (dst != F.col("parent"))
            ),
            src,
            dst,
        )
    return edges.select("item", F.col("parent").alias("component"))


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the item ids in ``column`` with their component ids."""
    labelled = df.join(components.toDF(column, "smallest"), column, "left")
    return labelled.withColumn(column, F.coalesce("smallest", column)).drop("smallest")


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller endpoint, and deduplicate."""
    edges = df.filter(src != dst).select(
        F.greatest(src, dst), F.least(src, dst), "moved"
    )
    edges = edges.toDF("item", "parent", "moved")
    return store(
        edges.groupBy("item", "parent").agg(F.bool_or("moved").alias("moved")), "links"
    )

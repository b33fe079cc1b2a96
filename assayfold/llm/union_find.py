"""Connected components via distributed union-find, using built-in DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayfold.llm.scratch import ScratchDirectory


def find_component_roots(
    input_edges: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return ``(child, root)`` for each non-root id in ``input_edges(a, b)``.

    ``root`` is the smallest id in the component. Ids can be of any orderable type. Each iteration
    links every tree to its smallest neighbour and compresses paths; two iterations at least halve
    the number of trees with a neighbour. A task only sees its own partition of a component's edges.
    """
    edges = scratch.table(_orient_edges(input_edges))
    roots = edges.toDF("child", "root").limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("a").alias("child")).agg(F.min("b").alias("root"))
        forest = compress_paths(scratch.table(parents), scratch)
        edges = scratch.table(
            _orient_edges(map_to_roots(map_to_roots(edges, "a", forest), "b", forest))
        )
        roots = map_to_roots(roots, "root", forest).unionByName(forest)
    return roots


def map_to_roots(df: DataFrame, id_col: str, roots: DataFrame) -> DataFrame:
    """Replace each id in ``id_col`` with its root, leaving unmatched ids unchanged."""
    lookup = roots.select(F.col("child").alias("_from"), F.col("root").alias("_to"))
    joined = df.join(lookup, F.col(id_col) == F.col("_from"), "left")
    return joined.withColumn(id_col, F.coalesce("_to", id_col)).drop("_from", "_to")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints)


def compress_paths(forest: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Link every child directly to its root by pointer jumping, halving the depth in each step."""
    while not forest.join(
        forest.select(F.col("child").alias("root")), "root", "semi"
    ).isEmpty():
        forest = scratch.table(map_to_roots(forest, "root", forest))
    return forest

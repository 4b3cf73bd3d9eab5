"""Distributed union-find over an edge list, with the forest stored as a table of parent pointers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from wardlog.cluster.scratch import Staged, stage
from wardlog.operators.frames import union_all
from wardlog.operators.joins import lookup_join


def union_find(edges: DataFrame) -> Staged:
    """Map each non-root ``node`` in ``edges`` (``a``, ``b``) to ``root``, the smallest node in its component.

    Each iteration attaches every root to its smallest neighbouring root, compresses paths and relabels
    the edges with the new roots. The number of trees at least halves every two iterations, and the loop
    ends when no edges remain between trees. Each iteration is staged in shared scratch space.
    """
    forests = []
    remaining_edges = stage(_canonicalize_edges(edges))
    while not remaining_edges.rows.isEmpty():
        forests.append(
            _compress_paths(stage(_min_neighbour_parents(remaining_edges.rows)))
        )
        with remaining_edges:
            remaining_edges = stage(
                _canonicalize_edges(
                    find_roots(
                        find_roots(remaining_edges, "a", forests[-1]), "b", forests[-1]
                    )
                )
            )
    if len(forests) == 1:
        return forests[0]
    return _compress_paths(
        stage(
            union_all(
                remaining_edges.rows.toDF("root", "node"),
                *(forest.rows for forest in forests)
            )
        )
    )


def find_roots(df: DataFrame | Staged, column: str, forest: Staged) -> DataFrame:
    """Replace each node in ``column`` with its root. A node missing from ``forest`` is its own root."""
    roots = forest.select(col("node").alias(column), col("root").alias("_root"))
    joined = lookup_join(df, roots, [column], "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.where(col("a") != col("b")).select(*endpoints).distinct()


def _min_neighbour_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("root"))


def _compress_paths(forest: Staged) -> Staged:
    """Apply pointer jumping until every node points directly to its root."""
    while True:
        with forest:
            forest = stage(
                find_roots(
                    forest.select("node", "root", col("root").alias("parent")),
                    "root",
                    forest,
                )
            )
        if forest.rows.where(col("root") != col("parent")).isEmpty():
            return forest.select("node", "root")

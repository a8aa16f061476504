"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.frames import checkpoint


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the edges ``(a, b)``, labelling each component by its smallest node.

    The smallest node of each component is omitted from the output.

    In each iteration, a node takes its smallest neighbour as its parent. Its edge to the parent is redirected to the
    grandparent, and its other edges to the parents of both endpoints (based on Liu and Tarjan, 2019). The edge count
    never increases, and the graph converges to stars in a number of iterations logarithmic in the component size.
    """
    edges_df = checkpoint(_normalize_edges(input_edges_df))
    while True:
        # Checkpoint the parents so that the joins below are plain joins, where Spark can split skewed high-degree keys.
        parents_df = checkpoint(
            edges_df.groupBy("high").agg(
                F.min("low").alias("parent"), F.count("*").alias("links")
            )
        )
        all_parents_are_roots = parents_df.join(
            parents_df.select(F.col("high").alias("parent")), "parent", "left_semi"
        ).isEmpty()
        if all_parents_are_roots and parents_df.filter("links > 1").isEmpty():
            return parents_df.select(
                F.col("high").alias("node"), F.col("parent").alias("component")
            )

        low_parents_df = parents_df.select(
            F.col("high").alias("low"), F.col("parent").alias("above_low")
        )
        joined_df = edges_df.join(parents_df, "high").join(
            low_parents_df, "low", "left"
        )
        new_src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        edges_df = checkpoint(
            _normalize_edges(
                joined_df.select(
                    new_src.alias("a"), F.coalesce("above_low", "low").alias("b")
                )
            )
        )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )

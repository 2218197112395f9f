"""Connected components of a graph stored as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.staging import Staging


def find_connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Map each node in `edges` (doc_id, component_id) to its component's smallest node, which itself gets no row.

    Each iteration points every node at its smallest neighbour, moves its other edges to that neighbour, and applies
    pointer jumping. Path lengths halve, the edge count never grows, and no adjacency lists are collected.
    Both sides of each join are materialised, so adaptive query execution can split skewed high-degree nodes.
    """
    node = F.col("doc_id")
    neighbour = F.col("component_id")
    edges = staging.write(_normalise_edges(edges, node, neighbour))
    while True:
        endpoints = edges.unionByName(
            edges.select(neighbour.alias("doc_id")), allowMissingColumns=True
        )
        agg_exprs = F.min(neighbour).alias("up"), F.count("*").alias("degree")
        parents = staging.write(
            endpoints.groupBy("doc_id").agg(*agg_exprs).filter("up is not null")
        )
        if not parents.filter("degree > 1").count():
            return edges
        neighbour_parents = parents.select(
            node.alias("component_id"), F.col("up").alias("onward")
        )
        joined = edges.join(parents, "doc_id").join(
            neighbour_parents, "component_id", "left"
        )
        new_src = F.when(neighbour == F.col("up"), node).otherwise(F.col("up"))
        previous_edges = edges
        edges = staging.write(
            _normalise_edges(joined, new_src, F.coalesce("onward", neighbour))
        )
        staging.release(previous_edges, parents)


def _normalise_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("doc_id"), F.least(src, dst).alias(
        "component_id"
    )
    return edges.filter(src != dst).select(*endpoints).distinct()

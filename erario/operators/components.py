"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from erario.operators.joins import skewed_lookup_join
from erario.operators.reshape import fan_out
from erario.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    Edges are directed from the larger node to the smaller. Each iteration redirects a node's
    minimum edge to its grandparent and reassigns its other edges to its parent, until every
    component is a star (Liu and Tarjan, "Simple concurrent labeling algorithms for connected
    components", 2019). Path lengths halve per iteration and the edge count never grows.
    High-degree nodes are only aggregated or joined on, so no task collects all their neighbours.
    """
    edges_df = materialize(_orient_edges(df, src_col, dst_col))
    while not (
        parents_df := materialize(_find_unconverged_parents(edges_df))
    ).isEmpty():
        joined_df = skewed_lookup_join(edges_df, parents_df, ["node"])
        joined_df = skewed_lookup_join(
            joined_df, parents_df.toDF("root", "above"), ["root"]
        )
        updated_edges_df = joined_df.selectExpr(
            "IF(parent < root, parent, node) AS near", "coalesce(above, root) AS far"
        )
        edges_df = materialize(_orient_edges(updated_edges_df, "near", "far"))
    return edges_df


def _orient_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = [
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("root"),
    ]
    return edges_df.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _find_unconverged_parents(edges_df: DataFrame) -> DataFrame:
    """Return the smallest neighbour of each node that is neither a root nor a leaf."""
    endpoints_df = fan_out(
        edges_df,
        [],
        [
            {"node": col("node"), "parent": col("root")},
            {"node": col("root"), "parent": None},
        ],
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("parent").alias("parent"), count("*").alias("degree")
    )
    return nodes_df.filter("parent IS NOT NULL AND degree > 1").drop("degree")

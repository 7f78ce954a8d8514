"""Connected components by alternating large-star and small-star operations (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from stopwise.operators.joins import join_splittable
from stopwise.sources.scratch import materialize


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each node (`key`) to the smallest node in its component (`root`), given edges (`one`, `other`).

    Roots themselves are omitted. The number of iterations is logarithmic in the length of the longest chain,
    and a node's neighbours are only aggregated or joined, never collected.
    """
    edges_df = links_df.where("one != other").select(
        greatest("one", "other").alias("key"), least("one", "other").alias("root")
    )
    while True:
        edges_df = materialize(_large_star(_small_star(edges_df)).distinct(), "stars")
        if _is_star_forest(edges_df):
            return edges_df


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("key").agg(F.min("root").alias("smallest"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_key = when(col("root") == col("smallest"), col("key")).otherwise(col("root"))
    joined_df = join_splittable(edges_df, _get_min_neighbours(edges_df), ["key"])
    return joined_df.select(new_key.alias("key"), col("smallest").alias("root"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("key", "root")
    joined_df = join_splittable(edges_df, min_neighbours_df, ["root"], "left")
    return joined_df.select("key", coalesce("smallest", "root").alias("root"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, key, true, root, false) AS (node, is_larger)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (bool_or("is_larger") & (count("*") > 1)).alias("unsettled")
    )
    return not nodes_df.where("unsettled").count()

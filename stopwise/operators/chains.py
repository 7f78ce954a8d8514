"""Linked list ranking by pointer jumping (Wyllie 1979)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, when

from stopwise.sources import scratch


def rank_chains(items_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Return each `item` with the `head` of its chain and the inclusive prefix sums of `sum_cols`.

    Each item has a nullable `predecessor`, and no two items share one. Every self-join doubles the distance
    a pointer covers, so a chain of length n takes about log2(n) joins and is never collected in one task.
    Raises ValueError if items form a cycle or reference a missing predecessor.
    """
    item = col("item")
    predecessor = col("predecessor")
    df = items_df.select(item, predecessor, item.alias("head"), *sum_cols)
    unresolved_count = None
    while True:
        df, metrics = scratch.materialize_with_metrics(
            df, "chains", open=count(predecessor)
        )
        if not metrics["open"]:
            return df.drop("predecessor")
        if metrics["open"] == unresolved_count:
            raise ValueError(f"{unresolved_count} items belong to no chain with a head")
        unresolved_count, ancestor = metrics["open"], col("earlier")
        ancestors_df = df.select(
            item.alias("predecessor"), struct("*").alias("earlier")
        )
        jumped_df = (
            df.where(predecessor.isNotNull())
            .join(ancestors_df, "predecessor", "left")
            .select(
                item,
                when(ancestor.isNull(), predecessor)
                .otherwise(ancestor["predecessor"])
                .alias("predecessor"),
                ancestor["head"].alias("head"),
                *((col(name) + ancestor[name]).alias(name) for name in sum_cols),
            )
        )
        df = df.where(predecessor.isNull()).unionByName(jumped_df)

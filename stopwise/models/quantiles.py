"""Conditional quantiles of arrival delay.

Spark ML has no quantile loss, so empirical quantiles are computed within groups of similar arrivals.
Each arrival uses its most specific group that meets the minimum sample size. A stop with too few
arrivals falls back to its area first, and then to the whole network.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from stopwise.models.training import (
    ARRIVAL_KEY,
    DAYTIME_HOURS,
    SCORED_ARRIVAL_COLUMNS,
    with_hour_and_wet,
)
from stopwise.operators.joins import join_splittable
from stopwise.sources import scratch

QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9}

GROUPINGS = (
    ("stop_name", "product_id", "hour", "wet"),
    ("stop_name", "product_id"),
    ("area", "product_id", "hour", "wet"),
    ("product_id", "hour", "wet"),
    ("product_id",),
)
MIN_GROUP_SIZE = 60

_FEATURES = ("stop_name", "area", "product_id", "hour", "wet")


def predict_quantiles(
    delays: DataFrame, areas: DataFrame, is_held_out: Column
) -> DataFrame:
    """Predict `q10`, `q50` and `q90` for each daytime arrival. `areas` must have one row per `bpuic`."""
    df = (
        join_splittable(
            with_hour_and_wet(delays), areas.select("bpuic", "area"), ["bpuic"], "left"
        )
        .where(col("hour").between(*DAYTIME_HOURS))
        .select(*SCORED_ARRIVAL_COLUMNS, *_FEATURES, is_held_out.alias("held_out"))
    )
    df, metrics = scratch.materialize_with_metrics(
        df, "model-rows", overall=_approx_training_quantiles()
    )
    group_quantiles = scratch.materialize(
        _fit_group_quantiles(df.where(~col("held_out"))), "quantiles"
    )
    for index, grouping in enumerate(GROUPINGS):
        level_df = group_quantiles.where(col("grouping") == index)
        df = df.join(
            level_df.select(*grouping, col("quantiles").alias(f"found_{index}")),
            list(grouping),
            "left",
        )
    global_quantiles = lit(list(metrics["overall"] or [0.0] * len(QUANTILES)))
    best_match = coalesce(
        *(f"found_{index}" for index in range(len(GROUPINGS))), global_quantiles
    )
    return df.select(
        *SCORED_ARRIVAL_COLUMNS,
        "held_out",
        *(best_match[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def _approx_training_quantiles() -> Column:
    delay = when(~col("held_out"), col("arr_delay_sec").cast("double"))
    return percentile_approx(delay, list(QUANTILES.values()), accuracy=1000)


def _fit_group_quantiles(train_df: DataFrame) -> DataFrame:
    """Return `quantiles` and the `grouping` index for each group with at least `MIN_GROUP_SIZE` arrivals.

    A coarse group is fitted only on arrivals not assigned to a finer group, since it only predicts those.
    Otherwise large stations would dominate it, and the small stops it covers tend to have longer delays.
    """
    cells = train_df.groupBy(*_FEATURES).agg(
        count_distinct(*ARRIVAL_KEY).alias("arrivals")
    )
    cells = scratch.materialize(cells, "cells").withColumn(
        "grouping", lit(None).cast("int")
    )
    for index, grouping in enumerate(GROUPINGS):
        unassigned = cells.where(col("grouping").isNull())
        group_sizes = unassigned.groupBy(*grouping).agg(F.sum("arrivals").alias("size"))
        assigned_grouping = coalesce(
            "grouping", when(col("size") >= MIN_GROUP_SIZE, index)
        )
        cells = (
            cells.join(group_sizes, list(grouping), "left")
            .withColumn("grouping", assigned_grouping)
            .drop("size")
        )

    def mask_unused_feature(feature: str) -> Column:
        grouping_indices = [
            index for index, grouping in enumerate(GROUPINGS) if feature in grouping
        ]
        return when(col("grouping").isin(grouping_indices), col(feature)).alias(feature)

    return (
        train_df.join(cells.dropna(subset=["grouping"]), list(_FEATURES))
        .groupBy("grouping", *map(mask_unused_feature, _FEATURES))
        .agg(_approx_training_quantiles().alias("quantiles"))
    )


def coverage(predictions: DataFrame) -> DataFrame:
    """Return each quantile's `level` and the fraction of delays at or below its prediction."""
    coverage_structs = (
        struct(
            lit(level).alias("level"),
            avg((col("arr_delay_sec") <= col(name)).cast("int")).alias("coverage"),
        )
        for name, level in QUANTILES.items()
    )
    return predictions.agg(array(*coverage_structs).alias("shares")).select(
        inline("shares")
    )

"""Cluster stops into areas, used as a coarse location feature and a fallback for stops with little history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    hour,
    lit,
    sequence,
    struct,
    when,
)

from stopwise.defaults import SEED
from stopwise.functions.geo import euclidean_distance
from stopwise.functions.ids import station_number, strip_platform_suffix
from stopwise.functions.times import HOUR
from stopwise.models.training import DAYTIME_HOURS
from stopwise.operators.clustering import WeightedPositions
from stopwise.operators.ordered import exact_quantiles, collapse_duplicates
from stopwise.sources import scratch

QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9}

# Minimum sample size for using stop-level or area-level quantiles.
MIN_ROWS = 30


def stop_areas(stops: DataFrame, k: int = 10, seed: int = SEED) -> DataFrame:
    """Cluster stops into at most `k` areas with k-means on latitude and longitude, weighted by `n_rows`."""
    coord_cols = ["stop_lat", "stop_lon"]
    stops = scratch.materialize(
        stops.select("bpuic", *coord_cols, "n_rows"), "stop-traffic"
    )
    positions = WeightedPositions(stops, coord_cols, weight="n_rows")
    model = positions.fit([k], seed)[0] if min(k, positions.count) > 1 else None
    return stops.join(positions.grouped(model), coord_cols).select(
        *stops.columns,
        col("group").alias("area"),
        col("center")[0].alias("center_lat"),
        col("center")[1].alias("center_lon"),
    )


def with_area(stops: DataFrame, areas: DataFrame) -> DataFrame:
    """Map each `stop_id` to its station's `bpuic` and `area`, falling back to the nearest centroid's area."""
    # Safe to collect: `stop_areas` produces at most k centroids.
    centroids = areas.select("area", "center_lat", "center_lon").distinct().collect()
    stop_coords = [col("stop_lat"), col("stop_lon")]
    distances = [
        struct(
            euclidean_distance(stop_coords, [lit(lat), lit(lon)]).alias("distance"),
            lit(area).alias("area"),
        )
        for area, lat, lon in centroids
    ]
    nearest_area = array_min(array(*distances))["area"] if centroids else lit(None)
    return (
        stops.withColumn("bpuic", station_number(strip_platform_suffix(col("stop_id"))))
        .join(areas.select("bpuic", "area"), "bpuic", "left")
        .select("stop_id", "bpuic", coalesce("area", nearest_area).alias("area"))
    )


def delay_quantiles(
    stops: DataFrame, delays: DataFrame, areas: DataFrame, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Compute exact arrival delay `QUANTILES` for every stop and daytime hour, with and without rain.

    `basis` is the aggregation level used: "stop" if it has at least `min_rows` delays for that hour and
    weather, else "area" if that does, else "all". `n_rows` is the sample size at that level and `own_rows`
    is the sample size of the stop's own station.
    """
    quantiles_df = scratch.materialize(
        _compute_quantiles_by_basis(delays, areas), "delay-quantiles"
    )
    grid = (
        with_area(stops, areas)
        .withColumn("hour", explode(sequence(*map(lit, DAYTIME_HOURS))))
        .withColumn("rained", explode(lit([False, True])))
    )
    stats = struct("basis", col("n_values").alias("n_rows"), *QUANTILES)
    for basis, join_keys in {"stop": ["bpuic"], "area": ["area"], "all": []}.items():
        level_df = quantiles_df.where(col("basis") == basis).select(
            *map(col("group").alias, join_keys),
            "hour",
            "rained",
            stats.alias(f"of_{basis}"),
        )
        grid = grid.join(level_df, [*join_keys, "hour", "rained"], "left")

    eligible_levels = (
        when(level["n_rows"] >= min_rows, level)
        for level in map(col, ("of_stop", "of_area"))
    )
    result = grid.withColumn("used", coalesce(*eligible_levels, "of_all")).select(
        "stop_id",
        "hour",
        "rained",
        col("of_stop.n_rows").alias("own_rows"),
        "area",
        "used.*",
    )
    return result.fillna({"own_rows": 0, "basis": "all", "n_rows": 0})


def _compute_quantiles_by_basis(delays: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute quantiles per `basis`, `group`, hour and weather, rolling stop counts up to coarser levels."""
    condition_cols = ["hour", "rained"]
    delay_col = "arr_delay_sec"
    delays_with_hour = delays.select(
        "bpuic", hour("arr_time").alias("hour"), "rained", delay_col
    )
    group_exprs = {
        "stop": col("bpuic"),
        "area": col("area").cast("long"),
        "all": lit(0).cast("long"),
    }
    delay_counts = (
        collapse_duplicates(delays_with_hour.where(col("hour").between(*DAYTIME_HOURS)))
        .join(areas.select("bpuic", "area"), "bpuic", "left")
        .withColumns(group_exprs)
        .unpivot(
            [*condition_cols, delay_col, "copies"], list(group_exprs), "basis", "group"
        )
        .dropna()
        .groupBy("basis", "group", *condition_cols, delay_col)
        .agg(F.sum("copies").alias("copies"))
    )
    materialized_counts = scratch.materialize(delay_counts, "delay-counts")
    return exact_quantiles(
        materialized_counts,
        ["basis", "group", *condition_cols],
        delay_col,
        QUANTILES,
        HOUR,
    )

"""Per-site CO2 aggregates and clustering of sites by altitude."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, trunc

from stopwise.defaults import SEED
from stopwise.operators.clustering import WeightedPositions, find_elbow
from stopwise.operators.ordered import exact_median
from stopwise.sources.literal import create_literal_df

MAX_ALTITUDE_CLUSTERS = 19


def monthly_median_co2(series: DataFrame) -> DataFrame:
    """Return the exact median CO2 over all slots per site and month, with the site's altitude."""
    valid_df = series.dropna(subset=["location_name", "altitude"]).withColumn(
        "month_start", trunc(col("slot").cast("date"), "month")
    )
    medians_df = exact_median(
        valid_df, ["location_name", "month_start", "altitude"], "co2", step=1.0
    )
    return medians_df.withColumnsRenamed({"n_values": "slots", "median": "median_co2"})


def daily_mean_co2(series: DataFrame) -> DataFrame:
    """Return the mean CO2 over all slots per site and day, with the site's coordinates."""
    position_columns = ("lat", "lon", "altitude")
    return (
        series.dropna(subset=["location_name", *position_columns, "co2"])
        .groupBy(
            "location_name", col("slot").cast("date").alias("day"), *position_columns
        )
        .agg(count("*").alias("slots"), avg("co2").alias("mean_co2"))
    )


def cluster_by_altitude(
    sites: DataFrame, max_clusters: int = MAX_ALTITUDE_CLUSTERS, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Cluster sites by altitude, choosing the number of clusters with the elbow method.

    Returns the sites with `k`, `cluster_id` and `center`, and the distortion curve as `k` and `distortion`.
    """
    valid_df = sites.select("location_name", "altitude").dropna()
    altitudes = WeightedPositions(valid_df, ["altitude"])
    k_values = range(2, min(max_clusters, altitudes.count) + 1)
    models = altitudes.fit_best(k_values, seed)
    distortions = {k: model.summary.trainingCost for k, model in models.items()}
    best_k = find_elbow(distortions) if distortions else 1
    clustered_df = valid_df.join(
        altitudes.grouped(models.get(best_k)), "altitude"
    ).select(
        "location_name",
        "altitude",
        lit(best_k).alias("k"),
        col("group").alias("cluster_id"),
        col("center")[0].alias("center"),
    )
    distortion_df = create_literal_df(
        sites.sparkSession, distortions.items(), "k int, distortion double"
    )
    return clustered_df, distortion_df

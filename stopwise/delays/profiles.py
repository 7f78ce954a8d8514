"""Mean arrival delay by time, weather, mode and stop, for exploratory analysis of the modelling table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, minute, when

from stopwise.functions.stats import band_label
from stopwise.network.stops import select_stations, deduplicate_stops

# Upper bounds of the precipitation buckets in millimetres per day, and the overflow bucket's label.
PRECIP_LEVELS_MM = (0, 5, 10, 15, 20, 25, 30, 40)
HEAVIEST_PRECIP_LABEL = "50"

# Time-of-day buckets as [start, end) in minutes since midnight.
TIMES_OF_DAY = {
    "morning": (7 * 60, 9 * 60 + 30),
    "day": (9 * 60 + 30, 16 * 60),
    "evening": (16 * 60, 19 * 60),
}
PROFILED_HOURS = (7, 20)


def standard_dimensions() -> dict[str, Column]:
    """Return the default bucket expression per dimension. A null bucket excludes the row from that dimension."""
    hour = F.hour("dep_time")
    minute_of_day = hour * 60 + minute("dep_time")
    time_of_day_cases = (
        when((minute_of_day >= start) & (minute_of_day < end), name)
        for name, (start, end) in TIMES_OF_DAY.items()
    )
    precip_bounds = {str(level): level for level in PRECIP_LEVELS_MM}
    return {
        "dow": col("dow"),
        "hour": when(hour.between(*PROFILED_HOURS), hour),
        "time_of_day": coalesce(*time_of_day_cases),
        "rain": when(col("rained"), "Rain").otherwise("No Rain"),
        "precip": band_label(
            col("total_daily_precip"), precip_bounds, HEAVIEST_PRECIP_LABEL
        ),
        "mode": col("product_id"),
    }


def delay_profiles(delays: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Compute the row count and mean arrival delay per `dimension` and `bucket` in one pass over `delays`."""
    preaggregated = delays.groupBy(
        *(bucket.alias(name) for name, bucket in dimensions.items())
    ).agg(count("*").alias("n_rows"), F.sum("arr_delay_sec").alias("delay_sum"))
    return (
        preaggregated.withColumns(
            {name: col(name).cast("string") for name in dimensions}
        )
        .unpivot(["n_rows", "delay_sum"], list(dimensions), "dimension", "bucket")
        .where(col("bucket").isNotNull())
        .groupBy("dimension", "bucket")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.round(F.sum("delay_sum") / F.sum("n_rows"), 1).alias("avg_delay_sec"),
        )
    )


def stop_delay_map(delays: DataFrame, region_stops: DataFrame) -> DataFrame:
    """Compute the row count and mean arrival delay per stop, with its name and coordinates from `region_stops`."""
    stop_stats = delays.groupBy("bpuic").agg(
        count("*").alias("n_rows"),
        F.round(avg("arr_delay_sec"), 1).alias("avg_delay_sec"),
    )
    return select_stations(deduplicate_stops(region_stops)).join(stop_stats, "bpuic")

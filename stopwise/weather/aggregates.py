"""Daily and hourly weather aggregates, at the grain used for joins with stop events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hour,
    lit,
    struct,
    try_divide,
    when,
)

from stopwise.defaults import RAIN_THRESHOLD_MM
from stopwise.functions.times import (
    HOUR,
    Period,
    floor_time,
    is_business_time,
    iso_weekday,
)
from stopwise.weather.observations import flatten

# Round precipitation sums before comparing, so floating-point error can't flag 0.05 + 0.05 mm as rain.
PRECIP_DECIMALS = 6


def is_rain(precip_mm: Column, threshold_mm: float = RAIN_THRESHOLD_MM) -> Column:
    """Return whether precipitation exceeds the threshold, or false if it is null."""
    return coalesce(F.round(precip_mm, PRECIP_DECIMALS) > threshold_mm, lit(False))


def _day_and_hour_columns() -> list[Column]:
    return [
        col("local_time").cast("date").alias("day"),
        hour("local_time").alias("hour"),
    ]


def hourly_precipitation(downloads: DataFrame, period: Period) -> DataFrame:
    """Compute `precip` per `site`, `day` and `hour`.

    Each observation reports the precipitation for its whole hour, so use the max rather than the sum.
    """
    return (
        flatten(downloads, ["precip_hrly"], period)
        .where(col("precip_hrly").isNotNull())
        .groupBy("site", *_day_and_hour_columns())
        .agg(F.max("precip_hrly").alias("precip"))
    )


def daily_precipitation(
    downloads: DataFrame, period: Period, threshold_mm: float = RAIN_THRESHOLD_MM
) -> DataFrame:
    """Compute business-hours precipitation and a rain flag per site and weekday date."""
    return (
        hourly_precipitation(downloads, period)
        .where(is_business_time(col("day"), col("hour")))
        .groupBy("site", "day", iso_weekday(col("day")).alias("dow"))
        .agg(F.round(F.sum("precip"), PRECIP_DECIMALS).alias("total_daily_precip"))
        .withColumn("rained", is_rain(col("total_daily_precip"), threshold_mm))
    )


def hourly_weather(
    downloads: DataFrame, period: Period, threshold_mm: float = RAIN_THRESHOLD_MM
) -> DataFrame:
    """Average precipitation, temperature and wind speed per site and business hour, dropping hours missing any."""
    return (
        flatten(downloads, ["precip_hrly", "temp", "wspd"], period)
        .select("*", *_day_and_hour_columns())
        .where(is_business_time(col("day"), col("hour")))
        .groupBy("site", "day", "hour", iso_weekday(col("day")).alias("dow"))
        .agg(
            avg("precip_hrly").alias("avg_precip"),
            avg("temp").alias("avg_temp"),
            avg("wspd").alias("avg_wspd"),
        )
        .dropna(subset=["avg_precip", "avg_temp", "avg_wspd"])
        .withColumn("rained", is_rain(col("avg_precip"), threshold_mm))
    )


def regional_weather(
    downloads: DataFrame, region_sites: DataFrame, period: Period
) -> DataFrame:
    """Compute mean measurements and the most frequent phrase per region and hour, for all 24 hours.

    Joining events to this result instead of to individual sites avoids join fan-out. Both the means
    and the mode are derived from per-phrase partial aggregates, so observations are scanned once.
    """
    measures = ("temp", "rh", "precip_hrly")
    phrase_totals = (
        flatten(downloads, [*measures, "wx_phrase"], period)
        .join(region_sites.select("site", "uuid").distinct(), "site")
        .groupBy(
            "uuid", floor_time(col("local_time"), HOUR).alias("hour_start"), "wx_phrase"
        )
        .agg(
            count("*").alias("votes"),
            *(F.sum(name).alias(f"{name}_sum") for name in measures),
            *(count(name).alias(f"{name}_count") for name in measures),
        )
    )
    phrase_sort_key = when(
        col("wx_phrase").isNotNull(), struct(-col("votes"), "wx_phrase")
    )
    return phrase_totals.groupBy("uuid", "hour_start").agg(
        *(
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in measures
        ),
        F.min(phrase_sort_key)["wx_phrase"].alias("wx_phrase"),
    )

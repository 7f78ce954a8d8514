"""Rank weather sites by precipitation and temperature."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, month, when

from stopwise.functions.times import DAY, HOUR, MINUTE, Period, floor_time, local_time
from stopwise.operators.ordered import (
    collapse_duplicates,
    with_lookback_columns,
    expand_duplicates,
)
from stopwise.operators.picking import top_n_overall, top_n_per_group
from stopwise.weather.aggregates import PRECIP_DECIMALS, hourly_precipitation
from stopwise.weather.observations import flatten
from stopwise.weather.stations import station_positions

# One minute less than three hours, so that an observation exactly three hours old is excluded.
SLIDING_WINDOW_SEC = 3 * HOUR - MINUTE


def rank_wettest_site_months(
    downloads: DataFrame, stations: DataFrame, period: Period, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` site-months by total precipitation, with their rank (`place`) and coordinates."""
    monthly_totals = (
        hourly_precipitation(downloads, period)
        .groupBy("site", month("day").alias("month"))
        .agg(F.round(F.sum("precip"), PRECIP_DECIMALS).alias("total_precip"))
    )
    wettest = top_n_overall(
        monthly_totals, [desc("total_precip"), "site", "month"], top_n
    )
    return wettest.join(station_positions(stations), "site", "left").select(
        "place", "site", "month", "total_precip", "lat", "lon"
    )


def extract_temperatures(downloads: DataFrame, period: Period) -> DataFrame:
    """Return each observation's `temp`, with its local time truncated to the hour as `hour_start`."""
    return flatten(downloads, ["temp"], period).select(
        "site",
        "valid_time_gmt",
        floor_time(col("local_time"), HOUR).alias("hour_start"),
        "temp",
    )


def with_sliding_mean(
    readings: DataFrame, window_sec: int = SLIDING_WINDOW_SEC
) -> DataFrame:
    """Add each site's mean temperature over the preceding `window_sec` to `extract_temperatures` rows."""

    def build_mean_column(time_window: WindowSpec) -> dict:
        frame = time_window.rangeBetween(-window_sec, Window.currentRow)
        weight = when(col("temp").isNotNull(), col("copies"))
        return {
            "avg_temp": F.sum(col("temp") * weight).over(frame)
            / F.sum(weight).over(frame)
        }

    deduped = collapse_duplicates(readings.select("site", "valid_time_gmt", "temp"))
    span = max(2 * DAY, window_sec)
    averaged = with_lookback_columns(
        deduped, ["site"], "valid_time_gmt", window_sec, build_mean_column, span
    )
    return expand_duplicates(averaged, ["valid_time_gmt"]).select(
        "site",
        "valid_time_gmt",
        floor_time(local_time(col("valid_time_gmt")), HOUR).alias("hour_start"),
        "temp",
        "avg_temp",
    )


def rank_warmest_per_hour(
    readings: DataFrame, value_col: str, rank_col: str, top_n: int = 5
) -> DataFrame:
    """Return each hour's `top_n` readings by `value_col`, including ties, with the rank in `rank_col`."""
    non_null = readings.where(col(value_col).isNotNull()).select(
        "hour_start", "site", "valid_time_gmt", value_col
    )
    return top_n_per_group(
        non_null, ["hour_start"], [desc(value_col)], top_n, rank_col, with_ties=True
    )

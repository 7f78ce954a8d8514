"""Delay expressions for stop events, and aggregations that depend only on the archive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, substring_index, trunc

from stopwise.defaults import LATE_AFTER_SEC
from stopwise.functions.ids import normalize_label
from stopwise.functions.times import seconds_between

# A run is one trip on one day. Its calls are sorted by these columns with nulls first, so the
# origin stop, which has no arrival time, comes first.
RUN_KEY = ("operating_day", "trip_id")
CALL_TIME_COLUMNS = ("arr_time", "arr_actual", "dep_time", "dep_actual")
CALL_SORT_COLUMNS = (*CALL_TIME_COLUMNS, "bpuic")

# Delay ranges in seconds. Values outside the plausible range are clock errors of an hour or a day.
# The risk range covers delays that can cause a missed connection.
PLAUSIBLE_DELAY_SEC = (-600, 7200)
RISK_DELAY_SEC = (0, 3600)


def arrival_delay() -> Column:
    """Return the arrival delay in seconds: negative if early, null if either time is missing."""
    return seconds_between(col("arr_time"), col("arr_actual"))


def departure_delay() -> Column:
    """Return the departure delay in seconds."""
    return seconds_between(col("dep_time"), col("dep_actual"))


def late_flag(delay_sec: Column) -> Column:
    """Return 1 if the delay exceeds five minutes, otherwise 0."""
    return (delay_sec > LATE_AFTER_SEC).cast("int")


def monthly_stops_by_mode(stop_events: DataFrame) -> DataFrame:
    """Count events per month and normalized transport mode."""
    raw_mode_counts = stop_events.groupBy(
        "product_id", trunc("operating_day", "month").alias("month_start")
    ).count()
    return (
        raw_mode_counts.groupBy(
            normalize_label(col("product_id")).alias("mode"), "month_start"
        )
        .agg(F.sum("count").alias("num_stops"))
        .where(col("mode") != "")
    )


def stop_rolling_delay(stop_events: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute each stop's daily mean delays and their rolling mean over the last `window_days` days with data.

    The window runs over daily aggregates, so busy stops don't skew its partitions.
    """
    rolling_window = (
        Window.partitionBy("bpuic")
        .orderBy("operating_day")
        .rowsBetween(1 - window_days, 0)
    )
    return (
        stop_events.where(col("bpuic").isNotNull())
        .groupBy("bpuic", "operating_day")
        .agg(
            avg(arrival_delay()).alias("daily_avg_arr"),
            avg(departure_delay()).alias("daily_avg_dep"),
        )
        .withColumn("roll_avg_arr", avg("daily_avg_arr").over(rolling_window))
        .withColumn("roll_avg_dep", avg("daily_avg_dep").over(rolling_window))
    )


def year_month(day: Column) -> Column:
    """Format a date as `YYYY-MM`."""
    return substring_index(day.cast("string"), "-", 2)


def line_monthly_delay(stop_events: DataFrame) -> DataFrame:
    """Compute mean delays and the event count per line and month."""
    return (
        stop_events.where(col("line_id").isNotNull())
        .groupBy("line_id", trunc("operating_day", "month").alias("year_month"))
        .agg(
            avg(arrival_delay()).alias("line_avg_arr"),
            avg(departure_delay()).alias("line_avg_dep"),
            count("*").alias("line_events"),
        )
        .withColumn("year_month", year_month(col("year_month")))
    )

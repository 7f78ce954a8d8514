"""Live table definitions. Means are stored with their sums and counts so they can be updated incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
)

from stopwise.delays.events import RUN_KEY, arrival_delay, departure_delay, late_flag
from stopwise.functions.times import HOUR, floor_time
from stopwise.sensors.series import SENSOR, SLOT_SEC, is_value
from stopwise.streaming.runner import Feed
from stopwise.weather.aggregates import is_rain
from stopwise.weather.observations import flatten

WEATHER_MEANS = {"precip_hrly": "avg_precip", "temp": "avg_temp", "wspd": "avg_wspd"}
WEATHER_TOTALS = tuple(
    f"{field}_{suffix}" for field in WEATHER_MEANS for suffix in ("sum", "count")
)


def _extract_weather_observations(downloads: DataFrame) -> DataFrame:
    return flatten(downloads, list(WEATHER_MEANS)).select(
        "site",
        floor_time(col("local_time"), HOUR).alias("hour_start"),
        lit(1).alias("observations"),
        *(col(field).alias(f"{field}_sum") for field in WEATHER_MEANS),
        *(
            col(field).isNotNull().cast("int").alias(f"{field}_count")
            for field in WEATHER_MEANS
        ),
    )


def _aggregate_hourly_weather(rows: DataFrame) -> DataFrame:
    means = {
        mean_col: try_divide(f"{field}_sum", f"{field}_count")
        for field, mean_col in WEATHER_MEANS.items()
    }
    return (
        rows.groupBy("site", "hour_start")
        .agg(*(F.sum(name).alias(name) for name in ("observations", *WEATHER_TOTALS)))
        .withColumns(means)
        .withColumn("rained", is_rain(col("avg_precip")))
    )


def _extract_co2_readings(readings: DataFrame) -> DataFrame:
    return readings.where(is_value(col("co2"))).select(
        "location_name",
        SENSOR,
        floor_time(col("measured_at"), SLOT_SEC).alias("slot"),
        lit(1).alias("readings"),
        col("co2").alias("co2_sum"),
    )


def _aggregate_co2_by_slot(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("location_name", SENSOR, "slot")
        .agg(F.sum("readings").alias("readings"), F.sum("co2_sum").alias("co2_sum"))
        .withColumn("co2", col("co2_sum") / col("readings"))
    )


def complete_arrivals(stop_events: DataFrame) -> DataFrame:
    """Select the run key, station, and scheduled and actual arrival times, dropping rows with any null."""
    return stop_events.select(*RUN_KEY, "bpuic", "arr_time", "arr_actual").dropna()


def _aggregate_delays_by_stop_day(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("bpuic", "operating_day").agg(
        count("*").alias("arrivals"),
        F.sum(late_flag(arrival_delay())).alias("late_arrivals"),
        avg(arrival_delay()).alias("avg_delay_sec"),
    )


def _extract_trip_updates(stop_events: DataFrame) -> DataFrame:
    has_departed = col("dep_time").isNotNull() & col("dep_actual").isNotNull()
    return stop_events.select(
        *RUN_KEY,
        "bpuic",
        when(has_departed, col("dep_actual"))
        .otherwise(col("arr_actual"))
        .alias("seen_at"),
        coalesce(departure_delay(), arrival_delay()).alias("delay_sec"),
    ).dropna()


def _get_latest_trip_updates(sightings: DataFrame) -> DataFrame:
    return (
        sightings.groupBy(*RUN_KEY)
        .agg(F.max(struct("seen_at", "bpuic", "delay_sec")).alias("latest"))
        .select(*RUN_KEY, "latest.bpuic", "latest.seen_at", "latest.delay_sec")
    )


HOURLY_WEATHER = Feed(
    name="live_hourly_weather",
    source="weather_history",
    moment="hour_start",
    contribute=_extract_weather_observations,
    combine=_aggregate_hourly_weather,
)
CO2_HALF_HOURS = Feed(
    name="live_co2_half_hours",
    source="co2_readings",
    moment="slot",
    contribute=_extract_co2_readings,
    combine=_aggregate_co2_by_slot,
)
# Re-sent events can only be deduplicated against the original rows, so distinct arrivals are stored.
STOP_DAY_DELAYS = Feed(
    name="live_stop_day_delays",
    source="stop_events",
    moment="operating_day",
    contribute=complete_arrivals,
    combine=lambda arrivals: arrivals.distinct(),
    summarise=_aggregate_delays_by_stop_day,
)
TRIP_STATUS = Feed(
    name="live_trip_status",
    source="stop_events",
    moment="operating_day",
    contribute=_extract_trip_updates,
    combine=_get_latest_trip_updates,
)

"""Build training data by enriching stop events and calls with delay history and regional weather."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hour,
    lit,
    struct,
)

from stopwise.delays import events
from stopwise.delays.recent import LATE_RATE_ROWS
from stopwise.functions.times import HOUR, floor_time
from stopwise.network.stops import select_stations
from stopwise.operators.joins import join_splittable
from stopwise.operators.ordered import (
    ROWS_PER_BUCKET,
    with_lookback_columns,
    with_row_number,
)

# Neutral values used to impute missing weather observations.
WEATHER_DEFAULTS = {
    "temp": 15.0,
    "rh": 50.0,
    "precip_hrly": 0.0,
    "wx_phrase": "Unknown",
}

HISTORY_FEATURES = (
    "roll_avg_arr",
    "roll_avg_dep",
    "line_avg_arr",
    "line_avg_dep",
    "line_events",
)

MAX_CALL_DELAY_SEC = 8 * HOUR


def with_regional_weather(
    df: DataFrame, timestamp: Column, region_stops: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add the weather at `timestamp` for the region of each row's `bpuic`, preserving the row count.

    A stop in multiple regions is assigned to the one with the smallest uuid.
    """
    stop_regions = (
        select_stations(region_stops).groupBy("bpuic").agg(F.min("uuid").alias("uuid"))
    )
    keyed = join_splittable(df, stop_regions, ["bpuic"], "left").withColumn(
        "hour_start", floor_time(timestamp, HOUR)
    )
    joined = join_splittable(keyed, weather, ["uuid", "hour_start"], "left")
    return joined.fillna(WEATHER_DEFAULTS).select(*df.columns, *WEATHER_DEFAULTS)


def event_history_features(
    stop_events: DataFrame, region_stops: DataFrame, weather: DataFrame
) -> DataFrame:
    """Label each stop event with its arrival delay and add rolling stop, monthly line and weather features."""
    passthrough_columns = ("operating_day", "trip_id", "line_id", "bpuic", "arr_time")
    labelled = stop_events.select(
        *passthrough_columns, "arr_actual", events.arrival_delay().alias("label")
    )
    # The averages compress poorly, so join them last to minimize the shuffles they go through.
    return (
        with_regional_weather(labelled, col("arr_actual"), region_stops, weather)
        .withColumn("year_month", events.year_month(col("operating_day")))
        .join(events.line_monthly_delay(stop_events), ["line_id", "year_month"], "left")
        .join(
            events.stop_rolling_delay(stop_events), ["bpuic", "operating_day"], "left"
        )
        .fillna(0, subset=list(HISTORY_FEATURES))
        .select(*passthrough_columns, "label", *HISTORY_FEATURES, *WEATHER_DEFAULTS)
    )


def trip_delay_features(
    runs: DataFrame, region_stops: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return each call with the larger of its arrival and departure delays, recent late rate and weather.

    The late rate covers previous runs of the same trip at the same stop, and the weather is taken
    at the start of the run. Both are known before departure, which avoids data leakage.
    """

    def get_delay(event_type: str) -> Column:
        return coalesce(
            col(f"{event_type}_actual_rel") - col(f"{event_type}_time_rel"), lit(0)
        )

    def build_history_columns(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(-LATE_RATE_ROWS, -1)
        return {
            "hist_obs": count("late").over(lookback_window).cast("int"),
            "hist_rate": coalesce(avg("late").over(lookback_window), lit(0.0)),
        }

    calls = (
        runs.withColumn("delay_sec", greatest(get_delay("arr"), get_delay("dep")))
        .where(col("bpuic").isNotNull() & (col("delay_sec") <= MAX_CALL_DELAY_SEC))
        .withColumn("late", events.late_flag(col("delay_sec")))
    )
    partition_keys = ["trip_id", "bpuic"]
    bucket = struct("operating_day", floor(col("sequence") / ROWS_PER_BUCKET))
    numbered = with_row_number(calls, partition_keys, ["sequence"], bucket)
    with_history = with_lookback_columns(
        numbered, partition_keys, "position", LATE_RATE_ROWS, build_history_columns
    )
    return with_regional_weather(
        with_history, col("start_time"), region_stops, weather
    ).select(
        *events.RUN_KEY,
        "sequence",
        "bpuic",
        "delay_sec",
        "late",
        "hist_obs",
        "hist_rate",
        hour("start_time").alias("hour"),
        *WEATHER_DEFAULTS,
    )

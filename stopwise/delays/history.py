"""Regional delay history joined with observations from each region's weather stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, row_number, struct

from stopwise.delays.events import CALL_TIME_COLUMNS, arrival_delay, departure_delay
from stopwise.functions.times import Period, clock_text, is_business_time, iso_weekday
from stopwise.network.stops import select_stations
from stopwise.operators.joins import join_splittable
from stopwise.weather.site_groups import SiteGroups, station_sites

_EVENT_COLUMNS = ("trip_id", "bpuic", "stop_name", "product_id", *CALL_TIME_COLUMNS)


def filter_business_hour_events(stop_events: DataFrame, period: Period) -> DataFrame:
    """Return business-hour events in `period`, dropping rows with nulls but keeping duplicates."""
    day = col("operating_day")
    filtered = stop_events.where(
        period.holds(day) & is_business_time(day, hour("arr_time"))
    )
    return filtered.select(day, *_EVENT_COLUMNS).dropna()


def _select_delay_columns(events: DataFrame, *weather_columns: str) -> DataFrame:
    day = col("operating_day")
    delays = arrival_delay().alias("arr_delay_sec"), departure_delay().alias(
        "dep_delay_sec"
    )
    return events.select(
        day,
        iso_weekday(day).alias("dow"),
        *_EVENT_COLUMNS,
        *delays,
        "site",
        *weather_columns
    )


def delays_by_site(
    stop_events: DataFrame,
    region_stops: DataFrame,
    region_stations: DataFrame,
    period: Period,
) -> DataFrame:
    """Return delays for complete business-hour events, one row per event and weather site in its region.

    Events are filtered to the regions and deduplicated before the site join fans them out. All
    later joins are on unique keys, so the result doesn't need to be deduplicated again.
    """
    events = filter_business_hour_events(stop_events, period).join(
        select_stations(region_stops), "bpuic", "left_semi"
    )
    return _select_delay_columns(
        events.distinct().join(station_sites(region_stops, region_stations), "bpuic")
    )


def with_daily_weather(
    site_delays: DataFrame, daily_precipitation: DataFrame
) -> DataFrame:
    """Add daily precipitation to `delays_by_site` rows, dropping those with no reading for their site and day."""
    weather_columns = ("total_daily_precip", "rained")
    weather = daily_precipitation.select(
        "site", col("day").alias("operating_day"), *weather_columns
    )
    joined = site_delays.join(weather, ["site", "operating_day"])
    return joined.select(*site_delays.columns, *weather_columns)


def with_hourly_weather(
    events: DataFrame, groups: SiteGroups, hourly_weather: DataFrame
) -> DataFrame:
    """Deduplicate `filter_business_hour_events` output and add delays and weather for the planned hour.

    Returns one row per event and reporting site. Deduplication and the join share a single shuffle of the events.
    """
    weather_columns = ("avg_wspd", "avg_temp", "avg_precip", "rained")
    join_keys = ["site_group", "operating_day", "hour"]
    weather = hourly_weather.select(
        "site", col("day").alias("operating_day"), "hour", *weather_columns
    )
    keyed = events.join(groups.stations, "bpuic").withColumn("hour", hour("arr_time"))
    joined = (
        keyed.repartition(*join_keys)
        .distinct()
        .join(weather.join(groups.sites, "site"), join_keys)
    )
    return _select_delay_columns(joined, *weather_columns)


def with_coordinates(delays: DataFrame, region_stops: DataFrame) -> DataFrame:
    """Add `stop_lat` and `stop_lon` without duplicating rows for stops in multiple regions."""
    coordinates = (
        select_stations(region_stops).select("bpuic", "stop_lat", "stop_lon").distinct()
    )
    return join_splittable(delays, coordinates, ["bpuic"]).select(
        *delays.columns, "stop_lat", "stop_lon"
    )


def schedule_from_history(delays: DataFrame) -> DataFrame:
    """Reconstruct each recorded trip's planned calls per weekday, keyed by the archive's trip ids.

    The archive and the timetable share no trip ids, so this is the only schedule that recorded
    runs can be compared with. One call is kept per planned arrival time.
    """
    call = struct(clock_text(col("dep_time")).alias("departure"), "bpuic", "stop_name")
    trip_window = Window.partitionBy("trip_id", "dow").orderBy("arrival")
    return (
        delays.select("trip_id", "dow", "arr_time", "dep_time", "bpuic", "stop_name")
        .distinct()
        .groupBy("trip_id", "dow", clock_text(col("arr_time")).alias("arrival"))
        .agg(F.min(call).alias("call"))
        .select(
            "trip_id",
            "dow",
            row_number().over(trip_window).alias("stop_sequence"),
            "call.bpuic",
            "call.stop_name",
            "arrival",
            "call.departure",
        )
    )

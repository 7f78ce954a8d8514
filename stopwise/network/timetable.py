"""Planned calls at the regions' stops, with times in seconds since the start of the service day."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    floor,
    greatest,
    lag,
    lit,
    posexplode,
)

from stopwise.functions.times import (
    BUSINESS_DAY_NAMES,
    BUSINESS_HOURS,
    MINUTE,
    WEEKDAY_NAMES,
    Period,
    clock_seconds,
    service_hour,
)
from stopwise.operators.ordered import with_lookback_columns, with_row_number

CALL_COLUMNS = ("trip_id", "stop_id", "stop_sequence", "arrival_sec", "departure_sec")


def runs_on(dow: int) -> Column:
    """Return the service flag column for a day of the week (1 = Monday)."""
    if not 1 <= dow <= len(WEEKDAY_NAMES):
        raise ValueError(f"{dow} is not a weekday from 1 to 7")
    return col(WEEKDAY_NAMES[dow - 1])


def get_planned_calls(
    stop_times: DataFrame, stops: DataFrame, pub_period: Period
) -> DataFrame:
    """Return the calls at `stops` published in `pub_period`. Malformed times become null."""
    return (
        stop_times.where(pub_period.holds(col("pub_date")))
        .join(stops, "stop_id", "left_semi")
        .withColumn("arrival_sec", clock_seconds(col("arrival_time")))
        .withColumn("departure_sec", clock_seconds(col("departure_time")))
        .select(*CALL_COLUMNS)
    )


def get_trip_services(
    trips: DataFrame, calendar: DataFrame, pub_period: Period
) -> DataFrame:
    """Return each trip's route and weekday flags, joined across all publications in `pub_period`."""
    is_in_period = pub_period.holds(col("pub_date"))
    services = (
        calendar.where(is_in_period).select("service_id", *WEEKDAY_NAMES).distinct()
    )
    return (
        trips.where(is_in_period)
        .join(services, "service_id")
        .select("route_id", "trip_id", *WEEKDAY_NAMES)
    )


def join_calls_with_weekdays(calls: DataFrame, services: DataFrame) -> DataFrame:
    """Join each distinct call to every distinct set of weekday flags for its trip."""
    weekday_flags = services.select("trip_id", *WEEKDAY_NAMES).distinct()
    return calls.distinct().join(weekday_flags, "trip_id")


def get_daytime_calls(
    calls: DataFrame, services: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return the distinct business-hours calls with their route, stop name and Monday to Friday flags."""
    weekday_flags = services.groupBy("trip_id", "route_id").agg(
        *(bool_or(day).alias(day) for day in BUSINESS_DAY_NAMES)
    )
    return (
        calls.where(service_hour(col("arrival_sec")).between(*BUSINESS_HOURS))
        .distinct()
        .join(weekday_flags, "trip_id")
        .join(stops.select("stop_id", "stop_name").distinct(), "stop_id")
    )


def weekday_schedule(flagged_calls: DataFrame) -> DataFrame:
    """Explode each row from `get_daytime_calls` into one row per weekday on which it runs."""
    return (
        flagged_calls.select(
            "*", posexplode(array(*BUSINESS_DAY_NAMES)).alias("day", "runs")
        )
        .where("runs")
        .select(
            "route_id",
            "trip_id",
            (col("day") + 1).alias("dow"),
            "stop_sequence",
            "stop_id",
            "stop_name",
            "arrival_sec",
            "departure_sec",
        )
    )


def deduplicate_trips(calls: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in `trip_id`, keeping the smallest id."""
    dedup_columns = [name for name in calls.columns if name != "trip_id"]
    return (
        calls.groupBy(*dedup_columns)
        .agg(F.min("trip_id").alias("trip_id"))
        .select(*calls.columns)
    )


def window_timetable(
    week_calls: DataFrame, dow: int, start_sec: int, end_sec: int
) -> DataFrame:
    """Return the deduplicated calls on `dow` that depart after `start_sec` and arrive before `end_sec`."""
    is_in_window = (col("departure_sec") > start_sec) & (col("arrival_sec") < end_sec)
    return deduplicate_trips(week_calls.where(runs_on(dow) & is_in_window))


def transfer_waits(week_calls: DataFrame, dow: int) -> DataFrame:
    """Compute the wait between one trip's arrival and the next trip's departure at each stop."""

    def get_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "from_trip": lag("trip_id").over(window),
            "arrival_sec": lag("arrival_sec").over(window),
        }

    calls = week_calls.where(runs_on(dow)).select(*CALL_COLUMNS).dropna().distinct()
    numbered_calls = with_row_number(
        calls,
        keys=["stop_id"],
        order=["departure_sec", "arrival_sec", "trip_id", "stop_sequence"],
        stretch=floor(col("departure_sec") / MINUTE),
    )
    return (
        with_lookback_columns(
            numbered_calls, ["stop_id"], "position", 1, get_lag_columns
        )
        .where(col("from_trip") != col("trip_id"))
        .select(
            "stop_id",
            "position",
            "from_trip",
            col("trip_id").alias("to_trip"),
            "arrival_sec",
            "departure_sec",
            greatest(col("departure_sec") - col("arrival_sec"), lit(0)).alias(
                "wait_sec"
            ),
        )
    )

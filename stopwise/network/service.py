"""Timetable service levels: each route's service by date, and gaps in the planner's rides."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    flatten,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    unix_date,
    weekday,
    when,
)

from stopwise.functions.times import WEEKDAY_NAMES, Period, clock_seconds, service_hour
from stopwise.network import weekdays
from stopwise.operators.spreading import repartition_by_keys
from stopwise.sources import scratch

LINK_KEY = ["route_id", "dow", "from_stop", "to_stop"]


def get_service_spans(
    trips: DataFrame, calendar: DataFrame, period: Period
) -> DataFrame:
    """Return each service's weekdays and `first` and `last` date in `period` while its publication is current."""
    # An unpartitioned window is safe here: there is only one row per publication date.
    next_pub_date = lead("pub_date").over(Window.orderBy("pub_date"))
    validity_ranges = (
        trips.select("pub_date")
        .distinct()
        .withColumn("until", date_sub(next_pub_date, 1))
    )
    first_date = greatest("pub_date", "start_date", lit(period.first))
    last_date = least("until", "end_date", lit(period.last))
    return (
        calendar.distinct()
        .join(validity_ranges, "pub_date")
        .where(first_date <= last_date)
        .select(
            "pub_date",
            "service_id",
            *WEEKDAY_NAMES,
            first_date.alias("first"),
            last_date.alias("last"),
        )
    )


def _explode_service_dates(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per `service_date` on which its service runs."""
    return (
        spans.withColumn(
            "day", explode(sequence(unix_date("first"), unix_date("last")))
        )
        .withColumn("service_date", date_from_unix_date("day"))
        .where(array(*WEEKDAY_NAMES)[weekday("service_date")])
    )


def service_by_date(
    stop_times: DataFrame, trips: DataFrame, calendar: DataFrame, period: Period
) -> DataFrame:
    """Return the trip count, call count, first departure and last arrival per date and route.

    Trips are pre-aggregated per service before exploding by date. Trips without calls are counted, malformed
    times are ignored, and times from 24:00 on belong to the date on which their service began.
    """
    time_aggs = {
        "first_departure_sec": (F.min, "departure_time"),
        "last_arrival_sec": (F.max, "arrival_time"),
    }
    per_trip = stop_times.groupBy("pub_date", "trip_id").agg(
        count_distinct("stop_sequence").alias("n_calls"),
        *(
            agg_fn(clock_seconds(col(time_col))).alias(name)
            for name, (agg_fn, time_col) in time_aggs.items()
        ),
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("n_trips", "n_calls")]
    agg_exprs += [agg_fn(name).alias(name) for name, (agg_fn, _) in time_aggs.items()]
    per_service = (
        trips.select("pub_date", "trip_id", "route_id", "service_id")
        .distinct()
        .join(per_trip, ["pub_date", "trip_id"], "left")
        .withColumns({"n_trips": lit(1), "n_calls": coalesce("n_calls", lit(0))})
        .groupBy("pub_date", "route_id", "service_id")
        .agg(*agg_exprs)
    )
    # Explode dates after the join: Spark estimates exploded data at its input size and would broadcast it.
    spans = per_service.join(
        get_service_spans(trips, calendar, period).hint("merge"),
        ["pub_date", "service_id"],
    )
    daily_services = _explode_service_dates(
        repartition_by_keys(spans, "route_id", "pub_date")
    )
    return daily_services.groupBy("service_date", "route_id", "pub_date").agg(
        *agg_exprs
    )


def find_timetable_gaps(rides: DataFrame) -> DataFrame:
    """Report service frequency, gaps and trips that end mid-route for each link in a materialized rides table.

    Hours are counted from the link's first ride to its last. A ride ends if its vehicle never leaves the
    arrival stop. Ending trips are listed only if another ride continues, since all trips end at a terminus.
    """
    arrival_sec = col("arrival_sec")
    hour = col("hour")
    ending_trips = col("ending_trips")
    sum_exprs = [F.sum(name).alias(name) for name in ("rides", "ending_rides")]
    longest_gap = F.max("longest_gap_sec").alias("longest_gap_sec")
    empty_hours = (F.max(hour) - F.min(hour) + 1 - count("*")).cast("int")
    ending_trip_ids = sort_array(array_distinct(flatten(collect_list(ending_trips))))
    has_continuing_rides = F.sum("ending_rides") < F.sum("rides")
    return (
        _with_trip_endings(rides)
        .withColumn(
            "longest_gap_sec",
            arrival_sec
            - lag(arrival_sec).over(Window.partitionBy(LINK_KEY).orderBy(arrival_sec)),
        )
        .groupBy(*LINK_KEY, service_hour(arrival_sec).alias("hour"))
        .agg(*sum_exprs, longest_gap, collect_set("ending_trip").alias("ending_trips"))
        .groupBy(LINK_KEY)
        .agg(
            sum_exprs[0],
            when(empty_hours > 0, 0).otherwise(F.min("rides")).alias("least_per_hour"),
            F.max("rides").alias("most_per_hour"),
            empty_hours.alias("empty_hours"),
            longest_gap,
            sum_exprs[1],
            when(has_continuing_rides, ending_trip_ids)
            .otherwise(array())
            .alias("vanishing_trip_ids"),
        )
    )


def _with_trip_endings(rides: DataFrame) -> DataFrame:
    """Return each distinct ride with its `rides` and `ending_rides` counts, and its `ending_trip` if it ends.

    Weekdays are pivoted into one row per ride for the shuffles, and exploded again only after
    repartitioning by link. The result stays partitioned by link.
    """
    vehicle_key = ["trip_id", "instance"]
    arrival_sec = col("arrival_sec")
    link_cols = [name for name in LINK_KEY if name != "dow"]
    day_filters = {
        name: col("dow") == dow for dow, name in enumerate(WEEKDAY_NAMES, start=1)
    }
    day_counts = (
        count_if(condition).alias(day) for day, condition in day_filters.items()
    )
    pivoted_df = scratch.materialize(
        rides.groupBy(*link_cols, *vehicle_key, arrival_sec).agg(*day_counts), "rides"
    )
    onward_df = pivoted_df.groupBy(*vehicle_key, col("from_stop").alias("to_stop")).agg(
        *(
            F.max(when(col(day) > 0, arrival_sec)).alias(f"{day}_onward")
            for day in day_filters
        )
    )
    onward_mask = sum(
        when(col(f"{day}_onward") >= arrival_sec, 1 << i).otherwise(0)
        for i, day in enumerate(day_filters)
    )
    joined_df = pivoted_df.join(onward_df, [*vehicle_key, "to_stop"], "left")
    joined_df = repartition_by_keys(
        joined_df.select(
            *link_cols,
            "trip_id",
            arrival_sec,
            *day_filters,
            onward_mask.alias("weekdays"),
        ),
        *link_cols,
    )

    dow = col("day") + 1
    is_trip_end = ~weekdays.includes_day(dow)
    return (
        joined_df.select("*", posexplode(array(*day_filters)).alias("day", "rides"))
        .where("rides > 0")
        .select(
            *link_cols,
            dow.alias("dow"),
            arrival_sec,
            "rides",
            when(is_trip_end, col("rides")).otherwise(0).alias("ending_rides"),
            when(is_trip_end, col("trip_id")).alias("ending_trip"),
        )
    )

"""Match archive trips to timetable trips by their planned calls, since the sources use unrelated ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    rank,
    sort_array,
    struct,
    when,
)

from stopwise.functions.ids import strip_platform_suffix
from stopwise.functions.times import clock_seconds, seconds_between
from stopwise.operators.joins import join_splittable
from stopwise.sources import scratch


def link_trips(stop_events: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return each archive trip with its number of `calls` and the most similar `timetable_trip_ids`.

    A trip is represented as a set of (station, planned time) pairs, collected across all days for the archive
    and per publication for the timetable. `similarity` is the Jaccard index of two sets that share at least
    two calls. If no timetable trip qualifies, `similarity` is null and `timetable_trip_ids` is empty.
    """
    midnight = col("operating_day").cast("timestamp_ntz")
    archive_calls = _get_distinct_calls(
        stop_events,
        col("trip_id"),
        col("bpuic").cast("string"),
        seconds_between(midnight, coalesce("dep_time", "arr_time")),
    )
    timetable_calls = _get_distinct_calls(
        stop_times,
        struct("pub_date", "trip_id").alias("published"),
        strip_platform_suffix(col("stop_id")),
        coalesce(
            clock_seconds(col("departure_time")), clock_seconds(col("arrival_time"))
        ),
    )
    archive_counts = archive_calls.groupBy("trip_id").agg(
        count("call").cast("int").alias("calls")
    )
    timetable_counts = timetable_calls.groupBy("published").agg(
        count("call").alias("published_calls")
    )

    shared_count = col("shared")
    best_matches = (
        _find_overlapping_trips(archive_calls, timetable_calls)
        .transform(join_splittable, timetable_counts, ["published"])
        .transform(join_splittable, archive_counts, ["trip_id"])
        .withColumn(
            "similarity",
            shared_count / (col("calls") + col("published_calls") - shared_count),
        )
        .withColumn(
            "place",
            rank().over(Window.partitionBy("trip_id").orderBy(desc("similarity"))),
        )
        .where(col("place") == 1)
        .groupBy("trip_id", "similarity")
        .agg(sort_array(collect_set("published.trip_id")).alias("linked"))
    )
    return archive_counts.join(best_matches, "trip_id", "left").select(
        "trip_id",
        "calls",
        "similarity",
        coalesce("linked", array()).alias("timetable_trip_ids"),
    )


def _get_distinct_calls(
    df: DataFrame, trip_key: Column, station: Column, planned_sec: Column
) -> DataFrame:
    """Return each trip's distinct calls. Rows missing a station or time collapse into one null `call`."""
    call = struct(station.alias("station"), planned_sec.cast("long").alias("second"))
    call_or_null = when(station.isNotNull() & planned_sec.isNotNull(), call)
    return scratch.materialize(
        df.select(trip_key, call_or_null.alias("call")).distinct(), "trip-calls"
    )


def _find_overlapping_trips(
    archive_calls: DataFrame, timetable_calls: DataFrame
) -> DataFrame:
    """Return the (`trip_id`, `published`) pairs with at least two `shared` calls.

    Joining on all calls would blow up on hot keys, such as trips leaving the central station in the same
    second. Prefix filtering limits this: calls are ordered by the number of pairs they would produce, and
    each trip's busiest call is excluded from the join. Only a pair's last shared call in that order can be
    the busiest of either trip, so the pair is still found, and the excluded call is looked up afterwards.
    """
    pair_counts = (
        archive_calls.groupBy("call")
        .agg(count("*").alias("in_archive"))
        .join(timetable_calls.groupBy("call").count(), "call")
        .select("call", (col("in_archive") * col("count")).alias("pairs"))
    )
    pair_counts = scratch.materialize(pair_counts, "call-traffic")
    candidates = (
        _prefix_filter_calls(archive_calls, "trip_id", pair_counts, "recorded_busiest")
        .join(
            _prefix_filter_calls(
                timetable_calls, "published", pair_counts, "published_busiest"
            ),
            "call",
        )
        .groupBy("trip_id", "published", "recorded_busiest", "published_busiest")
        .count()
    )
    timetable_lookup = timetable_calls.toDF("published", "recorded_busiest").withColumn(
        "in_timetable", lit(1)
    )
    archive_lookup = archive_calls.toDF("trip_id", "published_busiest").withColumn(
        "in_archive", lit(1)
    )
    shared_count = col("count") + coalesce("in_timetable", "in_archive", lit(0))
    return (
        candidates.join(timetable_lookup, ["published", "recorded_busiest"], "left")
        .join(archive_lookup, ["trip_id", "published_busiest"], "left")
        .select("trip_id", "published", shared_count.alias("shared"))
        .where(col("shared") >= 2)
    )


def _prefix_filter_calls(
    calls: DataFrame, trip_key: str, pair_counts: DataFrame, busiest_column: str
) -> DataFrame:
    """Return the calls present in both sources, moving each trip's busiest call into `busiest_column`."""
    common_calls = calls.join(pair_counts, "call")
    busiest_calls = common_calls.groupBy(trip_key).agg(
        F.max(struct("pairs", "call"))["call"].alias(busiest_column)
    )
    return join_splittable(common_calls.drop("pairs"), busiest_calls, [trip_key]).where(
        col("call") != col(busiest_column)
    )

"""Stop-by-stop trajectories of recorded runs, and day-to-day consistency checks on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    first,
    floor,
    lit,
    min_by,
    percentile,
    pmod,
    size,
    sort_array,
    unix_date,
)

from stopwise.delays.events import CALL_SORT_COLUMNS, CALL_TIME_COLUMNS, RUN_KEY
from stopwise.functions.ids import normalize_label
from stopwise.functions.times import MINUTE, Period, seconds_between
from stopwise.operators.joins import join_splittable
from stopwise.operators.ordered import collapse_duplicates, expand_duplicates

FREQUENT_TRIP_MIN_DAYS = 200

_DAYS_PER_WORD = 64

_SPREAD_QUANTILES = {
    "least_min": 0.0,
    "q1_min": 0.25,
    "median_min": 0.5,
    "q3_min": 0.75,
    "most_min": 1.0,
}


def frequent_trips(
    stop_events: DataFrame,
    stops: DataFrame,
    period: Period,
    min_days: int = FREQUENT_TRIP_MIN_DAYS,
    operators: Sequence[str] | None = None,
) -> DataFrame:
    """Return the trips that served any of `stops`, matched by name, on at least `min_days` days.

    No task has to buffer events: the shuffle hash join streams them unsorted against the stop names, and
    each trip's distinct days are aggregated into a few 64-bit bitmaps.
    """
    operator = col("operator_abrv")
    day = unix_date("operating_day")
    day_bit = call_function("shiftleft", lit(1).cast("long"), pmod(day, _DAYS_PER_WORD))
    normalized_name = normalize_label(col("stop_name")).alias("name")
    return (
        stop_events.where(period.holds(col("operating_day")))
        .where(
            operator.isNotNull()
            if operators is None
            else operator.isin(list(operators))
        )
        .select(operator, *RUN_KEY, normalized_name)
        .join(stops.select(normalized_name).hint("shuffle_hash"), "name", "left_semi")
        .groupBy(operator, "trip_id", floor(day / _DAYS_PER_WORD))
        .agg(bit_or(day_bit).alias("days"))
        .groupBy(operator, "trip_id")
        .agg(F.sum(bit_count("days")).cast("int").alias("active_days"))
        .where(col("active_days") >= min_days)
    )


def circuit_events(
    stop_events: DataFrame, trips: DataFrame, period: Period
) -> DataFrame:
    """Return the planned, completed events in `period` of every vehicle duty that ever included one of `trips`."""
    circuits = (
        stop_events.join(trips, "trip_id", "left_semi").select("circuit_id").distinct()
    )
    regular_events = stop_events.where(
        period.holds(col("operating_day")) & ~col("unplanned") & ~col("failed")
    )
    matched_events = join_splittable(
        regular_events, circuits, ["circuit_id"], "left_semi"
    )
    return matched_events.select(*RUN_KEY, "circuit_id", *CALL_SORT_COLUMNS)


def trajectories(events: DataFrame) -> DataFrame:
    """Assign sequence numbers to each run's events and convert times to seconds since its first scheduled departure.

    Duplicate rows are collapsed for the window computation, then restored with consecutive sequence numbers.
    """
    run_window = Window.partitionBy(*RUN_KEY).orderBy(*CALL_SORT_COLUMNS)
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    distinct_events = collapse_duplicates(
        events.select(*RUN_KEY, *CALL_SORT_COLUMNS)
    ).withColumns(
        {
            "rows_before": F.sum("copies").over(run_window) - col("copies"),
            "start_time": first("dep_time", ignorenulls=True).over(full_run_window),
        }
    )
    start_time = col("start_time")
    return expand_duplicates(distinct_events, RUN_KEY).select(
        *RUN_KEY,
        (col("rows_before") + col("copy")).cast("int").alias("sequence"),
        "bpuic",
        start_time,
        *(
            seconds_between(start_time, col(name)).alias(f"{name}_rel")
            for name in CALL_TIME_COLUMNS
        ),
    )


def stop_order_audit(runs: DataFrame) -> DataFrame:
    """List the distinct sequence numbers per trip and stop; more than one suggests invalid trajectories."""
    return (
        runs.where(col("bpuic").isNotNull())
        .groupBy("trip_id", "bpuic")
        .agg(sort_array(collect_set("sequence")).alias("sequences"))
        .withColumn("consistent", size("sequences") == 1)
    )


def length_audit(runs: DataFrame) -> DataFrame:
    """Count runs per trip and number of stops."""
    return (
        runs.groupBy(*RUN_KEY)
        .agg(F.max("sequence").alias("num_stops"))
        .groupBy("trip_id", "num_stops")
        .agg(count("*").alias("freq"))
    )


def travel_time_spread(runs: DataFrame) -> DataFrame:
    """Compute exact quartiles, per trip and sequence number, of the minutes since each run's first recorded arrival.

    Each group has at most one value per day, which keeps the exact percentile cheap.
    """
    arrivals = runs.where(col("arr_actual_rel").isNotNull())
    first_arrivals = arrivals.groupBy(*RUN_KEY).agg(
        min_by("arr_actual_rel", "sequence").alias("first_rel")
    )
    elapsed_minutes = (col("arr_actual_rel") - col("first_rel")) / MINUTE
    quantiles = percentile(elapsed_minutes, list(_SPREAD_QUANTILES.values()))
    return (
        join_splittable(arrivals, first_arrivals, RUN_KEY)
        .groupBy("trip_id", "sequence")
        .agg(
            count("*").alias("runs"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_SPREAD_QUANTILES)
            ),
        )
    )

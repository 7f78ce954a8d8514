"""Transfer success probabilities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from stopwise.functions.stats import normal_cdf
from stopwise.network import weekdays
from stopwise.network.rides import RIDE_KEY
from stopwise.operators.joins import join_splittable
from stopwise.operators.spreading import repartition_by_keys
from stopwise.routing.graph import hour_slot, with_risk

# Time needed to transfer between vehicles at the same stop.
TRANSFER_TIME_SEC = 120

# At this z-score magnitude, the normal CDF is exactly 0 or 1 in double precision.
_MAX_Z_SCORE = 40.0


def slack_z_score(slack_sec: Column, risk_sec: Column, std_sec: Column) -> Column:
    """Return the number of standard deviations by which the slack exceeds the expected delay.

    Its `normal_cdf` is the probability that the delay does not exceed the slack. With zero variance or
    zero slack, the outcome is deterministic and depends only on whether the slack covers the expected delay.
    """
    deterministic_z = when(slack_sec >= risk_sec, _MAX_Z_SCORE).otherwise(-_MAX_Z_SCORE)
    return when((std_sec == 0) | (slack_sec == 0), deterministic_z).otherwise(
        try_divide(slack_sec - risk_sec, std_sec)
    )


def transfer_confidence(
    rides: DataFrame, risk: DataFrame, transfer_sec: int = TRANSFER_TIME_SEC
) -> DataFrame:
    """Compute each ride's slack and transfer probability for the next departure on another line."""
    ready_sec = col("arrival_sec") + transfer_sec
    arrivals_df = rides.select(
        *RIDE_KEY, col("to_stop").alias("stop"), hour_slot(ready_sec).alias("slot")
    )
    next_is_same_line = col("next_line").eqNullSafe(col("route_id"))
    connection_sec = when(next_is_same_line, col("other_sec")).otherwise(
        col("next_sec")
    )
    z_score_inputs = [col(name) for name in ("slack_sec", "risk_sec", "std_sec")]
    connections_df = (
        join_splittable(
            arrivals_df, _build_departure_board(rides).hint("merge"), ["stop", "slot"]
        )
        .where(weekdays.includes_day(col("dow")))
        .where(
            (ready_sec <= col("next_sec"))
            & coalesce(ready_sec > col("previous_sec"), lit(True))
        )
        .select(*RIDE_KEY, (connection_sec - ready_sec).alias("slack_sec"))
        .where(col("slack_sec").isNotNull())
    )
    return (
        with_risk(connections_df, risk)
        .withColumn("margin", slack_z_score(*z_score_inputs))
        .select(
            *RIDE_KEY, *z_score_inputs, normal_cdf(col("margin")).alias("confidence")
        )
    )


def _build_departure_board(rides: DataFrame) -> DataFrame:
    """Build a next-departure lookup table where each row covers ready times in (`previous_sec`, `next_sec`].

    `next_line` is the line departing at `next_sec`, or null if several depart together. `other_sec` is the
    first later departure not exclusive to that line. Together they give the next connection for any arriving
    line. Identical entries are merged across days into a `weekdays` bitmask, then exploded into one row per
    hourly `slot` they cover. However busy a stop is, it has at most one entry per second of the week.
    """
    next_sec = col("next_sec")
    departure_sec = (col("arrival_sec") - col("travel_sec")).alias("next_sec")
    departures_df = (
        rides.select(col("from_stop").alias("stop"), "dow", departure_sec, "route_id")
        .dropna()
        .groupBy("stop", "dow", next_sec)
        .agg(
            when(F.min("route_id") == F.max("route_id"), F.min("route_id")).alias(
                "next_line"
            )
        )
    )
    desc_window = Window.partitionBy("stop", "dow").orderBy(next_sec.desc())
    remaining_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    is_line_change = ~lag("next_line").over(desc_window).eqNullSafe(col("next_line"))
    return (
        repartition_by_keys(departures_df, "stop")
        .withColumn("previous_sec", lead(next_sec).over(desc_window))
        .withColumn("other_sec", when(is_line_change, lag(next_sec).over(desc_window)))
        .withColumn(
            "other_sec", last("other_sec", ignorenulls=True).over(remaining_window)
        )
        .groupBy("stop", "previous_sec", next_sec, "next_line", "other_sec")
        .agg(bit_or(weekdays.day_bit(col("dow"))).alias("weekdays"))
        .withColumn(
            "slot",
            explode(sequence(hour_slot(col("previous_sec")), hour_slot(next_sec))),
        )
    )

"""The planner's risk table: mean and standard deviation of delay per station, weekday and hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    hour,
    lead,
    lit,
    when,
)

from stopwise.delays.events import RISK_DELAY_SEC, RUN_KEY, arrival_delay
from stopwise.functions.times import Period, add_seconds, iso_weekday
from stopwise.operators.joins import join_splittable

RISK_KEY = ("bpuic", "dow", "hour")


def risk_table(
    arrivals: DataFrame, delay_sec: Column, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate observed or predicted delays by station, weekday and scheduled arrival hour."""
    delay = col("_delay")
    # The planner treats a stddev of exactly 0 as certainty, so avoid floating-point noise for constant delays.
    stddev = when(F.min(delay) < F.max(delay), F.stddev(delay)).otherwise(0.0)
    return (
        arrivals.withColumns(
            {
                "_delay": delay_sec,
                "dow": iso_weekday(col("operating_day")),
                "hour": hour("arr_time"),
            }
        )
        .groupBy(*RISK_KEY, *extra_keys)
        .agg(
            count("*").alias("n_rows"),
            avg(delay).alias("mean_delay"),
            stddev.alias("std_dev_delay"),
        )
    )


def observed_risk(stop_events: DataFrame, period: Period) -> DataFrame:
    """Build the risk table from the delays observed in `period`."""
    delay = col("arr_delay_sec")
    arrivals = stop_events.where(
        period.holds(col("operating_day")) & col("bpuic").isNotNull()
    ).withColumn("arr_delay_sec", arrival_delay())
    return risk_table(arrivals.where(delay.between(*RISK_DELAY_SEC)), delay)


def risk_by_rain(daily_delays: DataFrame) -> DataFrame:
    """Build the risk table with `rained` as an additional grouping key."""
    delay = col("arr_delay_sec")
    return risk_table(
        daily_delays.where(delay.between(*RISK_DELAY_SEC)), delay, ["rained"]
    )


def delayed_segments(stop_events: DataFrame, risk_df: DataFrame) -> DataFrame:
    """Return the stop-to-stop segments of recorded runs, with departures shifted by the expected delay."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy("dep_time", "bpuic")
    expected_delay = coalesce("mean_delay", lit(0.0))
    return (
        stop_events.select(*RUN_KEY, "dep_time", "bpuic")
        .dropna()
        .distinct()
        .withColumn("next_bpuic", lead("bpuic").over(run_window))
        .where(col("next_bpuic").isNotNull())
        .withColumns(
            {"dow": iso_weekday(col("operating_day")), "hour": hour("dep_time")}
        )
        .transform(join_splittable, risk_df, RISK_KEY, "left")
        .select(
            *RUN_KEY,
            "dep_time",
            "bpuic",
            "next_bpuic",
            expected_delay.alias("expected_delay_sec"),
            add_seconds(col("dep_time"), floor(expected_delay)).alias("effective_time"),
        )
    )

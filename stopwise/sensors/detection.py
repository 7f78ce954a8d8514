"""Change-point detection for drift in sensor CO2 levels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    median,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from stopwise.operators.picking import first_per_key
from stopwise.sensors.drift import similar_sensors
from stopwise.sensors.series import CLIMATE, SENSOR

# Readings have one decimal place, which sets the noise floor even for a perfectly stable sensor.
RESOLUTION_PPM = 0.1

# Large enough that drifting neighbours are very unlikely to form a majority.
NUM_VOTING_NEIGHBOURS = 15

# Minimum sustained level shift that counts as drift.
MIN_SHIFT_PPM = 30.0

_PAIR_KEY = (SENSOR, "neighbour_id")


def detect_drift(
    series: DataFrame,
    min_shift_ppm: float = MIN_SHIFT_PPM,
    min_score: float = 6.0,
    min_days: int = 2,
) -> DataFrame:
    """Find each sensor's most significant sustained CO2 shift relative to sensors in a similar climate.

    Weather and traffic affect all sensors alike, so they cancel out in pairwise differences. Every
    day with `min_days` on each side is a candidate change point: `shift_ppm` is the change in the
    mean difference and `score` is its absolute t statistic. Both use the median across neighbours,
    which is robust to a neighbour that also drifts. A sensor is `drifting` if its best candidate
    meets both `min_score` and `min_shift_ppm`. Sensors with too few days to compare have null metrics.
    """
    readings_df = series.dropna(subset=["co2"])
    # The daily median is robust to spikes.
    daily_df = readings_df.groupBy(SENSOR, col("slot").cast("date").alias("day")).agg(
        median("co2").alias("co2")
    )
    daily_diffs_df = (
        similar_sensors(readings_df, CLIMATE, NUM_VOTING_NEIGHBOURS)
        .join(daily_df.toDF("neighbour_id", "day", "neighbour_co2"), "neighbour_id")
        .join(daily_df, [SENSOR, "day"])
        .select(*_PAIR_KEY, "day", (col("co2") - col("neighbour_co2")).alias("gap"))
    )
    candidates_df = (
        _compute_mean_shifts(daily_diffs_df, min_days)
        .groupBy(SENSOR, "day")
        .agg(
            median("shift_ppm").alias("shift_ppm"),
            F.abs(median("t")).alias("score"),
            count("*").cast("int").alias("neighbours"),
        )
    )
    change_points_df = first_per_key(
        candidates_df, [SENSOR], [desc(col("score") * col("neighbours")), "day"]
    )
    is_drifting = (F.abs("shift_ppm") >= min_shift_ppm) & (col("score") >= min_score)
    sensors_df = series.select(SENSOR, "location_name").distinct()
    return sensors_df.join(change_points_df, SENSOR, "left").select(
        SENSOR,
        "location_name",
        coalesce(is_drifting, lit(False)).alias("drifting"),
        when(is_drifting, col("day")).alias("drift_start"),
        "shift_ppm",
        "score",
        "neighbours",
    )


def _compute_mean_shifts(daily_diffs_df: DataFrame, min_days: int) -> DataFrame:
    """For each sensor pair and day, compare the mean `gap` from that day onward with the mean before it."""
    pair_window = Window.partitionBy(*_PAIR_KEY)
    preceding_window = pair_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats_df = daily_diffs_df.withColumns(
        {
            "days": count("*").over(pair_window),
            "mean": avg("gap").over(pair_window),
            "variance": var_pop("gap").over(pair_window),
            "days_before": count("*").over(preceding_window),
            "mean_before": avg("gap").over(preceding_window),
        }
    )
    n_days = col("days")
    n_before = col("days_before")
    n_after = n_days - n_before
    shift = (col("mean") - col("mean_before")) * n_days / n_after
    effective_n = n_before * n_after / n_days
    pooled_variance = try_divide(
        col("variance") * n_days - shift * shift * effective_n, n_days - 2
    )
    t_statistic = shift * sqrt(
        effective_n / greatest(pooled_variance, lit(RESOLUTION_PPM**2))
    )
    return stats_df.where(least(n_before, n_after) >= min_days).select(
        SENSOR, "day", shift.alias("shift_ppm"), t_statistic.alias("t")
    )

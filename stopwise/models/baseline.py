"""Persistence baseline: predict arrival delay as the departure delay at the previous stop."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, greatest, lag, least, lit, row_number

from stopwise.delays import events
from stopwise.functions.stats import band_label
from stopwise.functions.times import MINUTE

# Forecast delay at which the late score saturates at 1.
CERTAINLY_LATE_SEC = 10 * MINUTE

# The fixed delay classes have upper bounds of 5, 10 and 15 minutes.
FIXED_CLASS_UPPER_BOUNDS_SEC = {"small": 5 * MINUTE, "medium": 10 * MINUTE}
FIXED_CLASS_MAX_DELAY_SEC = 15 * MINUTE


def previous_stop_forecast(stop_events: DataFrame) -> DataFrame:
    """Return actual delay, forecast delay and a late score per distinct call, dropping implausible delays."""
    run_window = Window.partitionBy(*events.RUN_KEY).orderBy(*events.CALL_SORT_COLUMNS)
    actual = col("actual_sec")
    forecast = col("forecast_sec")
    return (
        stop_events.select(*events.RUN_KEY, *events.CALL_SORT_COLUMNS)
        .distinct()
        .select(
            *events.RUN_KEY,
            row_number().over(run_window).alias("sequence"),
            "bpuic",
            events.arrival_delay().alias("actual_sec"),
            lag(events.departure_delay()).over(run_window).alias("forecast_sec"),
        )
        .where(actual.between(*events.PLAUSIBLE_DELAY_SEC))
        .where(forecast.between(*events.PLAUSIBLE_DELAY_SEC))
        .withColumn("late", events.late_flag(actual))
        .withColumn(
            "score", least(greatest(forecast / CERTAINLY_LATE_SEC, lit(0)), lit(1))
        )
    )


def assign_fixed_classes(forecasts: DataFrame) -> DataFrame:
    """Return `true_class` and `predicted_class` for forecasts whose actual delay falls in a fixed class."""
    actual = col("actual_sec")
    return forecasts.where((actual >= 0) & (actual < FIXED_CLASS_MAX_DELAY_SEC)).select(
        band_label(actual, FIXED_CLASS_UPPER_BOUNDS_SEC, "big").alias("true_class"),
        band_label(col("forecast_sec"), FIXED_CLASS_UPPER_BOUNDS_SEC, "big").alias(
            "predicted_class"
        ),
    )

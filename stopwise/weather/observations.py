"""Flatten nested weather downloads into one row per observation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    count_distinct,
    dayofmonth,
    hour,
    inline,
    minute,
    month,
    size,
    year,
)

from stopwise.functions.times import LOCAL_ZONE, Period, iso_weekday, local_time

# Observation fields other than the timestamp, with the commonly used ones first.
MEASUREMENTS = (
    "obs_name",
    "temp",
    "rh",
    "precip_hrly",
    "wspd",
    "wx_phrase",
    "clds",
    "day_ind",
    "dew_pt",
    "feels_like",
    "gust",
    "heat_index",
    "precip_total",
    "pressure",
    "uv_desc",
    "uv_index",
    "vis",
    "wc",
    "wdir",
    "wdir_cardinal",
)


def flatten(
    downloads: DataFrame,
    fields: Sequence[str] = MEASUREMENTS,
    period: Period | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return `site`, `valid_time_gmt`, `local_time` and `fields` for each observation with a timestamp.

    Duplicates are kept. The fields are projected before the array is exploded, because Spark only
    applies nested column pruning in that order.
    """
    selected_fields = ("valid_time_gmt", *fields)
    pruned_observations = arrays_zip(
        *(col(f"observations.{name}").alias(name) for name in selected_fields)
    )
    epoch_sec = col("valid_time_gmt")
    return (
        downloads.select("site", inline(pruned_observations))
        .where(
            epoch_sec.isNotNull()
            if period is None
            else period.holds_instant(epoch_sec, zone)
        )
        .select(
            "site", epoch_sec, local_time(epoch_sec, zone).alias("local_time"), *fields
        )
    )


def with_calendar(observations: DataFrame) -> DataFrame:
    """Add local month, day, hour, minute and weekday columns directly after `local_time`."""
    insert_index = observations.columns.index("local_time") + 1
    timestamp = col("local_time")
    return observations.select(
        *observations.columns[:insert_index],
        month(timestamp).alias("month"),
        dayofmonth(timestamp).alias("dayofmonth"),
        hour(timestamp).alias("hour"),
        minute(timestamp).alias("minute"),
        iso_weekday(timestamp).alias("dow"),
        *observations.columns[insert_index:],
    )


def yearly_coverage(observations: DataFrame) -> DataFrame:
    """Compute data coverage per site and year, to distinguish complete years from partial ones.

    Distinct timestamps are counted per day, and the daily rows are rolled up into day and month counts.
    """
    daily_coverage = observations.groupBy(
        "site", col("local_time").cast("date").alias("day")
    ).agg(
        count("*").alias("observations"),
        count_distinct("valid_time_gmt").alias("instants"),
        count("precip_hrly").alias("with_precip"),
        F.min("local_time").alias("first_time"),
        F.max("local_time").alias("last_time"),
    )
    return daily_coverage.groupBy("site", year("day").alias("year")).agg(
        F.sum("observations").alias("observations"),
        F.sum("instants").alias("instants"),
        count("*").cast("int").alias("days"),
        size(collect_set(month("day"))).alias("months"),
        F.sum("with_precip").alias("with_precip"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )

"""Compare planned and actual times for runs that departed on time.

Excluding late departures isolates the delay accumulated en route.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from stopwise.defaults import LATE_AFTER_SEC
from stopwise.delays.events import RUN_KEY, late_flag
from stopwise.functions.times import WEEKDAY_NAMES, iso_weekday

MATRIX_KEY = ("trip_id", "bpuic", "sequence", "evt_type")

# Class weight to offset the imbalance: on-time events outnumber delayed ones by about 15 to 1.
DELAYED_WEIGHT = 15.0


def filter_punctual_departures(
    runs: DataFrame, tolerance_sec: int = LATE_AFTER_SEC
) -> DataFrame:
    """Return runs that left their first stop within `tolerance_sec` of the planned time, early or late."""
    delay = col("dep_actual_rel") - col("dep_time_rel")
    return runs.where((col("sequence") == 1) & (F.abs(delay) <= tolerance_sec)).select(
        "trip_id", "operating_day", delay.alias("dep_delay_sec")
    )


def planned_actual_matrix(runs: DataFrame) -> DataFrame:
    """Return one row per arrival or departure of a trip, with its planned time and its actual times by day.

    The arrays hold at most one element per operating day, so their size is bounded by the date range.
    """
    event_structs = array(
        *(
            struct(
                lit(event_type).alias("evt_type"),
                col(f"{event_type}_time_rel").alias("planned"),
                col(f"{event_type}_actual_rel").alias("actual"),
            )
            for event_type in ("arr", "dep")
        )
    )
    times_by_day = sort_array(
        collect_list(struct("operating_day", "planned", "actual"))
    )
    return (
        runs.where(col("bpuic").isNotNull())
        .join(filter_punctual_departures(runs), list(RUN_KEY), "left_semi")
        .select(*RUN_KEY, "bpuic", "sequence", inline(event_structs))
        .groupBy(*MATRIX_KEY)
        .agg(times_by_day.alias("by_day"))
        .select(
            *MATRIX_KEY,
            get(array_compact("by_day.planned"), 0).alias("planned_sec"),
            col("by_day.operating_day").alias("days"),
            col("by_day.actual").alias("actual_sec"),
        )
    )


def _zip_times_by_day(matrix: DataFrame) -> DataFrame:
    exploded_times = inline(arrays_zip("days", "actual_sec")).alias(
        "operating_day", "actual_sec"
    )
    return matrix.select(*MATRIX_KEY, "planned_sec", exploded_times)


def pivot_days(matrix: DataFrame) -> DataFrame:
    """Pivot the matrix to one column of actual times per operating day, named `YYYY-MM-DD`.

    Each row's arrays already hold all its days, so this uses a projection; `pivot` would keep all rows in memory.
    """
    days = sorted(day for (day,) in matrix.select(explode("days")).distinct().collect())
    expr_template = (
        "get(actual_sec, int(array_position(days, DATE '{0}')) - 1) AS `{0}`"
    )
    return matrix.selectExpr(
        *MATRIX_KEY, "planned_sec", *map(expr_template.format, days)
    )


def unpivot_days(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide matrix to one row per event and `operating_day`, dropping null actual times."""
    id_columns = [*MATRIX_KEY, "planned_sec"]
    return (
        wide_df.unpivot(id_columns, None, "operating_day", "actual_sec")
        .where(col("actual_sec").isNotNull())
        .withColumn("operating_day", col("operating_day").cast("date"))
    )


def delay_flags(matrix: DataFrame) -> DataFrame:
    """Flag events more than five minutes early or late. The flag is null if the actual time is missing."""
    abs_deviation = F.abs(col("actual_sec") - col("planned_sec"))
    return _zip_times_by_day(matrix.where(col("planned_sec").isNotNull())).select(
        "trip_id",
        "operating_day",
        "sequence",
        "evt_type",
        "bpuic",
        "planned_sec",
        late_flag(abs_deviation).alias("flag"),
    )


def count_flags(flags: DataFrame) -> DataFrame:
    """Summarize class balance as one row of null, positive and non-null flag counts."""
    return flags.agg(
        count_if(col("flag").isNull()).alias("null_flags"),
        count_if(col("flag") == 1).alias("set_flags"),
        count("flag").alias("valid_flags"),
    )


def weekday_delay_vectors(
    flags: DataFrame, delayed_weight: float = DELAYED_WEIGHT
) -> DataFrame:
    """Build a feature vector per stop of weighted event counts by weekday, Monday to Sunday."""
    weight = when(col("flag") == 1, float(delayed_weight)).otherwise(1.0)
    weighted_counts = (
        F.sum(when(col("dow") == dow, weight).otherwise(0.0))
        for dow in range(1, len(WEEKDAY_NAMES) + 1)
    )
    return (
        flags.where(col("flag").isNotNull())
        .withColumn("dow", iso_weekday(col("operating_day")))
        .groupBy("bpuic")
        .agg(array(*weighted_counts).alias("features"))
    )

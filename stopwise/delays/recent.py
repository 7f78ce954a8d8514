"""Point-in-time punctuality features per stop, computed from preceding arrivals or days."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lag,
    lit,
    row_number,
    stddev,
    struct,
    unix_date,
)

from stopwise.delays.events import PLAUSIBLE_DELAY_SEC, late_flag
from stopwise.functions.stats import ratio_or_zero, std_from_sums
from stopwise.functions.times import MINUTE, slot_number
from stopwise.operators.ordered import with_lookback_columns, with_running_totals
from stopwise.operators.spreading import repartition_by_keys
from stopwise.sources import scratch

RECENT_FEATURES = (
    "past_late_rate",
    "past_count",
    "past_mean",
    "past_std",
    "prev_delay_sec",
)

# Lookback size for the late rate and window frame bounds for the mean and stddev, both in arrivals.
LATE_RATE_ROWS = 7
SPREAD_WINDOW_BOUNDS = (-6, -2)


def with_recent_delays(delays: DataFrame) -> DataFrame:
    """Add a per-stop row number, `position`, and the `RECENT_FEATURES` computed from preceding arrivals.

    Rows with the same day, time, trip and delay (e.g. one per weather site) count as a single arrival,
    so an arrival never leaks into its own features. A feature is 0 if there are too few preceding arrivals.
    """
    delay = col("arr_delay_sec")

    def build_features(window: WindowSpec) -> dict[str, Column]:
        rate_window = window.rowsBetween(-LATE_RATE_ROWS, -1)
        stats_window = window.rowsBetween(*SPREAD_WINDOW_BOUNDS)
        return {
            "past_late_rate": avg(late_flag(delay)).over(rate_window),
            "past_count": F.count(delay).over(stats_window).cast("int"),
            "past_mean": avg(delay).over(stats_window),
            "past_std": stddev(delay).over(stats_window),
            "prev_delay_sec": lag(delay).over(window),
        }

    order_cols = ["operating_day", "arr_time", "trip_id", "arr_delay_sec"]
    # Rows tied on `order_cols` have equal delays; the remaining columns make their order deterministic.
    tiebreak_cols = [
        name for name in delays.columns if name not in [*order_cols, "bpuic"]
    ]
    time_bucket = struct("operating_day", slot_number(col("arr_time"), 10 * MINUTE))
    arrival_key = ["bpuic", *order_cols]
    row_count = col("_rows")
    # The arrival key is nearly unique, so partial aggregation before the shuffle would only waste memory.
    delays = scratch.materialize(delays, "delays")
    arrivals = (
        repartition_by_keys(delays, *arrival_key)
        .groupBy(*arrival_key)
        .agg(F.count("*").alias("_rows"))
        .hint("merge")
    )
    numbered_df = with_running_totals(
        arrivals,
        ["bpuic"],
        order_cols,
        time_bucket,
        {"_number": lit(1), "_up_to": row_count},
    )
    features_df = with_lookback_columns(
        numbered_df, ["bpuic"], "_number", LATE_RATE_ROWS, build_features
    )
    position = (
        col("_up_to")
        - row_count
        + row_number().over(
            Window.partitionBy(*arrival_key).orderBy(*order_cols, *tiebreak_cols)
        )
    )
    return (
        delays.hint("merge")
        .join(features_df.fillna(0, subset=list(RECENT_FEATURES)), arrival_key)
        .select(*delays.columns, position.alias("position"), *RECENT_FEATURES)
    )


def weekly_late_rate(delays: DataFrame, days: int = 7) -> DataFrame:
    """Compute the late rate and delay statistics per stop and day over the preceding `days` calendar days.

    Delays are pre-aggregated by day, so the window processes only one row per stop and day.
    """
    delay = col("arr_delay_sec")
    daily_totals = (
        delays.where(delay.between(*PLAUSIBLE_DELAY_SEC))
        .groupBy("bpuic", "operating_day")
        .agg(
            F.count("*").alias("count"),
            F.sum(late_flag(delay)).alias("late"),
            F.sum(delay).alias("total"),
            F.sum(delay * delay).alias("squares"),
        )
    )
    lookback_window = (
        Window.partitionBy("bpuic")
        .orderBy(unix_date("operating_day"))
        .rangeBetween(-days, -1)
    )
    count, late_count, total, sum_squares = (
        coalesce(F.sum(name).over(lookback_window), lit(0))
        for name in ("count", "late", "total", "squares")
    )
    return daily_totals.select(
        "bpuic",
        "operating_day",
        count.alias("past_count"),
        ratio_or_zero(late_count, count).alias("past_late_rate"),
        ratio_or_zero(total, count).alias("past_mean"),
        std_from_sums(count, total, sum_squares).alias("past_std"),
    )

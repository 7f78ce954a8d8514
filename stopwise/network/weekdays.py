"""Bitmask helpers for rows that apply to several days of the week.

Most trips follow the same schedule all week. Encoding their days in a `weekdays` bitmask column (Monday
is the least significant bit) lets them be processed once instead of once per day.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from stopwise.functions.times import WEEKDAY_NAMES

_DAY_BITS = [2**index for index in range(len(WEEKDAY_NAMES))]


def mask_from_flags(flag_columns: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """Build a `weekdays` bitmask from one boolean column per day, starting with Monday."""
    return reduce(
        add,
        (
            col(flag).cast("int") * bit
            for flag, bit in zip(flag_columns, _DAY_BITS, strict=False)
        ),
    )


def day_bit(dow: Column) -> Column:
    """Return the `weekdays` bitmask for a single day."""
    return call_function("shiftleft", lit(1), dow - 1)


def includes_day(dow: Column) -> Column:
    """Return whether a row's `weekdays` bitmask includes `dow`."""
    return col("weekdays").bitwiseAND(day_bit(dow)) != 0


def explode_weekdays(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `dow` set in its `weekdays` bitmask."""
    days = explode(sequence(lit(1), lit(len(WEEKDAY_NAMES))))
    return df.withColumn("dow", days).where(includes_day(col("dow"))).drop("weekdays")


def min_per_day(
    df: DataFrame, keys: Sequence[str], value_column: str, num_days: int
) -> DataFrame:
    """Return each key's daily minima over the first `num_days` days, each with a bitmask of its days."""
    window = Window.partitionBy(*keys).orderBy(value_column)
    # Tied rows share a window frame, so the first one receives all the days that they contribute.
    cumulative_mask = bit_or(
        col("weekdays").bitwiseAND(sum(_DAY_BITS[:num_days]))
    ).over(window)
    previous_mask = coalesce(lag("_served").over(window), lit(0))
    return (
        df.where(col(value_column).isNotNull())
        .withColumn("_served", cumulative_mask)
        .select(*keys, value_column, (col("_served") - previous_mask).alias("weekdays"))
        .where(col("weekdays") != 0)
    )


def split_day_varying_trips(calls: DataFrame) -> DataFrame:
    """Split trips whose calls vary by day into single-day rows, leaving other trips unchanged.

    In the result, each (`trip_id`, `weekdays`) group contains all of the trip's calls on those days.
    """
    weekdays = col("weekdays")
    trip_window = Window.partitionBy("trip_id")
    single_day_masks = array(*(weekdays.bitwiseAND(bit) for bit in _DAY_BITS))
    output_masks = when(col("_is_even"), array(weekdays)).otherwise(single_day_masks)
    return (
        calls.withColumn(
            "_is_even",
            F.min(weekdays).over(trip_window) == F.max(weekdays).over(trip_window),
        )
        .withColumn("weekdays", explode(output_masks))
        .where(weekdays != 0)
        .drop("_is_even")
    )

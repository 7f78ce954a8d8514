"""Skew-resistant row numbers, running totals and sliding windows for groups too large for one task.

A window partitioned by stop sends all rows of the central station to a single task. These operators
split each group into ordered buckets, so the result matches the plain window while the largest
window partition is one bucket. Keys, bucket expressions and range columns must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from stopwise.operators.joins import join_splittable
from stopwise.sources import scratch

ROWS_PER_BUCKET = 4096


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    stretch: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each of `amounts`.

    `stretch` is the bucket expression. It must be non-decreasing along `order`, such as the date of
    a timestamp. `df` is scanned twice: once for the bucket totals and once for the rows themselves.
    """
    bucket_keys = [*keys, "_stretch"]
    df = df.withColumn("_stretch", stretch)
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*bucket_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *bucket_keys,
            struct(
                *(F.sum(name).over(preceding_buckets).alias(name) for name in amounts)
            ).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(running_window)
        + coalesce(col("_carried")[name], lit(0))
        for name, amount in amounts.items()
    }
    return (
        df.join(offsets_df, bucket_keys)
        .withColumns(totals)
        .drop("_stretch", "_carried")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    stretch: Column,
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number per group, sorted by `order`. See `with_running_totals` for `stretch`."""
    return with_running_totals(df, keys, order, stretch, {output_col: lit(1)})


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number to a materialized table, using sampled range partitions as buckets."""
    ranged_df = df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    return with_row_number(
        scratch.materialize(ranged_df, "ranges"), [], order, col("_range"), output_col
    ).drop("_range")


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    range_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    span: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add window columns whose frames extend at most `lookback` back on the integer column `range_col`.

    Rows are split into buckets of width `span`, and those near the end of a bucket are replicated into
    the next one. `build_columns` receives the window, ordered by `range_col`, and sets its own frames.
    """
    if lookback > span:
        raise ValueError("a stretch must be at least as long as the reach")
    own_bucket = floor(col(range_col) / span)
    last_bucket = floor((col(range_col) + lookback) / span)
    buckets = when(last_bucket > own_bucket, array(own_bucket, last_bucket)).otherwise(
        array(own_bucket)
    )
    window = Window.partitionBy(*keys, "_stretch").orderBy(range_col)
    return (
        df.withColumn("_stretch", explode(buckets))
        .withColumns(dict(build_columns(window)))
        .where(col("_stretch") == own_bucket)
        .drop("_stretch")
    )


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count their occurrences in `copies`. The inverse of `expand_duplicates`.

    No ordering can split identical rows across buckets, so windows run on the deduplicated rows.
    """
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_duplicates(
    collapsed_df: DataFrame, keys: Sequence[str], batch: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Repeat each row `copies` times, with a 1-based index in the `copy` column.

    Copies are distributed across tasks in batches. Apart from that, rows with equal `keys` are co-located.
    """
    copies = col("copies")
    batch_start = col("_first")
    return (
        collapsed_df.withColumn("_first", explode(sequence(lit(1), copies, lit(batch))))
        .repartition(*keys, batch_start)
        .withColumn(
            "copy",
            explode(sequence(batch_start, least(copies, batch_start + batch - 1))),
        )
        .drop("_first", "copies")
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, step: float
) -> DataFrame:
    """Return each group's non-null count, `n_values`, and exact `median`.

    Spark's built-in `median` collects a whole group into one buffer. This instead counts the distinct
    values, ranks them in buckets of width `step`, and keeps only the middle ones.
    """
    non_null_df = df.where(col(value_col).isNotNull()).select(*keys, value_col)
    counts_df = scratch.materialize(collapse_duplicates(non_null_df), "value-counts")
    group_sizes_df = counts_df.groupBy(*keys).agg(F.sum("copies").alias("n_values"))
    ranked_df = with_running_totals(
        counts_df,
        keys,
        [value_col],
        floor(col(value_col) / step),
        {"up_to": col("copies")},
    )
    midpoint = col("n_values") / 2
    return (
        join_splittable(ranked_df, group_sizes_df, keys)
        .where((col("up_to") >= midpoint) & (col("up_to") - col("copies") <= midpoint))
        .groupBy(*keys, "n_values")
        .agg(avg(value_col).alias("median"))
    )


def exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    shares: Mapping[str, float],
    step: float,
) -> DataFrame:
    """Return each group's `n_values` and quantiles, interpolated linearly between adjacent ranks.

    `counts_df` is a materialized table of each group's distinct non-null values and their `copies`. Values
    are ranked in buckets of width `step`. `shares` maps output column names to quantile probabilities.
    """
    cum_count = col("up_to")
    copies = col("copies")
    group_sizes_df = counts_df.groupBy(*keys).agg(F.sum(copies).alias("n_values"))
    ranked_df = with_running_totals(
        counts_df, keys, [value_col], floor(col(value_col) / step), {"up_to": copies}
    )

    def interpolate_quantile(probability: float) -> Column:
        rank = (col("n_values") - 1) * probability
        low, high = (
            F.min(when(cum_count > round_fn(rank), col(value_col)))
            for round_fn in (floor, ceil)
        )
        return low + (rank - floor(rank)) * (high - low)

    return (
        join_splittable(ranked_df, group_sizes_df, keys)
        .groupBy(*keys, "n_values")
        .agg(
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in shares.items()
            )
        )
    )

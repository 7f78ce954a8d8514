"""Repartitioning helpers for operations whose working set is much larger than their input."""

import math

from pyspark.sql import Column, DataFrame, SparkSession

_MIN_ROWS_PER_TASK = 2_000
_MOST_ROWS_PER_TASK = 200_000


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` into exactly `spark.sql.shuffle.partitions` partitions to prevent coalescing.

    AQE coalesces partitions by compressed size, regardless of how much the next operation expands them.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that keeps the cores busy and bounds the rows per task at any scale."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / _MIN_ROWS_PER_TASK)
    )
    return max(useful_parallelism, math.ceil(rows / _MOST_ROWS_PER_TASK), 1)

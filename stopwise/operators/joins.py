"""Many-to-one joins on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_TASK_COUNT_UPPER_BOUND = 10_000_000


def join_splittable(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `per_key` so that adaptive query execution (AQE) can split skewed keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was just
    aggregated by the join keys needs no shuffle, so a hot key such as a central station would stay in
    one task. A no-op `coalesce` discards that known partitioning, at the cost of one more shuffle of
    the small side. Spark still broadcasts that side if its runtime size is small enough.
    """
    return rows.join(per_key.coalesce(_TASK_COUNT_UPPER_BOUND), list(keys), how)

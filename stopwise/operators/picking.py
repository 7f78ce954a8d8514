"""Row selection: deduplication by key, top-N queries and random sampling."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, substring_index

from stopwise.functions.stats import stable_uniform


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
    with_ties: bool = False,
) -> DataFrame:
    """Return each group's first `n` rows by `order`, with their rank in `rank_col`.

    If `with_ties` is set, tied rows share a rank (1, 2, 2, 4) and are all kept. Spark applies the limit
    to each input partition before the shuffle, so only a large group's candidate rows are shuffled.
    """
    rank = (F.rank() if with_ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    return df.withColumn(rank_col, rank).where(col(rank_col) <= n)


def top_n_overall(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows by `order`, with a `place` row number computed after the limit."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("place", row_number().over(Window.orderBy(*order)))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`. Unlike `dropDuplicates`, this keeps the first row by `order`."""
    return top_n_per_group(df, keys, order, 1, "_place").drop("_place")


def sample_rows(
    parquet_df: DataFrame, fraction: float, seed: int, cap: int | None = None
) -> DataFrame:
    """Sample each row of a Parquet table with probability `fraction`, keeping at most `cap` at random.

    Sampling depends on a row's storage location, not on its content or on how files are split into
    tasks. Duplicate rows are therefore sampled independently, and the sample is the same on any cluster.
    """
    random_value = stable_uniform(
        [_relative_file_path(parquet_df), "_metadata.file_size", "_metadata.row_index"],
        seed,
    )
    sampled_df = parquet_df.where(random_value < fraction)
    return sampled_df if cap is None else sampled_df.orderBy(random_value).limit(cap)


def _relative_file_path(parquet_df: DataFrame) -> Column:
    """Return each row's file path relative to the common input directory, so it is stable if the table moves."""
    directories = {
        posixpath.normpath(posixpath.dirname(file)) for file in parquet_df.inputFiles()
    } or {""}
    depth = max(path.count("/") for path in directories) - posixpath.commonpath(
        list(directories)
    ).count("/")
    return substring_index("_metadata.file_path", "/", -(depth + 1))

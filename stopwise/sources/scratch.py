"""Intermediate tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet to that directory. A materialized table survives executor
loss and gives Spark accurate size statistics for deciding whether to broadcast it.
"""

import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType

from stopwise.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="stopwise-"))
    return context.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the context's checkpoint directory if unset, so iterative Spark ML fits can truncate lineage."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty subdirectory of the checkpoint directory that is deleted on application exit."""
    return str(_create_scratch_location(spark, label))


def _create_scratch_location(spark: SparkSession, label: str) -> Location:
    scratch_dir = Location(
        spark, f"{get_checkpoint_dir(spark)}/stopwise-{label}-{uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return scratch_dir


def materialize(
    df: DataFrame, label: str, read_schema: StructType | None = None
) -> DataFrame:
    """Write `df` to Parquet and read it back, so it is computed once and its lineage is truncated."""
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(read_schema or df.schema).parquet(scratch_dir)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and also return the aggregate `metrics` observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns), label), observation.get


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `df` and also return its row count, which comes from the Parquet footers."""
    materialized_df = materialize(df, label)
    return materialized_df, materialized_df.count()


class RollingCheckpoint:
    """A sequence of checkpoints in which each is derived from the previous one and replaces it."""

    def __init__(self) -> None:
        self._folder: Location | None = None

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize `df`, then delete the checkpoint returned by the previous call."""
        spark = df.sparkSession
        scratch_dir = _create_scratch_location(spark, label)
        df.write.parquet(f"{scratch_dir}/rows")
        if self._folder is not None:
            self._folder.discard("rows")
        self._folder = scratch_dir
        return spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")


class LoopState:
    """Checkpointed loop state that stores the active rows of at most two iterations at a time.

    Attributes:
        open: The active rows, or None. Readable until the next `advance` has written its output.
        open_count: The number of active rows.
        finished: One DataFrame for each iteration in which some rows finished. These are retained.
    """

    _OPEN, _FINISHED = "goes_on=true", "goes_on=false"

    def __init__(self, label: str):
        self._label = label
        self._folder: Location | None = None
        self.open: DataFrame | None = None
        self.open_count = 0
        self.finished: list[DataFrame] = []

    def advance(self, df: DataFrame, goes_on: Column) -> None:
        """Checkpoint an iteration's result in a single write, then delete the previous active rows."""
        spark = df.sparkSession
        observation = Observation()
        scratch_dir = _create_scratch_location(spark, self._label)
        flagged_df = df.withColumn("goes_on", goes_on.eqNullSafe(True))
        observed_df = flagged_df.observe(observation, count_if("goes_on").alias("open"))
        observed_df.write.mode("append").partitionBy("goes_on").parquet(
            str(scratch_dir)
        )
        if self._folder is not None:
            self._folder.discard(self._OPEN)

        partition_names = {self._OPEN, self._FINISHED}.intersection(
            scratch_dir.children()
        )
        partitions = {
            name: spark.read.schema(df.schema).parquet(f"{scratch_dir}/{name}")
            for name in partition_names
        }
        self._folder, self.open, self.open_count = (
            scratch_dir,
            partitions.get(self._OPEN),
            observation.get["open"],
        )
        if self._FINISHED in partitions:
            self.finished.append(partitions[self._FINISHED])

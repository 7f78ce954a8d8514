"""Upserts into a plain, partitioned Parquet table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from stopwise.session import rebind_to_session, with_settings
from stopwise.sources.literal import create_literal_df
from stopwise.sources.stages import StageStore

PARTITION_COLUMN = "part"

# Concurrent writers let a task with few output partitions skip sorting its rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class UpsertTable:
    """A single-writer table at `<store>/<name>` that applies each batch exactly once.

    Only the partitions affected by a batch are read and rewritten. Their new content is first
    written to a stage keyed by the batch ID, then published. If the job stops and the batch is
    replayed, the staged content is republished and nothing is merged twice.

    `partition` must depend only on the row key and have low cardinality, e.g. weeks. Without it,
    every batch rewrites the whole table. Rows are shuffled by partition to avoid small files, unless
    they are already `clustered`, with few partitions per task.
    """

    def __init__(
        self,
        store: StageStore,
        name: str,
        schema: StructType,
        partition: Column | None = None,
        clustered: bool = False,
    ):
        self._store = store
        self._name = name
        self._staging = f"{name}_last_batch"
        self._schema = StructType(
            [*schema.fields, StructField(PARTITION_COLUMN, StringType())]
        )
        self._partition = lit("all") if partition is None else partition.cast("string")
        self._spread_by = [] if partition is None else [PARTITION_COLUMN]
        self._clustered = clustered

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        spark = self._store.spark
        if self._exists():
            df = spark.read.schema(self._schema).parquet(self._store.path(self._name))
        else:
            df = create_literal_df(spark, [], self._schema)
        if partitions is not None:
            df = df.where(col(PARTITION_COLUMN).isin(list(partitions)))
        return df.drop(PARTITION_COLUMN)

    def merge(
        self,
        batch_id: str,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert `changes` and return the new content of the affected partitions.

        `combine` must return one row per key. It is applied to the new rows, then to the union of
        that result and the stored rows.
        """

        def build_merged_partitions() -> DataFrame:
            if not self._exists():
                return combine(changes)
            if self._store.was_interrupted(self._name):
                self.replace_partitions(self._store.read(self._staging))
            new_rows = self._store.write(f"{self._name}_last_changes", combine(changes))
            affected_partitions = [
                row[0] for row in new_rows.select(self._partition).distinct().collect()
            ]
            return combine(self.read(affected_partitions).unionByName(new_rows))

        staged_df = self._store.with_settings(batch_id=batch_id).stage(
            self._staging, build_merged_partitions
        )
        self.replace_partitions(staged_df)
        return staged_df

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged."""
        partitioned_df = df.withColumn(PARTITION_COLUMN, self._partition)
        if self._clustered:
            partitioned_df = rebind_to_session(
                with_settings(self._store.spark, _CONCURRENT_WRITER_CONF),
                partitioned_df,
            )
        else:
            partitioned_df = partitioned_df.hint("rebalance", *self._spread_by)
        with self._store.writing(self._name) as path:
            writer = partitioned_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(PARTITION_COLUMN).parquet(path)

    def _exists(self) -> bool:
        return (self._store.root / self._name).exists()

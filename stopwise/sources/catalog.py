"""Managed catalog tables and temporary views that expose results to analysts through SQL."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from stopwise.sources import scratch

DEFAULT_SCHEMA = "transit"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name


@dataclass(frozen=True)
class TableLayout:
    """A layout partitioned by `divided_by` and bucketed by `clustered_by`, with one sorted file per bucket."""

    clustered_by: str
    buckets: int
    then_sorted_by: Sequence[str] = ()
    divided_by: Sequence[str] = ()

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a bucketed writer, repartitioning first because each task writes a file per bucket it holds."""
        bucket_id = pmod(F.hash(self.clustered_by), lit(self.buckets))
        writer = df.repartition(*self.divided_by, bucket_id).write.partitionBy(
            *self.divided_by
        )
        writer = writer.bucketBy(self.buckets, self.clustered_by)
        return writer.sortBy(self.clustered_by, *self.then_sorted_by)


class Warehouse:
    """A schema in the session's catalog, created if it does not exist."""

    def __init__(self, spark: SparkSession, schema: str = DEFAULT_SCHEMA):
        self.spark = spark
        self.schema = _validate_identifier(schema)
        if not spark.catalog.databaseExists(schema):
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} {self._location_clause()}")

    def replace(
        self, name: str, df: DataFrame, layout: TableLayout | None = None
    ) -> DataFrame:
        """Create or replace a managed table and read it back."""
        writer = layout.writer(df) if layout else df.write
        writer.mode("overwrite").saveAsTable(self._qualified(name))
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Read a table from this schema."""
        return self.spark.read.table(self._qualified(name))

    def table_names(self) -> set[str]:
        """Return the names of the tables in this schema, excluding temporary views."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.schema}").collect()
        return {row.tableName for row in tables if not row.isTemporary}

    def describe(self, name: str) -> DataFrame:
        """Return a table's column names and types."""
        return self.spark.sql(f"DESCRIBE TABLE {self._qualified(name)}")

    def buckets(self, name: str) -> int:
        """Return the bucket count of a table written with a `TableLayout`."""
        metadata = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._qualified(name)}"
        ).collect()
        return int({row.col_name: row.data_type for row in metadata}["Num Buckets"])

    def _qualified(self, name: str) -> str:
        return f"{self.schema}.{_validate_identifier(name)}"

    def _location_clause(self) -> str:
        """Return a LOCATION clause for a temporary directory if there is no persistent metastore.

        Otherwise the files would outlive the schema and stop the next application from creating the same tables.
        """
        has_metastore = (
            self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
            or self.spark.catalog.currentCatalog() != "spark_catalog"
        )
        return (
            ""
            if has_metastore
            else f"LOCATION '{scratch.create_scratch_dir(self.spark, self.schema)}'"
        )


def register_view(df: DataFrame, name: str, cached: bool = False) -> DataFrame:
    """Register `df` as the temporary view `name`, optionally cache it, and return the view."""
    spark = df.sparkSession
    df.createOrReplaceTempView(_validate_identifier(name))
    if cached:
        spark.catalog.cacheTable(name)
    return spark.table(name)

"""Ingest the weather archive from downloaded JSON files."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.sources.catalog import register_view
from stopwise.sources.tables import SCHEMAS
from stopwise.weather.observations import flatten, yearly_coverage


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the multi-line JSON files under `path`, each holding one document or an array.

    The schema is explicit: inference would scan the archive twice and drop any field that is never
    reported, such as precipitation.
    """
    reader = spark.read.options(
        multiLine=True, recursiveFileLookup=True, mode="FAILFAST"
    )
    return reader.json(path, SCHEMAS["weather_history"])


def ingest_archive(
    spark: SparkSession, path: str, view: str = "weather_archive"
) -> DataFrame:
    """Register the archive's observations as a view and return each site's yearly coverage."""
    downloads = read_downloads(spark, path)
    register_view(flatten(downloads), view)
    return yearly_coverage(flatten(downloads, ["precip_hrly"]))

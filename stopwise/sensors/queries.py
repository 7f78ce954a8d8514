"""Air sensor queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.sensors import curation, detection, sites
from stopwise.sources import scratch
from stopwise.sources.stages import StageStore
from stopwise.sources.tables import Tables


def altitude_clusters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cluster sensor sites by altitude and report the distortion for each cluster count."""
    clustered_df, distortion_df = sites.cluster_by_altitude(
        Tables(spark, data_dir)["sensor_sites"]
    )
    StageStore(spark, output_dir).report("altitude_distortion", distortion_df)
    return clustered_df


def altitude_distortion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distortion for each number of altitude clusters, for use in an elbow plot."""
    return sites.cluster_by_altitude(Tables(spark, data_dir)["sensor_sites"])[1]

"""Map transit stations to weather sites.

Most stations have the same sites as their neighbours. Joining events to weather by site group shuffles each
event once instead of once per site.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, sort_array, when

from stopwise.network.stops import select_stations
from stopwise.sources import scratch


def station_sites(region_stops: DataFrame, region_stations: DataFrame) -> DataFrame:
    """Return the distinct (`bpuic`, `site`) pairs of stations and weather sites that share a region."""
    return (
        select_stations(region_stops)
        .join(region_stations, "uuid")
        .select("bpuic", "site")
        .distinct()
    )


class SiteGroups:
    """Stations from `station_sites`, grouped by identical sets of weather sites.

    Attributes:
        stations: One row per `bpuic`, with its `site_group`.
        sites: One row per (`site_group`, `site`) pair.
    """

    def __init__(self, sites: DataFrame):
        site_sets = sites.groupBy("bpuic").agg(
            sort_array(collect_set("site")).alias("sites")
        )
        grouped = site_sets.withColumn(
            "site_group", F.min("bpuic").over(Window.partitionBy("sites"))
        )
        representative_sites = when(col("bpuic") == col("site_group"), col("sites"))
        materialized = scratch.materialize(
            grouped.withColumn("sites", representative_sites), "site-groups"
        )
        self.stations = materialized.select("bpuic", "site_group")
        self.sites = materialized.select("site_group", explode("sites").alias("site"))

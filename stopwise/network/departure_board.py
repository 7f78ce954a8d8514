"""Catalog tables of one week's departures, optimised for lookups by weekday and stop.

Departures are partitioned by weekday, and bucketed and sorted by stop. A lookup therefore reads only the
partitions for its weekdays, and a join on the stop shuffles only the lookups, never the departures.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
)

from stopwise.functions.times import WEEKDAY_NAMES, service_hour
from stopwise.network.walking import slow_walk_seconds
from stopwise.session import rebind_to_session, run_concurrently, with_settings
from stopwise.sources import scratch
from stopwise.sources.catalog import TableLayout, Warehouse

DEPARTURES, WALKS = "departures", "walking_pairs"

# Roughly the number of tasks that should read the tables in parallel.
NUM_BUCKETS = 16

# Allows a bucketed join on stop, weekday and hour even though the table is bucketed by stop only.
_COLOCATED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_LOOKUP_KEY = ["stop_id", "dow", "hour"]


def departures(week_calls: DataFrame) -> DataFrame:
    """Return one row per `dow`, `stop_id`, `departure_sec` and `next_stop`, keeping the smallest `trip_id`.

    The next stop is the one with the trip's next higher stop sequence; ties go to the smallest stop id.
    """
    reverse_trip_window = Window.partitionBy("trip_id").orderBy(
        -col("stop_sequence").cast("long")
    )
    next_call = F.min(struct("stop_sequence", "stop_id")).over(
        reverse_trip_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        week_calls.withColumn("next_stop", next_call["stop_id"])
        .dropna(subset=["departure_sec", "next_stop"])
        .select("*", posexplode(array(*WEEKDAY_NAMES)).alias("day", "runs"))
        .where("runs")
        .groupBy((col("day") + 1).alias("dow"), "stop_id", "departure_sec", "next_stop")
        .agg(F.min("trip_id").alias("trip_id"))
    )


class DepartureBoard:
    """Writes and queries the `departures` and `walking_pairs` tables of a catalog schema."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def store(
        self,
        week_calls: DataFrame,
        walking_pairs: DataFrame,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        """Create or replace both tables. They are bucketed identically, so joining them needs no shuffle."""
        departures_layout = TableLayout(
            "stop_id", buckets, then_sorted_by=["departure_sec"], divided_by=["dow"]
        )
        writes = [
            lambda: self._warehouse.replace(
                DEPARTURES, departures(week_calls), departures_layout
            ),
            lambda: self._warehouse.replace(
                WALKS, walking_pairs, TableLayout("stop_id_a", buckets)
            ),
        ]
        run_concurrently(self._warehouse.spark, writes)

    def at(self, stop_id: str, dow: int) -> DataFrame:
        """Return one stop's departures on a weekday. They are all stored in a single file."""
        return self._warehouse.table(DEPARTURES).where(
            (col("dow") == dow) & (col("stop_id") == stop_id)
        )

    def in_reach(self, requests: DataFrame) -> DataFrame:
        """Return the departures reachable from each valid request's origin within its time window.

        A departure is reachable at the origin itself or after one slow-paced walk of `walk_sec`, rounded up.
        A stop with far more lookups than the average bucket would skew the join and cause a straggler task.
        Only a few such hot keys can exist, so they alone are salted: their departures are replicated across
        a number of tasks proportional to the lookup volume.
        """
        spark = self._warehouse.spark
        buckets = self._warehouse.buckets(DEPARTURES)
        lookups, metrics = scratch.materialize_with_metrics(
            self._lookups(requests),
            "lookups",
            days=collect_set("dow"),
            total=count("*"),
        )
        skew_factor = floor(count("*") * buckets / max(metrics["total"], 1)).alias(
            "shares"
        )
        hot_stops = dict(
            lookups.groupBy("stop_id").agg(skew_factor).where("shares > 1").collect()
        )
        departures_df = self._warehouse.table(DEPARTURES).where(
            col("dow").isin(list(metrics["days"]))
        )
        departures_df = departures_df.withColumn(
            "hour", service_hour(col("departure_sec"))
        )

        is_hot_stop = col("stop_id").isin(list(hot_stops))
        matched_df = (
            rebind_to_session(with_settings(spark, _COLOCATED_JOIN_SETTINGS), lookups)
            .where(~is_hot_stop)
            .join(departures_df, _LOOKUP_KEY)
        )
        if hot_stops:
            num_salts = max(hot_stops.values())
            join_keys = [*_LOOKUP_KEY, "copy"]
            replicated_df = departures_df.where(is_hot_stop).withColumn(
                "copy", explode(lit(list(range(num_salts))))
            )
            salted_df = lookups.where(is_hot_stop).withColumn(
                "copy", pmod(F.hash("request_id"), lit(num_salts))
            )
            matched_df = matched_df.unionByName(
                salted_df.join(replicated_df.repartition(*join_keys), join_keys).drop(
                    "copy"
                )
            )
        return matched_df.where(
            col("departure_sec").between(col("ready_sec"), col("arrive_sec"))
        ).select(
            "request_id", "stop_id", "departure_sec", "next_stop", "trip_id", "walk_sec"
        )

    def _lookups(self, requests: DataFrame) -> DataFrame:
        """Return one row per request, reachable stop and hour that may contain a matching departure."""
        origin = col("origin_stop_id")
        request_cols = ["request_id", "dow", "depart_sec", "arrive_sec"]
        walk_sec = ceil(slow_walk_seconds(col("distance_m"))).cast("int")
        walks = requests.join(self._warehouse.table(WALKS), origin == col("stop_id_a"))
        ready_sec = col("ready_sec")
        arrive_sec = col("arrive_sec")
        return (
            requests.select(
                *request_cols, origin.alias("stop_id"), lit(0).alias("walk_sec")
            )
            .union(walks.select(*request_cols, "stop_id_b", walk_sec))
            .withColumn("ready_sec", col("depart_sec") + col("walk_sec"))
            .where(ready_sec <= arrive_sec)
            .withColumn(
                "hour",
                explode(sequence(service_hour(ready_sec), service_hour(arrive_sec))),
            )
        )

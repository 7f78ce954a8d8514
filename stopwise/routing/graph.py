"""The routing graph: ride edges with their delay risk, and walking edges."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from stopwise.functions.ids import station_number, strip_platform_suffix
from stopwise.functions.times import HOUR, service_hour
from stopwise.operators.joins import join_splittable
from stopwise.operators.links import ANY_TIME_SLOT, SLOT_COLUMN

# A journey may use rides that arrive at most this long before the requested arrival time.
WINDOW_SEC = HOUR


@dataclass(frozen=True)
class Network:
    """Inputs to journey planning: timetable rides, walking edges and a risk table."""

    rides: DataFrame
    walks: DataFrame
    risk: DataFrame


def hour_slot(time_sec: Column) -> Column:
    """Return the lookup slot for the hour that contains `time_sec`."""
    return greatest(service_hour(time_sec), lit(0)) + 1


def window_slots(arrive_by_sec: Column) -> Column:
    """Return the hour slots covering the time window that ends at `arrive_by_sec`."""
    return sequence(hour_slot(arrive_by_sec - WINDOW_SEC), hour_slot(arrive_by_sec))


def filter_requested_slots(
    links: DataFrame, requests: DataFrame, slots: Column
) -> DataFrame:
    """Keep links that are valid at any time or whose slot is in at least one request's `slots` array."""
    requested_slots = requests.select(
        explode(array_append(slots, ANY_TIME_SLOT))
    ).distinct()
    # Safe to collect: time strings have two-digit hours, so there are at most a few hundred slots.
    return links.where(
        coalesce(SLOT_COLUMN, lit(ANY_TIME_SLOT)).isin(
            [slot for (slot,) in requested_slots.collect()]
        )
    )


def is_in_window(
    arrival_sec: Column, arrive_by_sec: Column, window_sec: int = WINDOW_SEC
) -> Column:
    """Return whether a ride arrives within the time window that ends at `arrive_by_sec`."""
    return arrival_sec.between(arrive_by_sec - window_sec, arrive_by_sec)


def risk_by_hour(risk: DataFrame) -> DataFrame:
    """Return `risk_sec` and `std_sec` per `station`, `dow` and `hour`, forward-filling by up to one hour.

    If the risk table has a `rained` column, it is included in the grouping key.
    """
    group_columns = ["dow", *(["rained"] if "rained" in risk.columns else [])]
    station = col("bpuic").cast("string").alias("station")
    return (
        risk.withColumn("age", explode(lit([0, 1])))
        .groupBy(station, *group_columns, (col("hour") + col("age")).alias("hour"))
        .agg(
            min_by("mean_delay", "age").alias("risk_sec"),
            min_by("std_dev_delay", "age").alias("std_sec"),
        )
    )


def with_risk(rides: DataFrame, risk: DataFrame) -> DataFrame:
    """Join each ride to the delay risk for its departure station and arrival hour, defaulting to 0."""
    return (
        rides.withColumn("station", strip_platform_suffix(col("from_stop")))
        .withColumn("hour", service_hour(col("arrival_sec")))
        .transform(
            join_splittable, risk_by_hour(risk), ["station", "dow", "hour"], "left"
        )
        .fillna(0.0, subset=["risk_sec", "std_sec"])
        .select(*rides.columns, "risk_sec", "std_sec")
    )


def routing_edges(
    network: Network, dow: int, arrive_sec: int, window_sec: int = WINDOW_SEC
) -> DataFrame:
    """Return all rides and walks available to a journey on weekday `dow` that arrives by `arrive_sec`."""
    available_rides = network.rides.where(
        (col("dow") == dow)
        & is_in_window(col("arrival_sec"), lit(arrive_sec), window_sec)
    )
    rides = with_risk(available_rides, network.risk).select(
        lit("transit").alias("edge_type"),
        "from_stop",
        "to_stop",
        "route_id",
        "trip_id",
        "instance",
        "arrival_sec",
        "travel_sec",
        "risk_sec",
        "std_sec",
    )
    walks = network.walks.drop("distance_m").withColumns(
        {"edge_type": lit("walk"), "risk_sec": lit(0.0), "std_sec": lit(0.0)}
    )
    return rides.unionByName(walks, allowMissingColumns=True)


def risk_weight() -> Column:
    """Return an edge's travel time plus its expected delay, rounded to whole seconds."""
    return F.round(col("travel_sec") + col("risk_sec")).cast("int")


def static_network(edges: DataFrame) -> DataFrame:
    """Return the minimum risk-adjusted and nominal travel times for each directly linked pair of stops."""
    return edges.groupBy("from_stop", "to_stop").agg(
        F.min(risk_weight()).alias("weight_sec"),
        F.min("travel_sec").alias("nominal_sec"),
    )


def build_incoming_adjacency(edges: DataFrame) -> DataFrame:
    """Group the edges of one time window into a sorted list of incoming edges per stop."""
    edge = struct(
        "from_stop", "edge_type", "arrival_sec", "travel_sec", "trip_id", "risk_sec"
    )
    return edges.groupBy("to_stop").agg(
        count("*").cast("int").alias("in_degree"),
        sort_array(collect_list(edge)).alias("incoming"),
    )


def compute_risk_coverage(rides: DataFrame, risk: DataFrame) -> DataFrame:
    """Count rides with and without risk data for their arrival stop, per weekday and hour."""
    has_risk = col("mean_delay").isNotNull()
    ride_count = col("count")
    return (
        rides.groupBy("dow", service_hour(col("arrival_sec")).alias("hour"), "to_stop")
        .count()
        .withColumn("bpuic", station_number(col("to_stop")))
        .join(risk, ["bpuic", "dow", "hour"], "left")
        .groupBy("dow", "hour")
        .agg(
            F.sum(ride_count).alias("edges"),
            F.sum(when(has_risk, ride_count).otherwise(0)).alias("with_risk"),
            F.sum(when(has_risk, 0).otherwise(ride_count)).alias("without_risk"),
            count_if(~has_risk).alias("stops_without_risk"),
        )
    )

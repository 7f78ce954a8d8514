"""Prune the parts of a network that no loop-free route of a search can use.

A dead end is a subgraph connected to the rest of the network through a single hub (an articulation point).
A loop-free route can start or end in one, but cannot pass through it. At a hub, a search therefore needs the
links of at most one dead end, instead of expanding into every town that the hub serves.

Each dead end has a hashed ID, stored as `gate`. Its links at the hub are assigned to dedicated slots that
other searches never read. A hash collision between two dead ends adds work but does not affect results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    desc,
    greatest,
    least,
    lit,
    pmod,
    transform,
    when,
)

from stopwise.operators.components import connected_components
from stopwise.operators.joins import join_splittable
from stopwise.operators.links import ANY_TIME_SLOT, SLOT_COLUMN
from stopwise.routing.graph import Network
from stopwise.sources import scratch

# Minimum number of neighbours for a hub. The choice of hubs affects search performance, not results.
HUB_DEGREE_THRESHOLD_CONF = "spark.stopwise.search.hubNeighbours"
HUB_DEGREE_THRESHOLD = 128
_MAX_HUBS = 64

# Time strings have two-digit hours, so even one slot per hour and weekday stays below _SLOTS_PER_GATE.
_SLOTS_PER_GATE = 2**10
_NUM_GATES = 2**20
_NO_GATE = 0


class DeadEnds:
    """Dead ends in the graph of all of a network's rides and walks, regardless of time."""

    def __init__(self, network: Network):
        endpoint_columns = ("from_stop", "to_stop")
        links = network.rides.select(*endpoint_columns).union(
            network.walks.select(*endpoint_columns)
        )
        edges = links.select(
            least(*endpoint_columns).alias("one"),
            greatest(*endpoint_columns).alias("other"),
        )
        edges = scratch.materialize(edges.distinct(), "neighbours")
        bidirectional_edges = edges.union(edges.select("other", "one"))
        self._hubs = _hubs(bidirectional_edges)
        if not self._hubs:
            return

        from_hub = col("one").isin(self._hubs)
        to_hub = col("other").isin(self._hubs)
        components = connected_components(
            edges.where(~from_hub & ~to_hub)
        ).withColumnRenamed("key", "other")
        entry_edges = bidirectional_edges.where(from_hub & ~to_hub).join(
            components, "other", "left"
        )
        dead_ends = (
            entry_edges.groupBy(coalesce("root", "other").alias("root"))
            .agg((F.min("one") == F.max("one")).alias("has_one_hub"))
            .where("has_one_hub")
        )
        dead_end_stops = join_splittable(components, dead_ends, ["root"]).select(
            "other", "root"
        )
        dead_end_stops = dead_end_stops.union(dead_ends.select("root", "root"))
        gate_id = (pmod(F.hash("root"), _NUM_GATES) + 1).alias("gate")
        self._gates = scratch.materialize(
            dead_end_stops.select("other", gate_id), "gates"
        )
        entry_edges = (
            bidirectional_edges.where(from_hub)
            .join(self._gates, "other")
            .select("one", "other", "gate")
        )
        self._entrances = scratch.materialize(entry_edges, "entrances")

    def with_gate(self, queries: DataFrame, endpoint: str) -> DataFrame:
        """Add `<endpoint>_gate`: the ID of the dead end containing `<endpoint>_stop_id`, or `_NO_GATE`."""
        stop_column = f"{endpoint}_stop_id"
        gate_column = f"{endpoint}_gate"
        if not self._hubs:
            return queries.withColumn(gate_column, lit(_NO_GATE))
        return queries.join(
            self._gates.toDF(stop_column, gate_column), stop_column, "left"
        ).fillna({gate_column: _NO_GATE})

    def is_open(self, endpoint: str) -> Column:
        """Return whether `<endpoint>_gate` is `_NO_GATE` or matches the row's origin or target gate."""
        return col(f"{endpoint}_gate").isin(
            _NO_GATE, col("origin_gate"), col("target_gate")
        )

    def gated(
        self, links: DataFrame, source_column: str, destination_column: str
    ) -> DataFrame:
        """Assign gate-specific slots to links, for a search from `source_column` to `destination_column`."""
        if not self._hubs:
            return links
        time_slot = coalesce(SLOT_COLUMN, lit(ANY_TIME_SLOT)) % _SLOTS_PER_GATE
        slot = time_slot + coalesce("gate", lit(_NO_GATE)) * _SLOTS_PER_GATE
        links_with_gate = links.join(
            self._entrances.toDF(source_column, destination_column, "gate"),
            [source_column, destination_column],
            "left",
        )
        return links_with_gate.withColumn(SLOT_COLUMN, slot).drop("gate")

    def slots(self, time_slots: Column, endpoint: str) -> Column:
        """Return the slots of `gated` links to read for a row at `stop` heading to its query's `endpoint`."""
        if not self._hubs:
            return time_slots
        gate_id = col(f"{endpoint}_gate")
        gate_slots = transform(
            array_append(time_slots, ANY_TIME_SLOT),
            lambda slot: slot + gate_id * _SLOTS_PER_GATE,
        )
        can_enter = col("stop").isin(self._hubs) & (gate_id != _NO_GATE)
        return when(can_enter, concat(time_slots, gate_slots)).otherwise(time_slots)


def _hubs(edges: DataFrame) -> list[str]:
    """Return the highest-degree stops.

    Stops far below the maximum degree are excluded: as hubs, they would invalidate more adjacent dead ends
    than they create.
    """
    min_degree = int(
        edges.sparkSession.conf.get(
            HUB_DEGREE_THRESHOLD_CONF, str(HUB_DEGREE_THRESHOLD)
        )
    )
    candidates = edges.groupBy("one").count().where(col("count") >= min_degree)
    top_candidates = candidates.orderBy(desc("count"), "one").take(_MAX_HUBS)
    return [
        stop
        for stop, degree in top_candidates
        if 4 * degree >= top_candidates[0]["count"]
    ]

"""Build itineraries by assigning trips and departure times to sequences of stops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    product,
    sequence,
    struct,
    when,
)

from stopwise.functions.stats import normal_cdf
from stopwise.operators.links import Links
from stopwise.operators.picking import first_per_key
from stopwise.operators.search import (
    DUE_COLUMN,
    MOVED_COLUMN,
    SEARCH_COLUMN,
    Lookup,
    Step,
    run_to_end,
)
from stopwise.routing.graph import (
    Network,
    hour_slot,
    is_in_window,
    window_slots,
    with_risk,
)
from stopwise.routing.requests import DistinctSearches
from stopwise.routing.transfers import slack_z_score

UNKNOWN_NAME = "Unknown"

_LEG_KEY = (SEARCH_COLUMN, "path_rank", "leg")

# Names and types of the columns that a leg copies from its selected edge.
_EDGE_FIELD_TYPES = {
    "edge_type": "string",
    "trip_id": "string",
    "instance": "int",
    "arrival_sec": "int",
    "travel_sec": "int",
    "risk_sec": "double",
    "std_sec": "double",
}


def build_itineraries(
    paths: DataFrame, requests: DataFrame, network: Network, stops: DataFrame
) -> DataFrame:
    """Return one row per path link, with its edge, departure time and confidence for the rest of the journey.

    Paths are backtracked from the requested arrival time. Each link uses the walk or ride with the latest
    departure; staying on the same vehicle for the next leg involves no wait. A link with no feasible edge
    is marked "none" and ends the backtracking. Duplicate requests have identical paths and are processed once.
    """
    searches = DistinctSearches(
        requests, ["origin_stop_id", "target_stop_id", "dow", "arrive_sec"]
    )
    paths = paths.withColumnRenamed("request_id", SEARCH_COLUMN).join(
        searches.rows, SEARCH_COLUMN
    )
    links = paths.withColumn("leg", explode(sequence(lit(1), "links"))).select(
        *_LEG_KEY,
        "dow",
        "arrive_sec",
        col("stops")[col("leg") - 1].alias("from_stop"),
        col("stops")[col("leg")].alias("to_stop"),
    )
    selected_edges = _backtrack_legs(paths, Links(_get_candidate_edges(links, network)))
    legs = with_stop_names(
        _with_confidence(links.join(selected_edges, list(_LEG_KEY), "left")), stops
    )
    return searches.answer(legs.fillna({"edge_type": "none"})).select(
        "request_id",
        "path_rank",
        "leg",
        "from_stop",
        "from_name",
        "to_stop",
        "to_name",
        "edge_type",
        "trip_id",
        "depart_sec",
        "travel_sec",
        "risk_sec",
        "confidence",
    )


def _get_candidate_edges(links: DataFrame, network: Network) -> DataFrame:
    """Return the rides and the walk available for each link, one `edge` struct per row."""
    rides_with_slot = network.rides.withColumn(
        "hour_slot", hour_slot(col("arrival_sec"))
    )
    rides = (
        links.withColumn("hour_slot", explode(window_slots(col("arrive_sec"))))
        .join(rides_with_slot, ["from_stop", "to_stop", "dow", "hour_slot"])
        .where(is_in_window(col("arrival_sec"), col("arrive_sec")))
    )
    rides = with_risk(rides, network.risk).withColumn("edge_type", lit("transit"))
    walks = links.join(network.walks, ["from_stop", "to_stop"]).withColumns(
        {"edge_type": lit("walk"), "risk_sec": lit(0.0)}
    )
    return rides.unionByName(walks, allowMissingColumns=True).select(
        *(col(name).alias(f"for_{name}") for name in _LEG_KEY),
        struct(*_EDGE_FIELD_TYPES).alias("edge"),
    )


def _backtrack_legs(paths: DataFrame, candidates: Links) -> DataFrame:
    """Select an edge for each leg, adding `depart_sec` and, where the traveller alights, `wait_sec`."""
    edge = col("edge")
    departure = col("depart_sec")
    stays_aboard = (edge["trip_id"] == col("trip_id")) & (
        edge["instance"] == col("instance")
    )
    wait_sec = when(~stays_aboard.eqNullSafe(True), departure - edge["arrival_sec"])
    wait_or_zero = coalesce(wait_sec, lit(0))
    previous_leg_key = {f"for_{name}": col(name) for name in _LEG_KEY} | {
        "for_leg": col("leg") - 1
    }
    step = Step(
        lookups=[Lookup(candidates, previous_leg_key)],
        valid=edge.isNotNull() & (wait_or_zero >= 0),
        becomes={
            **{name: edge[name] for name in _EDGE_FIELD_TYPES},
            "leg": col("for_leg"),
            "wait_sec": wait_sec,
            "depart_sec": departure - wait_or_zero - edge["travel_sec"],
        },
    )
    sentinel_legs = paths.select(
        SEARCH_COLUMN,
        "path_rank",
        (col("links") + 1).alias("leg"),
        col("arrive_sec").alias("depart_sec"),
        *(
            lit(None).cast(data_type).alias(name)
            for name, data_type in {**_EDGE_FIELD_TYPES, "wait_sec": "int"}.items()
        ),
    )
    sort_order = [
        departure.desc(),
        asc_nulls_last("trip_id"),
        col("instance"),
        col("arrival_sec"),
    ]
    return run_to_end(
        sentinel_legs,
        step,
        lambda df, _: first_per_key(df, _LEG_KEY, sort_order).withColumnRenamed(
            MOVED_COLUMN, DUE_COLUMN
        ),
    )


def _with_confidence(legs: DataFrame) -> DataFrame:
    """Add `confidence`, the product of the on-time probabilities from each leg to the end of its path.

    Legs that precede a leg with no edge are dropped.
    """
    backward_window = Window.partitionBy(SEARCH_COLUMN, "path_rank").orderBy(
        desc("leg")
    )
    wait_sec = col("wait_sec")
    is_missing = col("edge_type").isNull()
    on_time_probability = when(wait_sec.isNull(), 1.0).otherwise(
        normal_cdf(col("margin"))
    )
    return (
        legs.withColumn(
            "margin", slack_z_score(wait_sec, col("risk_sec"), col("std_sec"))
        )
        .withColumn(
            "confidence",
            when(~is_missing, product(on_time_probability).over(backward_window)),
        )
        .withColumn("missing_links", count_if(is_missing).over(backward_window))
        .where(col("missing_links") <= 1)
    )


def with_stop_names(legs: DataFrame, stops: DataFrame) -> DataFrame:
    """Add `from_name` and `to_name`."""
    stop_names = stops.select("stop_id", "stop_name").distinct()
    for endpoint in ("from", "to"):
        legs = legs.join(
            stop_names.toDF(f"{endpoint}_stop", f"{endpoint}_name"),
            f"{endpoint}_stop",
            "left",
        )
    return legs.fillna(UNKNOWN_NAME, subset=["from_name", "to_name"])

"""The k shortest loop-free paths by risk-adjusted travel time, excluding waiting time.

Paths are ordered by total time, then by number of links, then by their stop IDs starting from the origin.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_prepend,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from stopwise.functions.times import HOUR, WEEKDAY_NAMES
from stopwise.operators.links import SLOT_COLUMN, Links
from stopwise.operators.search import (
    DUE_COLUMN,
    MOVED_COLUMN,
    SEARCH_COLUMN,
    Lookup,
    Step,
    run_to_end,
)
from stopwise.routing.dead_ends import DeadEnds
from stopwise.routing.graph import (
    WINDOW_SEC,
    Network,
    hour_slot,
    filter_requested_slots,
    risk_weight,
    with_risk,
)
from stopwise.routing.requests import DistinctSearches

MAX_PATH_SEC = 2 * HOUR

# Branches whose estimated total is within this margin of the best estimate are expanded. The margin grows
# by the widening factor on each iteration. Both values affect search performance, not results.
_SEARCH_MARGIN_SEC = 120
_WIDENING_FACTOR = 4

_QUERY_COLUMNS = (SEARCH_COLUMN, "dow", "arrive_sec", "origin_gate", "target_gate")
_PATH_COLUMNS = ("total_sec", "links", "stops")


def find_k_shortest_paths(
    requests: DataFrame, network: Network, k: int = 2, limit_sec: int = MAX_PATH_SEC
) -> DataFrame:
    """Return the `k` shortest paths for each request, with `path_rank`, `total_sec`, `links` and `stops`.

    A backward search from the target finds the shortest path, along with the remaining travel time from
    every closer stop. Each subsequent path is the shortest one that branches off those already found
    (Yen, 1971). All branches of all requests are searched together, using the remaining time as a lower
    bound for early pruning. A search only enters the dead ends that contain its origin or target.
    """
    searches = DistinctSearches(
        requests, ["origin_stop_id", "target_stop_id", "dow", "arrive_sec"]
    )
    dead_ends = DeadEnds(network)
    queries = dead_ends.with_gate(
        dead_ends.with_gate(searches.rows, "origin"), "target"
    )
    links = filter_requested_slots(
        _build_static_links(network), requests, _window_day_slots()
    )
    incoming = Links(dead_ends.gated(links, "to_stop", "from_stop"))
    paths_to_target = _search_backwards(
        queries, incoming, dead_ends.slots(_window_day_slots(), "origin"), limit_sec
    )
    paths = _get_best_complete_paths(paths_to_target, 1)
    if k > 1:
        outgoing = Links(dead_ends.gated(incoming.rows, "from_stop", "to_stop"))
        remaining_times = paths_to_target.select(
            SEARCH_COLUMN, "stop", "total_sec"
        ).join(paths, SEARCH_COLUMN, "left_semi")
        remaining_times = Links(
            remaining_times.toDF("for_search", "at_stop", "rest_sec")
        )
        forward_step = _build_forward_step(
            outgoing,
            remaining_times,
            dead_ends.slots(_window_day_slots(), "target"),
            limit_sec,
        )
        for rank in range(2, k + 1):
            paths = paths.unionByName(
                _get_best_complete_paths(
                    _search_best_first(_get_path_prefixes(paths), forward_step), rank
                )
            )
    return searches.answer(paths.select(SEARCH_COLUMN, "path_rank", *_PATH_COLUMNS))


def _build_static_links(network: Network) -> DataFrame:
    """Build the weighted links for all time windows at once, rather than one graph per window.

    Rides with the same stops, weight, weekday and hour are merged into one link spanning their first and
    last arrival. A window is at least an hour long, so if it overlaps that span it contains one of the two.
    """
    slot = _day_slot(hour_slot(col("arrival_sec"))).alias(SLOT_COLUMN)
    rides = (
        with_risk(network.rides, network.risk)
        .groupBy("from_stop", "to_stop", risk_weight().alias("weight"), slot)
        .agg(
            F.min("arrival_sec").alias("usable_from"),
            (F.max("arrival_sec") + WINDOW_SEC).alias("usable_until"),
        )
    )
    walks = network.walks.select(
        "from_stop", "to_stop", col("travel_sec").alias("weight")
    )
    return rides.unionByName(walks, allowMissingColumns=True)


def _day_slot(hour: Column) -> Column:
    """Combine an hour slot and the weekday into a single slot, since weights differ by weekday."""
    return hour * len(WEEKDAY_NAMES) + col("dow")


def _window_day_slots() -> Column:
    offsets_sec = range(0, WINDOW_SEC + HOUR, HOUR)
    return array(
        *(_day_slot(hour_slot(col("arrive_sec") - offset)) for offset in offsets_sec)
    )


def _build_usable_link_lookup(links: Links, end: str) -> Lookup:
    is_usable = col("arrive_sec").between(col("usable_from"), col("usable_until"))
    return Lookup(links, {end: col("stop")}, col("usable_from").isNull() | is_usable)


def _extend_path(
    stop: str, add_element: Callable[[str, Column], Column]
) -> dict[str, Column]:
    """Return the column updates that extend a path by one link, prepended or appended by `add_element`."""
    return {
        "stop": col(stop),
        "total_sec": col("total_sec") + col("weight"),
        "links": col("links") + 1,
        "stops": add_element("stops", col(stop)),
        "weights": add_element("weights", col("weight")),
    }


def _search_backwards(
    queries: DataFrame, links: Links, slots: Column, limit_sec: int
) -> DataFrame:
    """Find the shortest path to the target from the origin and from every stop that is no farther away."""
    updates = _extend_path("from_stop", array_prepend)
    within_limit = updates["total_sec"] <= limit_sec
    step = Step(
        [_build_usable_link_lookup(links, "to_stop")],
        within_limit,
        updates,
        slots=slots,
    )
    seeds = queries.select(
        *_QUERY_COLUMNS,
        col("origin_stop_id").alias("goal"),
        col("target_stop_id").alias("stop"),
        array("target_stop_id").alias("stops"),
        array().cast("array<int>").alias("weights"),
        *(
            lit(0).alias(name)
            for name in ("branch", "total_sec", "links", "at_least_sec")
        ),
    )
    should_expand = col(MOVED_COLUMN) & (col("stop") != col("goal"))
    return run_to_end(
        seeds,
        step,
        lambda df, _: _prune_candidates(df)
        .withColumn(DUE_COLUMN, should_expand)
        .drop(MOVED_COLUMN),
    )


def _build_forward_step(
    links: Links, remaining_times: Links, slots: Column, limit_sec: int
) -> Step:
    """Build the step that appends one link and sets `at_least_sec`, a lower bound on the remaining time."""
    # A stop that the backward search didn't reach is either farther from the target than the origin or unusable.
    lower_bound = coalesce("rest_sec", "best_sec")
    updates = _extend_path("to_stop", array_append)
    return Step(
        [
            _build_usable_link_lookup(links, "from_stop"),
            Lookup(
                remaining_times,
                {"for_search": col(SEARCH_COLUMN), "at_stop": col("to_stop")},
            ),
        ],
        valid=(updates["total_sec"] + lower_bound <= limit_sec)
        & ~array_contains("stops", col("to_stop"))
        & ~array_contains("taken", col("to_stop")),
        becomes={**updates, "at_least_sec": lower_bound, "taken": array()},
        slots=slots,
    )


def _get_path_prefixes(paths: DataFrame) -> DataFrame:
    """Return every distinct prefix of `paths`, with the next stops already used after it in `taken`."""
    num_links = col("links")
    prefixes = (
        paths.withColumn(
            "best_sec", F.min("total_sec").over(Window.partitionBy(SEARCH_COLUMN))
        )
        .withColumn("links", explode(sequence(lit(0), num_links - 1)))
        .withColumns(
            {
                "goal": element_at("stops", -1),
                "stop": col("stops")[num_links],
                "next_stop": col("stops")[num_links + 1],
                "stops": F.slice("stops", 1, num_links + 1),
                "weights": F.slice("weights", 1, num_links),
            }
        )
    )
    return (
        prefixes.groupBy(
            *_QUERY_COLUMNS, "best_sec", "goal", "stop", "links", "stops", "weights"
        )
        .agg(
            collect_set("next_stop").alias("taken"),
            struct(F.min("path_rank").alias("path_rank"), num_links).alias("branch"),
        )
        .withColumn(
            "total_sec", aggregate("weights", lit(0), lambda acc, weight: acc + weight)
        )
        .withColumn("at_least_sec", lit(0))
    )


def _search_best_first(seeds: DataFrame, step: Step) -> DataFrame:
    """Expand the paths with the lowest estimated totals first.

    The rest are deferred, and most of them are pruned once the first path reaches the goal.
    """
    is_open = (col(MOVED_COLUMN) | col("waits")) & (col("stop") != col("goal"))
    estimated_total = when(is_open, col("total_sec") + col("at_least_sec"))
    gap_to_best = estimated_total - F.min(estimated_total).over(
        Window.partitionBy(SEARCH_COLUMN)
    )

    def prune(df: DataFrame, iteration: int) -> DataFrame:
        within_margin = gap_to_best <= float(
            _SEARCH_MARGIN_SEC * _WIDENING_FACTOR**iteration
        )
        return (
            _prune_candidates(df)
            .withColumns(
                {DUE_COLUMN: is_open & within_margin, "waits": is_open & ~within_margin}
            )
            .drop(MOVED_COLUMN)
        )

    return run_to_end(seeds.withColumn("waits", lit(False)), step, prune)


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the best path per branch and stop, unless its estimated total exceeds that of the best path to `goal`."""
    at_goal = col("stop") == col("goal")
    stop_window = Window.partitionBy(SEARCH_COLUMN, "branch", "stop").orderBy(
        *_PATH_COLUMNS, MOVED_COLUMN
    )
    upper_bound = F.min(when(at_goal, col("total_sec"))).over(
        Window.partitionBy(SEARCH_COLUMN)
    )
    within_bound = coalesce(
        col("total_sec") + col("at_least_sec") <= upper_bound, lit(True)
    )
    best_per_stop = candidates.withColumn(
        "keep", row_number().over(stop_window) == 1
    ).where("keep")
    return best_per_stop.withColumn("keep", within_bound).where("keep").drop("keep")


def _get_best_complete_paths(labels: DataFrame, rank: int) -> DataFrame:
    """Return each search's best path among those that reached the goal."""
    return (
        labels.where(col("stop") == col("goal"))
        .groupBy(*_QUERY_COLUMNS)
        .agg(F.min(struct(*_PATH_COLUMNS, "weights")).alias("path"))
        .select(*_QUERY_COLUMNS, lit(rank).alias("path_rank"), "path.*")
    )

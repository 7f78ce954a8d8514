"""Model delay propagation between stops as a Markov chain over delay buckets, fitted per link.

Delays along a run are strongly correlated: a vehicle that is five minutes late at one stop is likely to be
late at the next. The chain has one transition matrix per link (a pair of consecutive stations). Multiplying
these along a ride gives the state distribution at its final stop.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    element_at,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from stopwise.delays.events import PLAUSIBLE_DELAY_SEC, RUN_KEY
from stopwise.functions.ids import strip_platform_suffix
from stopwise.functions.times import seconds_between
from stopwise.operators.joins import join_splittable
from stopwise.sources import scratch
from stopwise.sources.literal import create_literal_df

# A delay's state is the number of these thresholds it exceeds.
STATE_LIMITS_SEC = (60, 120, 300)
STATES = range(len(STATE_LIMITS_SEC) + 1)


def delay_state(delay_sec: Column) -> Column:
    """Map a delay to its state index, where 0 is on time."""
    return sum((delay_sec > limit).cast("int") for limit in STATE_LIMITS_SEC)


def propagate_state_probabilities(
    chances: Sequence[Column] | Column, link: Column
) -> list[Column]:
    """Multiply the state distribution `chances` by the transition matrix `link`."""
    return [sum(chances[i] * link[i][j] for i in STATES) for j in STATES]


def slack_lookup_key(slack_sec: Column) -> Column:
    """Map a non-negative slack to the `second` join key of `DelayChain.slack_table`."""
    return least(floor(slack_sec), lit(PLAUSIBLE_DELAY_SEC[1]))


def probability_within_slack(
    chances: Sequence[Column] | Column, fits: Column
) -> Column:
    """Return the probability that the delay is within the slack; exactly 1 if `fits` is 1 for all possible states."""
    return greatest(
        1 - sum(chances[state] * (1 - fits[state]) for state in STATES), lit(0.0)
    )


def extract_delay_transitions(stop_events: DataFrame) -> DataFrame:
    """Return the station, delay and state of each call with a known delay, plus the next station and state.

    Delays use the arrival time, falling back to the departure time. Duplicates resolve to the latest actual time.
    """
    has_arrival = col("arr_time").isNotNull()
    calls = (
        stop_events.select(
            *RUN_KEY,
            "bpuic",
            coalesce("arr_time", "dep_time").alias("planned"),
            when(has_arrival, col("arr_actual"))
            .otherwise(col("dep_actual"))
            .alias("actual"),
        )
        .dropna()
        .groupBy(*RUN_KEY, "bpuic", "planned")
        .agg(seconds_between(col("planned"), F.max("actual")).alias("delay_sec"))
    )
    station = col("bpuic").cast("string")
    state = delay_state(col("delay_sec"))
    run_window = Window.partitionBy(*RUN_KEY).orderBy("planned", "bpuic")
    return calls.select(
        station.alias("from_station"),
        "delay_sec",
        state.alias("state"),
        lead(station).over(run_window).alias("to_station"),
        lead(state).over(run_window).alias("next_state"),
    )


def station_patterns(stop_times: DataFrame) -> DataFrame:
    """Return the distinct sequences of two or more `stations` served by the timetable's trips."""
    call = struct(
        "stop_sequence", strip_platform_suffix(col("stop_id")).alias("station")
    )
    return (
        stop_times.where(col("stop_id").isNotNull())
        .groupBy("pub_date", "trip_id")
        .agg(sort_array(collect_set(call))["station"].alias("stations"))
        .select("stations")
        .where(size("stations") > 1)
        .distinct()
    )


class DelayChain:
    """Markov chain of delay states, fitted on stop events.

    Each link's counts are smoothed with one pseudo-count per source state, using the network-wide distribution
    as the prior. Rarely observed links stay close to the prior, and unobserved links fall back to it.

    Attributes:
        overall: Network-wide transition matrix. A state with no observed transitions is absorbing.
        links: Transition count (`steps`) and matrix (`chances`) per observed `from_station` and `to_station`.
    """

    def __init__(self, stop_events: DataFrame):
        conditions = [
            [(col("state") == i) & (col("next_state") == j) for j in STATES]
            for i in STATES
        ]
        counts = array(*(array(*map(count_if, row)) for row in conditions))
        self._steps, metrics = scratch.materialize_with_metrics(
            extract_delay_transitions(stop_events), "steps", counts=counts
        )
        totals = np.array(metrics["counts"], float)
        totals += np.diag(totals.sum(axis=1) == 0)
        self.overall = (totals / totals.sum(axis=1, keepdims=True)).tolist()
        matrix_rows = (
            _smooth_counts([col("counts")[i][j] for j in STATES], self.overall[i])
            for i in STATES
        )
        self.links = (
            self._steps.where(col("to_station").isNotNull())
            .groupBy("from_station", "to_station")
            .agg(F.count("*").alias("steps"), counts.alias("counts"))
            .select(
                "from_station",
                "to_station",
                "steps",
                array(*matrix_rows).alias("chances"),
            )
        )

    def link_table(self) -> DataFrame:
        """Explode `links` to one row per `from_state`, with probability columns `p0`, `p1` and so on."""
        by_state = self.links.select(
            "*", posexplode("chances").alias("from_state", "reached")
        )
        return by_state.select(
            "from_station",
            "to_station",
            "from_state",
            *_to_probability_columns(col("reached")),
        )

    def stretches(self, patterns: DataFrame) -> DataFrame:
        """Compute the final state distribution per `stretch` (consecutive stations) and `from_state`.

        One cumulative product covers all stretches that start at the same position in a pattern. A stretch
        shared by several patterns is multiplied in the same order in each, so deduplication is deterministic.
        """
        start = col("start")
        stations = col("stations")
        suffixes = (
            self._with_links(patterns)
            .withColumn("start", explode(sequence(lit(1), size("links"))))
            .select(
                *(
                    F.slice(name, start, size(name)).alias(name)
                    for name in ("stations", "links")
                )
            )
            .distinct()
            .withColumn("from_state", explode(lit(list(STATES))))
        )
        one_hot_state = array(
            *((col("from_state") == state).cast("double") for state in STATES)
        )
        cumulative_products = aggregate(
            "links",
            array(one_hot_state),
            lambda acc, link: array_append(
                acc, _apply_transition(element_at(acc, -1), link)
            ),
        )
        stretch = array_join(F.slice(stations, 1, col("links_ridden") + 1), ":")
        return (
            suffixes.select(
                stations,
                "from_state",
                posexplode(cumulative_products).alias("links_ridden", "reached"),
            )
            .where("links_ridden > 0")
            .select(
                stretch.alias("stretch"),
                "from_state",
                *_to_probability_columns(col("reached")),
            )
            .dropDuplicates(["stretch", "from_state"])
        )

    def with_chance_in_time(self, rides: DataFrame) -> DataFrame:
        """Add `chance_in_time`, the probability that a ride along `stations` ends at most `slack_sec` (>= 0) late.

        The initial distribution comes from the first station's calls, smoothed in the same way as links. Within
        the state containing the slack, delays follow the network-wide distribution of plausible delays.
        """
        final_distributions = (
            self._with_links(rides.select("stations").distinct())
            .withColumn("from_station", col("stations")[0])
            .transform(self._with_start)
            .select(
                "stations",
                aggregate("links", "at_start", _apply_transition).alias("at_end"),
            )
        )
        return (
            join_splittable(rides, final_distributions, ["stations"])
            .withColumn("second", slack_lookup_key(col("slack_sec")))
            .join(self.slack_table(), "second")
            .select(
                *rides.columns,
                probability_within_slack(col("at_end"), col("fits")).alias(
                    "chance_in_time"
                ),
            )
        )

    def on_links(self, station_pairs: DataFrame) -> DataFrame:
        """Add the columns needed to propagate delays link by link to (from_station, to_station) pairs.

        `boarded` is the state distribution at the end of the link for a ride that begins at its start.
        `carried` is the link's transition matrix, used for rides that began earlier.
        """
        transition_matrix = coalesce("chances", lit(self.overall))
        return (
            join_splittable(
                self._with_start(station_pairs),
                self.links,
                ["from_station", "to_station"],
                "left",
            )
            .withColumn("carried", transition_matrix)
            .select(
                *station_pairs.columns,
                "carried",
                _apply_transition(col("at_start"), col("carried")).alias("boarded"),
            )
        )

    def slack_table(self) -> DataFrame:
        """Return each state's delay CDF (`fits`) per whole `second` of slack, up to the maximum plausible delay."""
        histogram = self._calls_per_second
        seconds = np.arange(len(histogram))
        slack_state = np.searchsorted(STATE_LIMITS_SEC, seconds)[:, None]
        states = np.array(STATES)
        cumulative_counts = np.cumsum(
            histogram[:, None] * (slack_state == states), axis=0
        )
        cdf = np.where(
            slack_state > states,
            1.0,
            cumulative_counts / cumulative_counts[-1].clip(min=1),
        )
        return create_literal_df(
            self._steps.sparkSession,
            enumerate(cdf),
            "second bigint, fits array<double>",
        )

    @property
    def _plausible(self) -> DataFrame:
        return self._steps.where(col("delay_sec").between(*PLAUSIBLE_DELAY_SEC))

    @cached_property
    def _calls_per_second(self) -> np.ndarray:
        """Histogram of plausible delays in one-second bins. Negative delays are clamped to 0."""
        histogram = np.zeros(PLAUSIBLE_DELAY_SEC[1] + 1)
        for delay_sec, count in (
            self._plausible.groupBy(greatest("delay_sec", lit(0))).count().collect()
        ):
            histogram[delay_sec] = count
        return histogram

    def _with_start(self, df: DataFrame) -> DataFrame:
        """Add `at_start`, the initial state distribution for a ride that begins at `from_station`."""
        state_counts = np.add.reduceat(
            self._calls_per_second, [0, *np.add(STATE_LIMITS_SEC, 1)]
        )
        state_counts[0] += not state_counts.any()
        prior = (state_counts / state_counts.sum()).tolist()
        smoothed = _smooth_counts(
            [count_if(col("state") == state) for state in STATES], prior
        )
        initial_distributions = self._plausible.groupBy("from_station").agg(
            smoothed.alias("at_start")
        )
        joined = join_splittable(df, initial_distributions, ["from_station"], "left")
        return joined.withColumn("at_start", coalesce("at_start", lit(prior)))

    def _with_links(self, patterns: DataFrame) -> DataFrame:
        """Add `links`, the ordered transition matrices, to distinct `stations` sequences."""
        stations = col("stations")
        position = col("place")
        endpoints = {
            "from_station": stations[position - 1],
            "to_station": stations[position],
        }
        link = struct(position, coalesce("chances", lit(self.overall)).alias("chances"))
        return (
            patterns.withColumn("place", explode(sequence(lit(1), size(stations) - 1)))
            .withColumns(endpoints)
            .transform(join_splittable, self.links, list(endpoints), "left")
            .groupBy(stations)
            .agg(sort_array(collect_list(link))["chances"].alias("links"))
        )


def _smooth_counts(counts: list[Column], prior: list[float]) -> Column:
    total = sum(counts) + 1
    return array(
        *(
            (count + pseudo_count) / total
            for count, pseudo_count in zip(counts, prior, strict=True)
        )
    )


def _apply_transition(chances: Column, link: Column) -> Column:
    return array(*propagate_state_probabilities(chances, link))


def _to_probability_columns(chances: Column) -> list[Column]:
    return [chances[state].alias(f"p{state}") for state in STATES]

"""Models that track vehicle delay along a partial route and the probability that it stays within a slack.

A model only supplies column expressions and lookup tables, so `grow_routes` is exact with any of them.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from stopwise.delays.propagation import (
    STATES,
    DelayChain,
    propagate_state_probabilities,
    probability_within_slack,
    slack_lookup_key,
)
from stopwise.functions.ids import strip_platform_suffix
from stopwise.functions.stats import normal_cdf
from stopwise.operators.links import Links
from stopwise.operators.search import Lookup
from stopwise.routing.transfers import slack_z_score


class DelayModel(ABC):
    """Distribution of a vehicle's delay at the alighting stop. Vehicles are assumed to be independent.

    Attributes:
        figures: Names of the parameters that describe the delay distribution at the end of a ride.
    """

    figures: tuple[str, ...]

    @abstractmethod
    def after_ride(self, last_ride: Column, stays_aboard: Column) -> list[Column]:
        """Return the `figures` after the current ride, given those of the previous ride."""

    @abstractmethod
    def judge(self, last_ride: Column, slack_sec: Column) -> dict[str, Column]:
        """Return columns to add in order, ending with `in_time`, the probability of a delay within the slack."""

    @abstractmethod
    def pruning_risk(self, risk: DataFrame) -> DataFrame:
        """Return the risk table rows that can be used to prune connections before the route search."""

    def lookups(self, slack_sec: Column) -> list[Lookup]:
        """Return the lookups that the expressions need in addition to the current link."""
        return []


class NormalDelays(DelayModel):
    """Normal delays with the risk table's mean and standard deviation, independent of the boarding stop."""

    figures = ("risk_sec", "std_sec")

    def after_ride(self, last_ride: Column, stays_aboard: Column) -> list[Column]:
        return [col(name) for name in self.figures]

    def judge(self, last_ride: Column, slack_sec: Column) -> dict[str, Column]:
        z_score = slack_z_score(slack_sec, last_ride["risk_sec"], last_ride["std_sec"])
        return {"margin": z_score, "in_time": normal_cdf(col("margin"))}

    def pruning_risk(self, risk: DataFrame) -> DataFrame:
        return risk


class PropagatedDelays(DelayModel):
    """Delays propagated along `rides` by a `DelayChain`, starting from the boarding stop.

    A route holds a probability for each delay state and multiplies this vector by one link's transition matrix
    per ride. Matrices are therefore needed only for consecutive stations, not for every pair of stops on a line.
    """

    figures = tuple(f"p{state}" for state in STATES)

    def __init__(self, chain: DelayChain, rides: DataFrame):
        station_columns = [
            station.alias(name) for name, station in _station_columns().items()
        ]
        self._links = Links(chain.on_links(rides.select(station_columns).distinct()))
        self._slacks = Links(chain.slack_table())

    def after_ride(self, last_ride: Column, stays_aboard: Column) -> list[Column]:
        propagated = propagate_state_probabilities(
            [last_ride[name] for name in self.figures], col("carried")
        )
        return [
            when(stays_aboard, propagated[state]).otherwise(col("boarded")[state])
            for state in STATES
        ]

    def judge(self, last_ride: Column, slack_sec: Column) -> dict[str, Column]:
        return {
            "in_time": probability_within_slack(
                [last_ride[name] for name in self.figures], col("fits")
            )
        }

    def pruning_risk(self, risk: DataFrame) -> DataFrame:
        # The probability of making a connection depends on the boarding stop, so none can be pruned up front.
        return risk.limit(0)

    def lookups(self, slack_sec: Column) -> list[Lookup]:
        return [
            Lookup(self._links, _station_columns()),
            Lookup(self._slacks, {"second": slack_lookup_key(slack_sec)}),
        ]


def _station_columns() -> dict[str, Column]:
    return {
        f"{endpoint}_station": strip_platform_suffix(col(f"{endpoint}_stop"))
        for endpoint in ("from", "to")
    }

"""Batch journey planning from a region's persisted stages."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stopwise.delays.propagation import DelayChain
from stopwise.functions.times import Period
from stopwise.plans.once import computed_once
from stopwise.plans.region import Region
from stopwise.routing.delay_models import PropagatedDelays
from stopwise.routing.graph import Network
from stopwise.routing.itineraries import build_itineraries
from stopwise.routing.paths import find_k_shortest_paths
from stopwise.routing.requests import STATUS_OK, validate_requests
from stopwise.session import run_concurrently


class Planner:
    """Plans journeys within one region for `requests`, which defaults to the `journey_requests` table.

    `risk` supplies the risk table and defaults to the observed risk for the region's year. Invalid
    requests are quarantined in the `rejected_requests` stage with their rejection reason. Outputs that
    depend on the requests are always rewritten, while the region's own stages are reused.
    """

    def __init__(
        self,
        region: Region,
        requests: DataFrame | None = None,
        risk: Callable[[], DataFrame] | None = None,
    ):
        self.region = region
        self._submitted = (
            region.tables["journey_requests"] if requests is None else requests
        )
        self._risk = risk or (lambda: region.observed_risk)

    def check(self) -> DataFrame:
        """Validate all requests, returning each with its `status` and its times in seconds."""
        return validate_requests(self._submitted, self.region.stops)

    @computed_once
    def requests(self) -> DataFrame:
        """The requests that passed validation."""
        store = self.region.store
        is_valid = col("status") == STATUS_OK
        checked_df = store.write("checked_requests", self.check())
        store.write("rejected_requests", checked_df.where(~is_valid))
        return checked_df.where(is_valid)

    @computed_once
    def network(self) -> Network:
        """The region's ride and walking edges, with the risk table."""
        region = self.region
        loaders = [lambda: region.rides, lambda: region.walks, self._risk]
        return Network(*run_concurrently(region.spark, loaders))

    def inputs(self) -> tuple[DataFrame, Network]:
        """Build `requests` and `network` concurrently and return both."""
        return tuple(
            run_concurrently(
                self.region.spark, [lambda: self.requests, lambda: self.network]
            )
        )

    def propagated_delays(self, period: Period | None = None) -> PropagatedDelays:
        """Model delay propagation along the network's links during `period` (default: the region's year)."""
        in_training_period = (period or self.region.year).holds(col("operating_day"))
        events = self.region.tables["stop_events"].where(in_training_period)
        chain, (_, network) = run_concurrently(
            self.region.spark, [lambda: DelayChain(events), self.inputs]
        )
        return PropagatedDelays(chain, network.rides)

    def deliver(self, name: str, results_df: DataFrame) -> DataFrame:
        """Write `results_df` to stage `name`, and valid requests without a result to `<name>_unanswered`."""
        store = self.region.store
        written_df = store.write(name, results_df)
        store.write(
            f"{name}_unanswered",
            self.requests.join(written_df, "request_id", "left_anti"),
        )
        return written_df

    def plan_itineraries(self, k: int = 2) -> DataFrame:
        """Compute and write the legs of each request's `k` shortest paths."""
        requests, network = self.inputs()
        paths = self.region.store.write(
            "journey_paths", find_k_shortest_paths(requests, network, k)
        )
        legs = build_itineraries(paths, requests, network, self.region.network_stops)
        return self.deliver("journey_itineraries", legs)

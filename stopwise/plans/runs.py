"""Pipeline stages that build trip trajectories and training features from the real-time archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stopwise.defaults import TIMETABLE_WEEK
from stopwise.delays import features, punctuality, trajectories
from stopwise.delays.trajectories import FREQUENT_TRIP_MIN_DAYS
from stopwise.functions.times import Period
from stopwise.network import stops
from stopwise.plans.once import computed_once
from stopwise.plans.region import Region
from stopwise.session import run_concurrently


class Runs:
    """Stages that build the trajectories of a region's frequent trips, persisted in the region's store."""

    def __init__(
        self,
        region: Region,
        min_days: int = FREQUENT_TRIP_MIN_DAYS,
        operators: Sequence[str] | None = None,
        week: Period = TIMETABLE_WEEK,
    ):
        self._region = region
        self._events = region.tables["stop_events"]
        self._min_days = min_days
        self._operators = operators
        self._week = week
        self.store = region.store.with_settings(
            min_days=min_days, operators=operators, week=week
        )

    @computed_once
    def frequent_trips(self) -> DataFrame:
        """Trips that served the region on at least `min_days` days of the year."""
        region = self._region

        def find_frequent_trips() -> DataFrame:
            region_stops = stops.get_week_stops(
                region.tables["stops"], region.shapes, self._week
            )
            return trajectories.frequent_trips(
                self._events, region_stops, region.year, self._min_days, self._operators
            )

        return self.store.stage("frequent_trips", find_frequent_trips)

    @computed_once
    def circuit_events(self) -> DataFrame:
        """The year's stop events for the vehicle duties of the frequent trips."""
        year = self._region.year
        return self.store.stage(
            "circuit_events",
            lambda: trajectories.circuit_events(
                self._events, self.frequent_trips, year
            ),
        )

    @computed_once
    def trajectories(self) -> DataFrame:
        """Circuit events sequenced within each run, with times relative to the start of the run."""
        return self.store.stage(
            "trip_trajectories", lambda: trajectories.trajectories(self.circuit_events)
        )

    def matrices(self) -> tuple[DataFrame, DataFrame]:
        """Return the persisted planned and actual times, with days as arrays and pivoted to columns."""
        matrix = self.store.stage(
            "planned_actual_matrix",
            lambda: punctuality.planned_actual_matrix(self.trajectories),
        )
        return matrix, self.store.stage(
            "planned_actual_wide", lambda: punctuality.pivot_days(matrix)
        )

    def delay_flags(self) -> DataFrame:
        """Flag off-schedule arrivals and departures for runs that started on time."""
        return punctuality.delay_flags(
            punctuality.planned_actual_matrix(self.trajectories)
        )

    def delay_features(self) -> DataFrame:
        """Build training features from the calls in the trajectories."""
        region = self._region
        trip_trajectories, region_stops, weather = run_concurrently(
            region.spark,
            [lambda: self.trajectories, lambda: region.stops, region.regional_weather],
        )
        return features.trip_delay_features(trip_trajectories, region_stops, weather)


def build_event_features(region: Region) -> DataFrame:
    """Build a training row for every archived event, enriched with weather data for `region`."""
    region.prepare("stops", "weather_stations")
    return features.event_history_features(
        region.tables["stop_events"], region.stops, region.regional_weather()
    )

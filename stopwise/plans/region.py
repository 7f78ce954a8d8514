"""Preprocessing pipeline for a set of regions: stops, weather, delay history and ride edges."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stopwise.defaults import YEAR
from stopwise.delays import history, risk
from stopwise.functions.times import Period
from stopwise.network import rides, stitching, stops, timetable, walking
from stopwise.operators.counting import row_counts
from stopwise.plans.once import computed_once
from stopwise.session import run_concurrently
from stopwise.sources.stages import StageStore
from stopwise.sources.tables import Tables
from stopwise.weather import aggregates, stations
from stopwise.weather.site_groups import SiteGroups, station_sites

# Shape UUIDs (case-insensitive); None selects all districts.
RegionIds = Sequence[str] | None

_INPUT_TABLES = (
    "stop_events",
    "stops",
    "stop_times",
    "trips",
    "service_calendar",
    "geo_shapes",
    "weather_stations",
    "weather_history",
)


class Region:
    """The pipeline stages for a set of regions, persisted in one output directory.

    Each property is a stage that is materialized on first access and read from storage downstream.
    With `resume`, stages already completed for the same regions, year and input files are reused.
    Methods return lazy DataFrames over those stages, for callers that scan the rows only once.

    With `outside_changes`, ride and walking edges also cover outside stops served by the regions' trips,
    so a journey between two of the regions' stops may transfer outside the regions. With `through_trips`,
    trips that one vehicle runs under several IDs are merged, so staying on board is not a transfer.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        region_ids: RegionIds = None,
        output_dir: str | None = None,
        *,
        year: int = YEAR,
        resume: bool = True,
        outside_changes: bool = False,
        through_trips: bool = False,
    ):
        self.spark = spark
        self._through_trips = through_trips
        self.outside_changes = outside_changes
        self.tables = Tables(spark, data_dir)
        self.year = Period.of(year)
        self.shapes = stops.select_shapes(self.tables["geo_shapes"], region_ids)
        settings = {
            "regions": region_ids and sorted({uuid.lower() for uuid in region_ids}),
            "year": year,
            "inputs": output_dir
            and [self.tables.version(name) for name in _INPUT_TABLES],
        }
        self.store = StageStore(spark, output_dir, settings, resume)
        self._network_store = self.store.with_settings(
            outside_changes=outside_changes, through=through_trips
        )

    def prepare(self, *stages: str) -> None:
        """Materialize the named stage properties concurrently."""
        run_concurrently(
            self.spark, [partial(getattr, self, stage) for stage in stages]
        )

    @computed_once
    def stops(self) -> DataFrame:
        """The regions' stops, one row per stop and containing region."""
        return self.store.stage(
            "region_stops",
            lambda: stops.region_stops(self.tables["stops"], self.shapes),
        )

    @computed_once
    def network_stops(self) -> DataFrame:
        """The stops available for routing."""
        if not self.outside_changes:
            return self.stops
        located_stops = stops.located_stops(self.tables["stops"])
        stop_times = self.tables["stop_times"]
        return self.store.stage(
            "network_stops",
            lambda: stops.expand_stops_by_shared_trips(
                self.stops, located_stops, stop_times, self.year
            ),
        )

    @computed_once
    def weather_stations(self) -> DataFrame:
        """All weather stations, one row per station and containing shape at any level."""
        all_stations = self.tables["weather_stations"]
        shapes = self.tables["geo_shapes"]
        return self.store.stage(
            "weather_stations_by_region",
            lambda: stations.stations_in_shapes(all_stations, shapes),
        )

    @computed_once
    def daily_weather(self) -> DataFrame:
        """Precipitation per site and date, for weekdays."""
        weather_history = self.tables["weather_history"]
        return self.store.stage(
            "daily_precipitation",
            lambda: aggregates.daily_precipitation(weather_history, self.year),
        )

    @computed_once
    def hourly_weather(self) -> DataFrame:
        """Precipitation, temperature and wind per site and business hour."""
        weather_history = self.tables["weather_history"]
        return self.store.stage(
            "hourly_weather",
            lambda: aggregates.hourly_weather(weather_history, self.year),
        )

    @computed_once
    def daily_delays(self) -> DataFrame:
        """The modeling table: delays joined with daily precipitation."""
        return self.store.stage("delays_with_daily_weather", self.join_daily_delays)

    @computed_once
    def hourly_delays(self) -> DataFrame:
        """Delays joined with hourly weather."""
        return self.store.stage("delays_with_hourly_weather", self._join_hourly_delays)

    @computed_once
    def flagged_schedule(self) -> DataFrame:
        """Daytime stop calls with one flag per weekday."""
        return self._network_store.stage("flagged_schedule", self._find_calls)

    @computed_once
    def schedule(self) -> DataFrame:
        """Daytime stop calls, one row per call and weekday of service."""
        return self._network_store.stage(
            "weekday_schedule",
            lambda: timetable.weekday_schedule(self.flagged_schedule),
        )

    @computed_once
    def rides(self) -> DataFrame:
        """Timetable edges between consecutive stops."""
        return self._network_store.stage(
            "timetable_edges", lambda: rides.timetable_edges(self.flagged_schedule)
        )

    @computed_once
    def walks(self) -> DataFrame:
        """Walking edges between the network's stops."""
        return self._network_store.stage(
            "walking_edges", lambda: walking.walking_edges(self.network_stops)
        )

    @computed_once
    def observed_risk(self) -> DataFrame:
        """Mean and dispersion of observed arrival delays per station, weekday and hour."""
        events = self.tables["stop_events"]
        return self.store.stage(
            "stop_risk_observed", lambda: risk.observed_risk(events, self.year)
        )

    @computed_once
    def risk_by_rain(self) -> DataFrame:
        """The `observed_risk` statistics computed from the modeling table, split by rainy and dry days."""
        return self.store.stage(
            "stop_risk_by_rain", lambda: risk.risk_by_rain(self.join_daily_delays())
        )

    def join_daily_delays(self) -> DataFrame:
        """Return the `daily_delays` DataFrame without materializing it."""
        self.prepare("stops", "weather_stations", "daily_weather")
        return history.with_daily_weather(self._site_delays(), self.daily_weather)

    def regional_weather(self) -> DataFrame:
        """Return one weather record per region and hour."""
        sites = self.weather_stations.join(self.shapes, "uuid", "left_semi")
        return aggregates.regional_weather(
            self.tables["weather_history"], sites, self.year
        )

    def _join_hourly_delays(self) -> DataFrame:
        self.prepare("stops", "weather_stations", "hourly_weather")
        events = history.filter_business_hour_events(
            self.tables["stop_events"], self.year
        )
        site_groups = SiteGroups(station_sites(self.stops, self.weather_stations))
        return history.with_hourly_weather(events, site_groups, self.hourly_weather)

    def _site_delays(self) -> DataFrame:
        events = self.tables["stop_events"]
        return history.delays_by_site(
            events, self.stops, self.weather_stations, self.year
        )

    def _find_calls(self) -> DataFrame:
        tables = self.tables
        stop_times = self.tables["stop_times"]
        if self._through_trips:
            stop_times = stitching.stitch_stop_times(stop_times, tables["trips"])
        return timetable.get_daytime_calls(
            timetable.get_planned_calls(stop_times, self.network_stops, self.year),
            timetable.get_trip_services(
                tables["trips"], tables["service_calendar"], self.year
            ),
            self.network_stops,
        )


class OpenRegion(Region):
    """A `Region` that routes over the nationwide network, including stops outside all shapes."""

    def __init__(self, spark: SparkSession, data_dir: str, **options):
        super().__init__(spark, data_dir, **options)
        self._network_store = self._network_store.with_settings(whole_network=True)

    @computed_once
    def network_stops(self) -> DataFrame:
        """All stops that have coordinates."""
        return self.store.stage(
            "located_stops", lambda: stops.located_stops(self.tables["stops"])
        )


def preprocess(region: Region) -> DataFrame:
    """Materialize the seven input stages for journey planning and return their row counts."""
    region.prepare("daily_weather", "hourly_delays", "schedule", "rides")
    stage_dfs = {
        "weather_stations_by_region": region.weather_stations,
        "daily_precipitation": region.daily_weather,
        "hourly_weather": region.hourly_weather,
        "region_stops": region.stops,
        "delays_with_hourly_weather": region.hourly_delays,
        "weekday_schedule": region.schedule,
        "timetable_edges": region.rides,
    }
    return row_counts(stage_dfs, name="stage", count="row_count")


def region_preprocessing_run(
    spark: SparkSession,
    data_dir: str,
    *,
    region_ids: RegionIds = None,
    output_dir: str | None = None,
    year: int = YEAR,
    resume: bool = True,
) -> DataFrame:
    """Preprocess the selected regions from raw tables to ride edges and return each stage's row count."""
    return preprocess(
        Region(spark, data_dir, region_ids, output_dir, year=year, resume=resume)
    )

"""Build the regional transit network and its catalog tables for one timetable week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopwise.defaults import TIMETABLE_WEEK
from stopwise.functions.times import Period
from stopwise.network import stops, timetable, walking
from stopwise.operators.counting import row_counts
from stopwise.plans.once import computed_once
from stopwise.plans.region import RegionIds
from stopwise.session import run_concurrently
from stopwise.sources import scratch
from stopwise.sources.catalog import Warehouse
from stopwise.sources.tables import Tables

TABLE_NAMES = {
    "week_region_stops",
    "walking_pairs",
    "week_stop_times",
    "realtime_stop_ids",
}


class TimetableWeek:
    """Stops, walking pairs and calls for one timetable week.

    Each property is computed on first access and materialized, as a `warehouse` table if one is given
    and in the shared scratch directory otherwise. The `find_` methods return the same rows unmaterialized.
    With `outside_changes`, the stops also include those outside the regions that the regions' trips serve.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        region_ids: RegionIds = None,
        week: Period = TIMETABLE_WEEK,
        warehouse: Warehouse | None = None,
        outside_changes: bool = False,
    ):
        self._outside_changes = outside_changes
        self._tables = Tables(spark, data_dir)
        self._week = week
        self._warehouse = warehouse
        self.shapes = stops.select_shapes(self._tables["geo_shapes"], region_ids)

    @computed_once
    def stops(self) -> DataFrame:
        """Base stops of the selected regions."""
        week_stops = stops.get_week_stops(
            self._tables["stops"], self.shapes, self._week
        )
        if self._outside_changes:
            all_stops = stops.get_base_stops(self._tables["stops"], self._week)
            region_stops = scratch.materialize(week_stops, "inside-stops")
            week_stops = stops.expand_stops_by_shared_trips(
                region_stops, all_stops, self._tables["stop_times"], self._week
            )
        return self._keep("week_region_stops", week_stops)

    @computed_once
    def pairs(self) -> DataFrame:
        """Pairs of `stops` within walking distance of each other."""
        return self._keep("walking_pairs", walking.walking_pairs(self.stops))

    @computed_once
    def calls(self) -> DataFrame:
        """Planned calls at `stops`, with their weekday flags."""
        return self._keep("week_stop_times", self.find_calls())

    @computed_once
    def realtime_ids(self) -> DataFrame:
        """IDs of all stations, in any region, with real-time data in the month in which the week starts."""
        return self._keep("realtime_stop_ids", self.find_realtime_ids())

    def find_calls(self) -> DataFrame:
        """Build the `calls` DataFrame without materializing it."""
        tables = self._tables
        return timetable.join_calls_with_weekdays(
            timetable.get_planned_calls(tables["stop_times"], self.stops, self._week),
            timetable.get_trip_services(
                tables["trips"], tables["service_calendar"], self._week
            ),
        )

    def find_realtime_ids(self) -> DataFrame:
        """Build the `realtime_ids` DataFrame without materializing it."""
        month = Period.of(self._week.first.year, self._week.first.month)
        return stops.realtime_stop_ids(self._tables["stop_events"], month)

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if self._warehouse is None:
            return scratch.materialize(df, name)
        return self._warehouse.replace(name, df)


def network_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str = "transit_network",
    region_ids: RegionIds = None,
    week: Period = TIMETABLE_WEEK,
) -> DataFrame:
    """Create or replace the week's four catalog tables and return row counts for validation."""
    warehouse = Warehouse(spark, schema)
    network = TimetableWeek(spark, data_dir, region_ids, week, warehouse)
    run_concurrently(spark, [lambda: network.stops, lambda: network.realtime_ids])
    run_concurrently(spark, [lambda: network.pairs, lambda: network.calls])
    if missing := TABLE_NAMES - warehouse.table_names():
        raise RuntimeError(f"the catalog doesn't list {sorted(missing)} in {schema}")

    calls = network.calls
    dfs_by_metric = {
        "stops": network.stops,
        "pairs": network.pairs,
        "calls": calls,
        "realtime_ids": network.realtime_ids,
        "stops_without_realtime": network.stops.join(
            network.realtime_ids, "stop_id", "left_anti"
        ),
        "trip_stops": calls.select("trip_id", "stop_id").distinct(),
        "monday_trip_stops": calls.where(col("monday"))
        .select("trip_id", "stop_id")
        .distinct(),
        "unique_calls": calls.drop("trip_id").distinct(),
    }
    return row_counts(dfs_by_metric, name="metric", count="amount")

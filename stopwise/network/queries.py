"""Stop, walking and timetable queries over a directory of input tables.

`options` are passed to `Region` (region_ids, output_dir, year, resume) or, for queries on a single
timetable week, to `TimetableWeek` (region_ids, week).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stopwise.defaults import TIMETABLE_WEEK, YEAR
from stopwise.functions.times import HOUR, MINUTE, Period
from stopwise.network import (
    audits,
    service,
    stitching,
    stops,
    timetable,
    trip_links,
    walking,
)
from stopwise.network.current_stops import CurrentStops
from stopwise.network.departure_board import NUM_BUCKETS, DepartureBoard
from stopwise.network.service_areas import ServiceAreas
from stopwise.plans.planner import Planner
from stopwise.plans.region import Region
from stopwise.plans.week import TimetableWeek
from stopwise.session import run_concurrently
from stopwise.sources.catalog import DEFAULT_SCHEMA, Warehouse
from stopwise.sources.stages import StageStore
from stopwise.sources.tables import Tables


def region_stops(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write the regions' stops, deduplicated to one version each, with stop groups merged into their station."""
    return Region(spark, data_dir, **options).stops


def weekday_schedule(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write the regions' scheduled daytime calls, one row per weekday on which they run."""
    return Region(spark, data_dir, **options).schedule


def timetable_edges(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write the rides between consecutive stops, after resolving duplicate trips and reused trip ids."""
    return Region(spark, data_dir, **options).rides


def walking_edges(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the planner's walking links between the regions' stops, including platforms."""
    return walking.walking_edges(Region(spark, data_dir, **options).stops)


def week_region_stops(
    spark: SparkSession, data_dir: str, *, schema: str = DEFAULT_SCHEMA, **options
) -> DataFrame:
    """Save the regions' plain stops for one timetable week as a catalog table."""
    return TimetableWeek(
        spark, data_dir, warehouse=Warehouse(spark, schema), **options
    ).stops


def walking_pairs(
    spark: SparkSession, data_dir: str, *, schema: str = DEFAULT_SCHEMA, **options
) -> DataFrame:
    """Save all pairs of the week's stops within walking distance as a catalog table."""
    pairs = walking.walking_pairs(TimetableWeek(spark, data_dir, **options).stops)
    return Warehouse(spark, schema).replace("walking_pairs", pairs)


def week_stop_times(
    spark: SparkSession, data_dir: str, *, schema: str = DEFAULT_SCHEMA, **options
) -> DataFrame:
    """Save the week's calls, with the weekdays they run on, as a catalog table."""
    calls = TimetableWeek(spark, data_dir, **options).find_calls()
    return Warehouse(spark, schema).replace("week_stop_times", calls)


def stop_realtime_index(
    spark: SparkSession, data_dir: str, *, schema: str = DEFAULT_SCHEMA, **options
) -> DataFrame:
    """Label the week's stops by real-time coverage and by whether another stop is within walking distance.

    Also saves the ids of stations with real-time data in that week's month as a catalog table.
    """
    week = TimetableWeek(spark, data_dir, **options)
    realtime_ids = Warehouse(spark, schema).replace(
        "realtime_stop_ids", week.find_realtime_ids()
    )
    return stops.build_realtime_index(
        week.stops, realtime_ids, walking.walking_pairs(week.stops)
    )


def region_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each region's map extent and the share of its stops without real-time data for the week."""
    week = TimetableWeek(spark, data_dir, **options)
    return stops.region_coverage(week.stops, week.find_realtime_ids(), week.shapes)


def window_timetable(
    spark: SparkSession,
    data_dir: str,
    *,
    dow: int = 1,
    start_sec: int = 18 * HOUR + 3 * MINUTE,
    end_sec: int = 20 * HOUR,
    **options,
) -> DataFrame:
    """Return the week's calls within a time window on one weekday, deduplicated across trip ids."""
    calls = TimetableWeek(spark, data_dir, **options).find_calls()
    return timetable.window_timetable(calls, dow, start_sec, end_sec)


def transfer_waits(
    spark: SparkSession, data_dir: str, *, dow: int = 1, **options
) -> DataFrame:
    """Return the wait between one trip's arrival and the next trip's departure at each of the week's stops."""
    return timetable.transfer_waits(
        TimetableWeek(spark, data_dir, **options).calls, dow
    )


def _load_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return audits.count_stop_ids(
        tables["stop_events"], tables["stop_times"], tables["stops"]
    )


def stop_id_quality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid stop ids per source table and year."""
    return audits.id_quality_by_year(_load_id_counts(spark, data_dir))


def stop_id_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each station's id joins across events, scheduled calls and the stop list."""
    return audits.audit_station_links(_load_id_counts(spark, data_dir))


def current_stops_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert pending publications into the table of latest stop versions, and return the table."""
    table = CurrentStops(StageStore(spark, output_dir))
    table.catch_up(Tables(spark, data_dir)["stops"])
    return table.read()


def trip_id_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip in the real-time archive to the timetable trips with the most similar scheduled calls."""
    tables = Tables(spark, data_dir)
    return trip_links.link_trips(tables["stop_events"], tables["stop_times"])


def through_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    max_wait_sec: int = stitching.MAX_WAIT_SEC,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each trip's position in the chain of trips run by one vehicle, and write the chains' calls."""
    tables = Tables(spark, data_dir)
    calls = stitching.as_single_segment_trips(tables["stop_times"])
    return stitching.ThroughTrips(calls, tables["trips"], max_wait_sec).write(
        StageStore(spark, output_dir)
    )


def departure_board_store(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str = "departure_board",
    week: Period = TIMETABLE_WEEK,
    requests: DataFrame | None = None,
    buckets: int = NUM_BUCKETS,
    **options,
) -> DataFrame:
    """Save the week's departures as a bucketed catalog table, and return those reachable for each request.

    Invalid requests are quarantined in `rejected_requests`. Use `DepartureBoard` to query the tables further.
    """
    planner = Planner(Region(spark, data_dir, **options), requests)
    timetable_week = TimetableWeek(spark, data_dir, options.get("region_ids"), week)
    run_concurrently(spark, [lambda: planner.requests, lambda: timetable_week.stops])
    board = DepartureBoard(Warehouse(spark, schema))
    board.store(
        timetable_week.find_calls(),
        walking.walking_pairs(timetable_week.stops),
        buckets,
    )
    return board.in_reach(planner.requests)


def service_by_date(
    spark: SparkSession, data_dir: str, *, period: Period = Period.of(YEAR)
) -> DataFrame:
    """Return each route's trips, calls and service hours per date, using the publication in effect that day."""
    tables = Tables(spark, data_dir)
    return service.service_by_date(
        tables["stop_times"], tables["trips"], tables["service_calendar"], period
    )


def timetable_gap_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report hours without service and trips that end mid-route for each link in the planner's rides."""
    return service.find_timetable_gaps(Region(spark, data_dir, **options).rides)


def service_area_union(
    spark: SparkSession,
    data_dir: str,
    *,
    grouped_by: Sequence[str] = ("shape_level", "region_code"),
    region_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Dissolve all shapes, or those in `region_ids`, by `grouped_by`, and report each area's size and stops."""
    tables = Tables(spark, data_dir)
    shapes = (
        stops.select_shapes(tables["geo_shapes"], region_ids)
        if region_ids
        else tables["geo_shapes"]
    )
    return ServiceAreas(shapes, grouped_by).summary(
        stops.located_stops(tables["stops"])
    )

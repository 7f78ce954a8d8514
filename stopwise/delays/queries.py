"""Delay and trajectory queries over a directory of input tables.

`options` are passed to `Region`: region_ids, output_dir, year and resume. Queries with the same
`output_dir` share the stages persisted there.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopwise.defaults import SEED, YEAR
from stopwise.delays import (
    events,
    history,
    profiles,
    punctuality,
    recent,
    risk,
    trajectories,
)
from stopwise.delays.propagation import DelayChain, station_patterns
from stopwise.delays.sketches import DelaySketches
from stopwise.functions.times import Period
from stopwise.operators.picking import sample_rows
from stopwise.plans.region import Region
from stopwise.plans.runs import Runs, build_event_features
from stopwise.sources.catalog import DEFAULT_SCHEMA, Warehouse
from stopwise.sources.stages import StageStore
from stopwise.sources.tables import Tables


def _read_stop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["stop_events"]


def _build_runs(spark: SparkSession, data_dir: str, options: dict) -> Runs:
    return Runs(Region(spark, data_dir, **options))


def monthly_stops_by_mode(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Write the year's stop event counts per month and transport mode to a catalog table."""
    year_events = _read_stop_events(spark, data_dir).where(
        Period.of(year).holds(col("operating_day"))
    )
    counts = events.monthly_stops_by_mode(year_events)
    return Warehouse(spark, schema).replace("monthly_stops_by_mode", counts)


def stop_event_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.01,
    seed: int = SEED,
    cap: int | None = None,
) -> DataFrame:
    """Return a reproducible random sample of stop events for quick model experiments."""
    sample = sample_rows(_read_stop_events(spark, data_dir), share, seed, cap)
    return sample.select(*events.RUN_KEY, "line_id", "bpuic", *events.CALL_TIME_COLUMNS)


def stop_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's daily mean delays and their rolling trend over its last 30 recorded days."""
    return events.stop_rolling_delay(_read_stop_events(spark, data_dir))


def line_monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delays and event counts per line and month."""
    return events.line_monthly_delay(_read_stop_events(spark, data_dir))


def stop_risk_observed(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Build the planner's risk table from observed delays only."""
    return risk.observed_risk(_read_stop_events(spark, data_dir), Period.of(year))


def delayed_trip_segments(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Return the segments of all recorded runs, with departures shifted by the mean delay in `year`."""
    risk_df = stop_risk_observed(spark, data_dir, year=year)
    return risk.delayed_segments(_read_stop_events(spark, data_dir), risk_df)


def delays_with_daily_weather(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Write the modelling table: business-hours events with their delays and daily rainfall."""
    return Region(spark, data_dir, **options).daily_delays


def delays_with_hourly_weather(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Write business-hours events with their delays and hourly weather."""
    return Region(spark, data_dir, **options).hourly_delays


def schedule_from_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write each recorded trip's weekday schedule, reconstructed from the delay history."""
    region = Region(spark, data_dir, **options)
    return region.store.stage(
        "schedule_from_history",
        lambda: history.schedule_from_history(region.hourly_delays),
    )


def delay_profiles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute mean arrival delay by weekday, hour, time of day, rain, precipitation level and mode."""
    delays = Region(spark, data_dir, **options).join_daily_delays()
    return profiles.delay_profiles(delays, profiles.standard_dimensions())


def stop_delay_map(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute mean arrival delay per stop, with name and coordinates for a heat map."""
    region = Region(spark, data_dir, **options)
    return profiles.stop_delay_map(region.join_daily_delays(), region.stops)


def stop_recent_delays(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each arrival's lookback features at its stop: late rate, mean, stddev and previous delay."""
    arrival_cols = ("operating_day", "arr_time", "trip_id", "arr_delay_sec")
    delays = (
        Region(spark, data_dir, **options)
        .join_daily_delays()
        .select("bpuic", *arrival_cols)
    )
    features_df = recent.with_recent_delays(delays)
    return features_df.select(
        "bpuic", "position", *arrival_cols, *recent.RECENT_FEATURES
    )


def stop_weekly_late_rate(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the late rate and delay statistics per stop and day over the preceding seven calendar days."""
    return recent.weekly_late_rate(
        Region(spark, data_dir, **options).join_daily_delays()
    )


def frequent_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = trajectories.FREQUENT_TRIP_MIN_DAYS,
    operators: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Write each operator's trips that served the regions on at least `min_days` days of the year."""
    return Runs(Region(spark, data_dir, **options), min_days, operators).frequent_trips


def trip_trajectories(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = trajectories.FREQUENT_TRIP_MIN_DAYS,
    operators: Sequence[str] | None = None,
    resume: bool = False,
    **options,
) -> DataFrame:
    """Write the frequent trips, the events of their vehicle duties, and the resulting run trajectories.

    Existing output is overwritten unless `resume` is set, which reuses the stages already written.
    """
    return Runs(
        Region(spark, data_dir, resume=resume, **options), min_days, operators
    ).trajectories


def trip_stop_order_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the distinct sequence numbers of each stop within a trip, to detect invalid trajectories."""
    return trajectories.stop_order_audit(
        _build_runs(spark, data_dir, options).trajectories
    )


def trip_length_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count runs per trip and number of stops, to detect unreliable trips."""
    return trajectories.length_audit(_build_runs(spark, data_dir, options).trajectories)


def travel_time_spread(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute quartiles of cumulative travel time per trip and stop sequence across the year's runs."""
    return trajectories.travel_time_spread(
        _build_runs(spark, data_dir, options).trajectories
    )


def punctual_departure_days(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the days on which each trip left its first stop within five minutes of schedule."""
    return punctuality.filter_punctual_departures(
        _build_runs(spark, data_dir, options).trajectories
    )


def planned_actual_matrix(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write planned and actual times for all punctual days in array and wide format; return the former."""
    return _build_runs(spark, data_dir, options).matrices()[0]


def planned_actual_wide(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write both planned/actual tables and return the wide one, with a column of actual times per day."""
    return _build_runs(spark, data_dir, options).matrices()[1]


def delay_flags(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flag events more than five minutes off schedule, write the flags and report their counts."""
    runs = _build_runs(spark, data_dir, options)
    flags = runs.store.stage("delay_flags", runs.delay_flags)
    runs.store.report("delay_flag_counts", punctuality.count_flags(flags))
    return flags


def stop_weekday_delay_vector(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Write a delay score per stop and weekday, with delayed events weighted 15x."""
    runs = _build_runs(spark, data_dir, options)
    return runs.store.stage(
        "stop_weekday_delay_vector",
        lambda: punctuality.weekday_delay_vectors(runs.delay_flags()),
    )


def trip_delay_features(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build training data for trip-level lateness: delay, recent late rate and weather per stop event."""
    return _build_runs(spark, data_dir, options).delay_features()


def event_history_features(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build training data for all events: arrival delay, stop trend, line statistics and weather."""
    return build_event_features(Region(spark, data_dir, **options))


def delay_propagation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute transition probabilities between delay buckets from boarding to alighting, per timetable leg.

    The station-to-station transition probabilities are written to `link_delay_chances`.
    """
    tables = Tables(spark, data_dir)
    chain = DelayChain(tables["stop_events"])
    StageStore(spark, output_dir).write("link_delay_chances", chain.link_table())
    return chain.stretches(station_patterns(tables["stop_times"]))


def period_delay_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the delay class thresholds per stop and network-wide, for each month, year and all time.

    Uses persisted sketches per stop and day. If `days` is set, only those days' events are read and
    their sketches upserted.
    """
    sketches = DelaySketches(StageStore(spark, output_dir))
    sketches.put(Tables(spark, data_dir)["stop_events"], days)
    return sketches.by_calendar()

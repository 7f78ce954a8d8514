"""Queries that incrementally update a live table from its input files and return it.

When rerun with the same `output_dir`, a query only processes files that arrived since the last run.
`files_per_batch` limits the micro-batch size, and `period` ("week" or "day") is the partition granularity
at which the table is rewritten. For a long-running stream, use `LiveTable.start`.
"""

from pyspark.sql import DataFrame, SparkSession

from stopwise.plans.region import Region, RegionIds
from stopwise.sources.literal import create_literal_df
from stopwise.sources.stages import StageStore
from stopwise.sources.tables import Tables
from stopwise.streaming import feeds
from stopwise.streaming.arrival_weather import (
    ArrivalWeatherTable,
    WatermarkedMatchTable,
    get_state_metrics,
)
from stopwise.streaming.runner import Feed, LiveTable
from stopwise.weather.site_groups import station_sites


def _run_feed(
    feed: Feed, tables: Tables, output_dir: str | None = None, **options
) -> DataFrame:
    return LiveTable(
        feed, tables, StageStore(tables.spark, output_dir), **options
    ).catch_up()


def hourly_weather_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return mean precipitation, temperature and wind speed per site and hour, including late data."""
    hourly_df = _run_feed(feeds.HOURLY_WEATHER, Tables(spark, data_dir), **options)
    return hourly_df.drop(*feeds.WEATHER_TOTALS)


def co2_half_hour_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return mean CO2 per site, sensor and half hour, including late data."""
    return _run_feed(feeds.CO2_HALF_HOURS, Tables(spark, data_dir), **options).drop(
        "co2_sum"
    )


def stop_day_delay_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return daily delay metrics per stop, deduplicating re-sent events."""
    return _run_feed(feeds.STOP_DAY_DELAYS, Tables(spark, data_dir), **options)


def live_trip_status_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the last known stop and delay of each run."""
    return _run_feed(feeds.TRIP_STATUS, Tables(spark, data_dir), **options)


def _get_stream_inputs(region: Region) -> tuple[DataFrame, Tables, StageStore]:
    region.prepare("stops", "weather_stations")
    sites = region.store.stage(
        "station_sites", lambda: station_sites(region.stops, region.weather_stations)
    )
    return sites, region.tables, StageStore(region.spark, str(region.store.root))


def arrival_weather_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    region_ids: RegionIds = None,
    output_dir: str | None = None,
    **options,
) -> DataFrame:
    """Return each arrival with its delay and its regions' weather in the preceding hour, including late data.

    The number of rows per feed that exceeded `allowed_lateness_sec` is reported as `feed_lateness`.
    """
    region = Region(spark, data_dir, region_ids, output_dir)
    table = ArrivalWeatherTable(*_get_stream_inputs(region), **options)
    matched_df = table.catch_up()
    region.store.report("feed_lateness", table.lateness())
    return matched_df


def timely_arrival_weather_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    region_ids: RegionIds = None,
    output_dir: str | None = None,
    **options,
) -> DataFrame:
    """Return the arrivals matched to weather within `allowed_lateness_sec`, using a watermarked join.

    Each batch's dropped row count and state size are reported as `timely_weather_batches`.
    """
    region = Region(spark, data_dir, region_ids, output_dir)
    table = WatermarkedMatchTable(*_get_stream_inputs(region), **options)
    query = table.start()
    query.awaitTermination()
    metrics_df = create_literal_df(
        spark,
        get_state_metrics(query),
        "batch_id bigint, late_rows bigint, state_rows bigint",
    )
    region.store.report("timely_weather_batches", metrics_df)
    return table.read()

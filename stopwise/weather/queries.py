"""Weather queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.defaults import RAIN_THRESHOLD_MM, YEAR
from stopwise.functions.times import Period
from stopwise.plans.region import Region
from stopwise.sources.stages import StageStore
from stopwise.sources.tables import Tables
from stopwise.weather import aggregates, observations, rankings, stations


def _load_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["weather_history"]


def weather_observations(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Return a year's observations as a flat table in local time."""
    flattened_df = observations.flatten(
        _load_downloads(spark, data_dir), period=Period.of(year)
    )
    return observations.with_calendar(flattened_df)


def daily_precipitation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = YEAR,
    month: int | None = None,
    threshold_mm: float = RAIN_THRESHOLD_MM,
) -> DataFrame:
    """Write business-hours precipitation and a rain flag per site and weekday date."""
    daily_df = aggregates.daily_precipitation(
        _load_downloads(spark, data_dir), Period.of(year, month), threshold_mm
    )
    return StageStore(spark, output_dir).write("daily_precipitation", daily_df)


def hourly_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = YEAR,
    month: int | None = None,
    threshold_mm: float = RAIN_THRESHOLD_MM,
) -> DataFrame:
    """Write mean precipitation, temperature and wind speed per site and business hour."""
    hourly_df = aggregates.hourly_weather(
        _load_downloads(spark, data_dir), Period.of(year, month), threshold_mm
    )
    return StageStore(spark, output_dir).write("hourly_weather", hourly_df)


def weather_stations_by_region(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each weather station with every administrative shape that contains it."""
    tables = Tables(spark, data_dir)
    station_shapes_df = stations.stations_in_shapes(
        tables["weather_stations"], tables["geo_shapes"]
    )
    return StageStore(spark, output_dir).write(
        "weather_stations_by_region", station_shapes_df
    )


def region_hourly_weather(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one weather record per region and hour, for all 24 hours. `options` are passed to `Region`."""
    return Region(spark, data_dir, **options).regional_weather()


def top_monthly_precipitation(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, places: int = 10
) -> DataFrame:
    """Return the wettest site-months of a year, with coordinates for mapping."""
    tables = Tables(spark, data_dir)
    return rankings.rank_wettest_site_months(
        tables["weather_history"], tables["weather_stations"], Period.of(year), places
    )


def warmest_sites_per_hour(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, places: int = 5
) -> DataFrame:
    """Return the warmest observations per hour across all sites, including ties."""
    readings = rankings.extract_temperatures(
        _load_downloads(spark, data_dir), Period.of(year)
    )
    return rankings.rank_warmest_per_hour(readings, "temp", "temp_rank", places)


def sliding_temperature(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Return each site's trailing three-hour mean temperature at every observation."""
    readings = rankings.extract_temperatures(
        _load_downloads(spark, data_dir), Period.of(year)
    )
    return rankings.with_sliding_mean(readings)


def warmest_sites_sliding(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, places: int = 5
) -> DataFrame:
    """Return the highest three-hour mean temperatures per hour, including ties."""
    readings = sliding_temperature(spark, data_dir, year=year)
    return rankings.rank_warmest_per_hour(readings, "avg_temp", "avg_rank", places)

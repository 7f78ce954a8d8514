"""Train and evaluate delay models on a directory of input tables.

`options` are passed to `Region`: region_ids, output_dir, year and resume. Models with a holdout set
use a random 20% of rows, or all rows from `first_held_out_day` onward if that option is set. Holdout
metrics are logged and saved alongside the predictions as `<name>_report`.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from stopwise.defaults import FIRST_HELD_OUT_DAY, SEED, TIMETABLE_WEEK
from stopwise.delays.connections import CONNECTION_COLUMNS, recorded_connections
from stopwise.delays.history import with_coordinates
from stopwise.delays.profiles import stop_delay_map
from stopwise.models import areas, baseline, connections, quantiles, trees
from stopwise.models.boosted_quantiles import (
    BoostedQuantiles,
    filter_daytime,
    with_features,
)
from stopwise.models.quantile_comparison import (
    compare_models,
    is_every_fifth_day,
    predict_holdout,
)
from stopwise.models.training import ARRIVAL_KEY, held_out
from stopwise.network.stops import select_stations, deduplicate_stops, get_week_stops
from stopwise.plans.region import Region
from stopwise.plans.runs import Runs, build_event_features
from stopwise.routing.transfers import TRANSFER_TIME_SEC
from stopwise.sources import scratch
from stopwise.sources.tables import Tables


def _store_and_evaluate(
    name: str,
    predict: Callable[[Region, Column], DataFrame],
    evaluate: Callable[[DataFrame], DataFrame],
    tables: Tables,
    first_held_out_day: date | None = None,
    **options,
) -> DataFrame:
    region = Region(tables.spark, tables.data_dir, **options)
    store = region.store.with_settings(first_held_out_day=first_held_out_day)
    predictions = store.stage(
        f"{name}_predictions", lambda: predict(region, held_out(first_held_out_day))
    )
    store.report(f"{name}_report", evaluate(predictions.where("held_out")))
    return predictions


def _get_delays_with_coordinates(region: Region) -> DataFrame:
    return with_coordinates(region.join_daily_delays(), region.stops)


def trip_late_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict the probability that each call on the frequent trips' circuits is over five minutes late."""
    return trees.predict_late_calls(
        Runs(Region(spark, data_dir, **options)).delay_features()
    )


def two_part_delay_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict signed arrival delay with one model for the sign (late or early) and one for the magnitude."""
    return trees.predict_signed_delays(
        _get_delays_with_coordinates(Region(spark, data_dir, **options))
    )


def delay_quantile_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict and save the 10%, 50% and 90% delay quantiles for each arrival."""

    def predict(region: Region, is_held_out: Column) -> DataFrame:
        stop_areas = areas.stop_areas(stop_delay_map(region.daily_delays, region.stops))
        return quantiles.predict_quantiles(region.daily_delays, stop_areas, is_held_out)

    tables = Tables(spark, data_dir)
    return _store_and_evaluate(
        "delay_quantile", predict, quantiles.coverage, tables, **options
    )


def quantile_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    tree_count: int = 100,
    depth: int = 5,
    **options,
) -> DataFrame:
    """Compare boosted, grouped and constant delay quantiles by coverage and pinball loss.

    Every fifth day is held out. The underlying predictions are saved as `quantile_comparison_predictions`.
    """
    region = Region(spark, data_dir, **options)

    def predict() -> DataFrame:
        stop_areas = areas.stop_areas(stop_delay_map(region.daily_delays, region.stops))
        return predict_holdout(
            region.daily_delays, stop_areas, is_every_fifth_day(), tree_count, depth
        )

    store = region.store.with_settings(tree_count=tree_count, depth=depth)
    return compare_models(store.stage("quantile_comparison_predictions", predict))


def delay_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    precip_mm: Sequence[float] = (0.0, 10.0),
    tree_count: int = 50,
    depth: int = 5,
    **options,
) -> DataFrame:
    """Predict and save delay quantiles per stop, mode, weekday and hour for each daily total in `precip_mm`.

    The boosted models are trained on the region's full year of data and saved, so rerunning with the same
    `output_dir` and different precipitation values doesn't retrain them.
    """
    region = Region(spark, data_dir, **options)
    delays = region.daily_delays
    store = region.store.with_settings(tree_count=tree_count, depth=depth)
    stop_areas = store.stage(
        "quantile_areas", lambda: areas.stop_areas(stop_delay_map(delays, region.stops))
    )
    if not BoostedQuantiles.is_saved(store):
        train_df = scratch.materialize(
            with_features(filter_daytime(delays), stop_areas), "model-rows"
        )
        BoostedQuantiles.fit(train_df, tree_count, depth).save(store)
    return store.write(
        "delay_outlook",
        BoostedQuantiles.load(store).outlook(delays, stop_areas, precip_mm),
    )


def stop_area_clusters(
    spark: SparkSession, data_dir: str, *, k: int = 10, seed: int = SEED, **options
) -> DataFrame:
    """Cluster stops into at most `k` areas by location, weighted by traffic."""
    region = Region(spark, data_dir, **options)
    return areas.stop_areas(
        stop_delay_map(region.join_daily_delays(), region.stops), k, seed
    )


def area_delay_quantiles(
    spark: SparkSession, data_dir: str, *, min_rows: int = areas.MIN_ROWS, **options
) -> DataFrame:
    """Compute delay quantiles per stop, hour and rain flag, falling back to the area below `min_rows` delays."""
    region = Region(spark, data_dir, **options)
    stop_areas = areas.stop_areas(stop_delay_map(region.daily_delays, region.stops))
    stop_areas = scratch.materialize(stop_areas, "stop-areas")
    return areas.delay_quantiles(
        deduplicate_stops(region.stops), region.daily_delays, stop_areas, min_rows
    )


def missed_connection_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first_held_out_day: date = FIRST_HELD_OUT_DAY,
    change_sec: int = TRANSFER_TIME_SEC,
    **options,
) -> DataFrame:
    """Train and save the model, then save each recorded connection with its label and miss probability."""
    region = Region(spark, data_dir, **options)
    store = region.store.with_settings(
        first_held_out_day=first_held_out_day, change_sec=change_sec
    )

    def build_connections() -> DataFrame:
        region.prepare("stops", "weather_stations")
        connections_df = recorded_connections(region.tables["stop_events"], change_sec)
        return connections.with_precipitation(
            connections_df, region.stops, region.regional_weather()
        )

    def predict() -> DataFrame:
        df = store.stage("recorded_connections", build_connections).withColumn(
            "held_out", held_out(first_held_out_day)
        )
        model = connections.MissModel.train(df.where("NOT held_out"), store)
        return model.score(df).select(*CONNECTION_COLUMNS, "held_out", "prob_missed")

    predictions = store.stage("missed_connection_predictions", predict)
    store.report("missed_connection_report", connections.evaluate_holdout(predictions))
    return predictions


def previous_stop_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline forecast, which predicts arrival delay as the previous stop's departure delay."""
    return baseline.previous_stop_forecast(Tables(spark, data_dir)["stop_events"])

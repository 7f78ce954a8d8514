"""Imputation of post-drift readings using non-drifting donor sensors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from stopwise.operators.neighbours import nearest_neighbours
from stopwise.operators.regression import predict
from stopwise.sensors import drift
from stopwise.sensors.series import MEASURES, SENSOR

KEPT = "kept"
REPAIRED = "repaired"
UNREPAIRED = "unrepaired"


def select_donor_sensors(
    stable_series: DataFrame, drift_results: DataFrame
) -> DataFrame:
    """Return each drifting sensor's nearest non-drifting sensors by conditions, with `neighbour_rank`."""
    profiles_df = drift.profiles(stable_series).join(
        drift_results.select(SENSOR, "drifting").distinct(), SENSOR
    )
    nearest_df = nearest_neighbours(
        profiles_df, SENSOR, drift.CONDITIONS, drift.NEIGHBOURS, among=~col("drifting")
    )
    return nearest_df.join(drift_results.where("drifting"), SENSOR, "left_semi")


def curate_series(
    series: DataFrame, drift_results: DataFrame, donors: DataFrame
) -> DataFrame:
    """Return every slot with its `status`, `curated_co2` and, if repaired, the 95% uncertainty `band`.

    Each drifting sensor's model is fitted on its slots before `drift_start`, with its donors' CO2 and its own
    climate readings as features. Later slots stay unrepaired, with nulls, if a feature or the model is missing.
    """
    drift_starts_df = (
        drift_results.where("drifting").select(SENSOR, "drift_start").distinct()
    )
    is_drifted = col("slot") >= col("drift_start").cast("timestamp_ntz")
    features_df = (
        series.select(SENSOR, "slot", *MEASURES)
        .join(drift_starts_df, SENSOR)
        .join(drift.neighbours_co2(series, donors), [SENSOR, "slot"], "left")
    )
    models_df = drift.repair_models(features_df.where(~is_drifted).dropna())

    prediction = predict(drift.REPAIR_FEATURES)
    imputed_df = (
        features_df.where(is_drifted)
        .join(models_df, SENSOR, "left")
        .select(
            SENSOR,
            "slot",
            "co2",
            when(prediction.isNull(), UNREPAIRED).otherwise(REPAIRED).alias("status"),
            prediction.alias("curated_co2"),
            when(prediction.isNotNull(), drift.band()).alias("band"),
        )
    )
    valid_df = series.join(drift_starts_df, SENSOR, "left").where(
        ~is_drifted.eqNullSafe(True)
    )
    unchanged_df = valid_df.select(
        SENSOR,
        "slot",
        "co2",
        lit(KEPT).alias("status"),
        col("co2").alias("curated_co2"),
    )
    return imputed_df.unionByName(unchanged_df, allowMissingColumns=True)


def summarise_unrepaired_sensors(curated_df: DataFrame) -> DataFrame:
    """Return the number of unrepaired slots, and the first and last of them, for each affected sensor."""
    return (
        curated_df.where(col("status") == UNREPAIRED)
        .groupBy(SENSOR)
        .agg(
            count("*").alias("unrepaired_slots"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
    )

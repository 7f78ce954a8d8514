"""Mergeable delay sketches per stop and day, used to estimate quantiles over any period.

These are KLL sketches (Karnin, Lang and Liberty 2016). A sketch stores a low-volume stop's delays exactly
and retains at most about 3 * `KLL_SKETCH_SIZE` values for a busy one. The error bound holds in any merge order.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from stopwise.delays.events import RISK_DELAY_SEC, arrival_delay, year_month
from stopwise.functions.times import Period
from stopwise.sources.literal import create_literal_df
from stopwise.sources.stages import StageStore
from stopwise.sources.upsert import UpsertTable

# Quantiles are exact up to this many values. Above it, the normalised rank error is under 0.04% at 99% confidence.
KLL_SKETCH_SIZE = 8192

# Quantiles used as thresholds between the three delay classes.
CLASS_QUANTILES = {"q33_sec": 0.33, "q66_sec": 0.66}

NETWORK, ALL_TIME = "network", "all"

_SCHEMA = "bpuic bigint, operating_day date, sketch binary"


class DelaySketches:
    """A store's `delay_sketches` table, partitioned by operating day.

    Covers arrival delays within `RISK_DELAY_SEC` that have a non-null station. Rows are not deduplicated.
    """

    def __init__(self, store: StageStore):
        schema = StructType.fromDDL(_SCHEMA)
        self._table = UpsertTable(store, "delay_sketches", schema, col("operating_day"))

    def put(self, stop_events: DataFrame, days: Period | None = None) -> None:
        """Upsert the partitions for `days` (default: all days with events), leaving the others untouched."""
        day = col("operating_day")
        delay = arrival_delay()
        is_valid = col("bpuic").isNotNull() & delay.between(*RISK_DELAY_SEC)
        # Invalid rows collapse into one null-station row, so a day with no valid rows is still overwritten.
        sketches = (
            stop_events.where(days.holds(day) if days else lit(True))
            .groupBy(when(is_valid, col("bpuic")).alias("bpuic"), day)
            .agg(
                kll_sketch_agg_bigint(when(is_valid, delay), KLL_SKETCH_SIZE).alias(
                    "sketch"
                )
            )
        )
        if days:
            placeholder_rows = [
                (None, operating_day, None) for operating_day in days.days()
            ]
            sketches = sketches.union(
                create_literal_df(stop_events.sparkSession, placeholder_rows, _SCHEMA)
            )
        self._table.replace_partitions(sketches)

    def by_calendar(self, shares: Mapping[str, float] = CLASS_QUANTILES) -> DataFrame:
        """Return `n_rows` and the named quantiles per `scope` and `period` (each month, each year, all time)."""
        month = col("month")
        by_month = self._read().groupBy(
            "bpuic", year_month(col("operating_day")).alias("month")
        )
        periods = array(month, substring_index(month, "-", 1), lit(ALL_TIME))
        return _estimate_quantiles(
            by_month.agg(_merge_sketches()).withColumn("period", explode(periods)),
            ["period"],
            shares,
        )

    def between(
        self, days: Period, shares: Mapping[str, float] = CLASS_QUANTILES
    ) -> DataFrame:
        """Return `n_rows` and the named quantiles per `scope` for a date range, reading only its partitions."""
        return _estimate_quantiles(
            self._read(days).groupBy("bpuic").agg(_merge_sketches()), [], shares
        )

    def _read(self, days: Period | None = None) -> DataFrame:
        partitions = days and [day.isoformat() for day in days.days()]
        return self._table.read(partitions).where(col("bpuic").isNotNull())


def _merge_sketches() -> Column:
    return kll_merge_agg_bigint("sketch", KLL_SKETCH_SIZE).alias("sketch")


def _estimate_quantiles(
    sketches: DataFrame, keys: list[str], shares: Mapping[str, float]
) -> DataFrame:
    """Merge sketches and estimate quantiles per `keys` and scope (a station number or the whole network).

    The network-wide sketch is partially aggregated in each task before the shuffle.
    """
    quantiles = kll_sketch_get_quantile_bigint("sketch", lit(list(shares.values())))
    return (
        sketches.withColumn(
            "scope", explode(array(col("bpuic").cast("string"), lit(NETWORK)))
        )
        .groupBy("scope", *keys)
        .agg(_merge_sketches())
        .select(
            "scope",
            *keys,
            kll_sketch_get_n_bigint("sketch").alias("n_rows"),
            quantiles.alias("found")
        )
        .withColumns({name: col("found")[index] for index, name in enumerate(shares)})
        .drop("found")
    )

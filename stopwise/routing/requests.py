"""Validation and deduplication of journey requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from stopwise.functions.times import WEEKDAY_NAMES, clock_seconds
from stopwise.operators.joins import join_splittable
from stopwise.operators.search import SEARCH_COLUMN

STATUS_OK = "ok"


def validate_requests(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """Add `depart_sec`, `arrive_sec` and `status`, which is "ok" or the first failed rule's error code."""
    for endpoint in ("origin", "target"):
        known_stops_df = stops.select(
            col("stop_id").alias(f"{endpoint}_stop_id"),
            lit(True).alias(f"{endpoint}_known"),
        )
        requests = join_splittable(
            requests, known_stops_df.distinct(), [f"{endpoint}_stop_id"], "left"
        )

    confidence = col("min_confidence")
    rules = {
        "bad_day": col("dow").between(1, len(WEEKDAY_NAMES)),
        "bad_time": col("depart_sec") <= col("arrive_sec"),
        "bad_confidence": confidence.isNull() | confidence.between(0, 1),
        "unknown_stop": col("origin_known") & col("target_known"),
        "same_stop": col("origin_stop_id") != col("target_stop_id"),
    }
    errors = (
        when(~is_valid.eqNullSafe(True), error_code)
        for error_code, is_valid in rules.items()
    )
    return (
        requests.withColumn("depart_sec", clock_seconds(col("depart_at")))
        .withColumn("arrive_sec", clock_seconds(col("arrive_by")))
        .withColumn("status", coalesce(*errors, lit(STATUS_OK)))
        .drop("origin_known", "target_known")
    )


class DistinctSearches:
    """Requests deduplicated on the columns that determine the result, so each search runs only once."""

    def __init__(self, requests: DataFrame, key_columns: Sequence[str]):
        self.rows = requests.groupBy(*key_columns).agg(
            F.min("request_id").alias(SEARCH_COLUMN)
        )
        self._askers = join_splittable(requests, self.rows, key_columns).select(
            "request_id", SEARCH_COLUMN
        )

    def answer(self, results: DataFrame) -> DataFrame:
        """Join each search's results back to all requests that share that search."""
        return self._askers.join(results, SEARCH_COLUMN).drop(SEARCH_COLUMN)

"""Tests for partition sizing when building isochrone links from a week of stop calls."""

from pyspark.sql.functions import lit, spark_partition_id

from stopwise.functions.times import WEEKDAY_NAMES
from stopwise.operators import spreading
from stopwise.routing import isochrones


def test_partition_size_stays_bounded_as_calls_grow(spark, monkeypatch):
    monkeypatch.setattr(spreading, "_MOST_ROWS_PER_TASK", 100)
    key_exprs = [
        "string(id div 2) AS trip_id",
        "string(id % 2) AS stop_id",
        "int(id % 2) AS stop_sequence",
    ]
    calls = spark.range(1200).selectExpr(
        *key_exprs, "int(id) AS arrival_sec", "int(id) AS departure_sec"
    )
    calls = calls.withColumns(dict.fromkeys(WEEKDAY_NAMES, lit(True)))
    links = isochrones._build_ride_links(isochrones._deduplicate_calls(calls))
    partition_sizes = [
        size for _, size in links.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600 and max(partition_sizes) <= 100

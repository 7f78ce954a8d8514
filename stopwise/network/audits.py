"""Data quality checks on the stop ids used as join keys between events, calls and the stop list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, least, lit, when, year

from stopwise.functions.ids import is_invalid_id, station_of


def count_stop_ids(
    stop_events: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Count `n_rows` per `source_table`, `year` and `stop_id`, so that audits need not check every row."""

    def count_by_year_and_stop(
        df: DataFrame, source_table: str, date_col: str, stop_col: str
    ) -> DataFrame:
        return (
            df.groupBy(year(date_col).alias("year"), stop_col)
            .agg(count("*").alias("n_rows"))
            .select(
                lit(source_table).alias("source_table"),
                "year",
                col(stop_col).cast("string").alias("stop_id"),
                "n_rows",
            )
        )

    return (
        count_by_year_and_stop(stop_events, "stop_events", "operating_day", "bpuic")
        .unionByName(
            count_by_year_and_stop(stop_times, "stop_times", "pub_date", "stop_id")
        )
        .unionByName(count_by_year_and_stop(stops, "stops", "pub_date", "stop_id"))
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n_rows")).otherwise(0))


def id_quality_by_year(id_counts: DataFrame) -> DataFrame:
    """Count rows with null and invalid ids per table and year. Station numbers in events are always valid."""
    stop_id = col("stop_id")
    is_invalid = (col("source_table") != "stop_events") & is_invalid_id(stop_id)
    return id_counts.groupBy("source_table", "year").agg(
        F.sum("n_rows").alias("total_rows"),
        _count_rows_where(stop_id.isNull()).alias("null_ids"),
        _count_rows_where(is_invalid).alias("invalid_ids"),
    )


def audit_station_links(id_counts: DataFrame) -> DataFrame:
    """Count each station's rows per table after normalising ids, and flag stations present in all three."""
    source_table = col("source_table")
    stop_id = col("stop_id")
    return (
        id_counts.where(stop_id.isNotNull())
        .groupBy(station_of(stop_id).alias("station"))
        .agg(
            _count_rows_where(source_table == "stop_events").alias("event_rows"),
            _count_rows_where(source_table == "stop_times").alias("call_rows"),
            _count_rows_where(source_table == "stops").alias("stop_rows"),
            count_distinct(when(source_table != "stop_events", stop_id)).alias(
                "id_forms"
            ),
        )
        .withColumn("linked", least("event_rows", "call_rows", "stop_rows") > 0)
    )

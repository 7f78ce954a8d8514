"""Ingest the modelling table from delimited text exports."""

from pyspark.sql import DataFrame

from stopwise.delays.history import with_coordinates
from stopwise.sources.delimited import read_and_convert
from stopwise.sources.stages import StageStore

DELAYS_EXPORT_SCHEMA = """
    operating_day date, dow int, trip_id string, bpuic bigint, stop_name string,
    product_id string, arr_time timestamp_ntz, arr_actual timestamp_ntz, dep_time timestamp_ntz,
    dep_actual timestamp_ntz, arr_delay_sec bigint, dep_delay_sec bigint, site string,
    total_daily_precip double, rained boolean"""
STOPS_EXPORT_SCHEMA = (
    "stop_id string, uuid string, stop_name string, stop_lat double, stop_lon double"
)


def ingest_modelling_table(
    store: StageStore, delays_path: str, stops_path: str, multiline: bool = True
) -> DataFrame:
    """Join the delay history and region stop exports and write them as one typed table.

    Disable `multiline` if no name or id in the history contains a line break, so its files can be split across tasks.
    """
    delays = read_and_convert(
        store.spark, delays_path, DELAYS_EXPORT_SCHEMA, line_breaks=multiline
    )
    stops = read_and_convert(store.spark, stops_path, STOPS_EXPORT_SCHEMA)
    return store.write("modelling_table", with_coordinates(delays, stops))

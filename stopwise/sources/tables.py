"""The input tables and their declared schemas."""

import hashlib
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopwise.sources.files import Location

SCHEMAS = {
    "stop_events": """
        operating_day date, trip_id string, operator_id string, operator_abrv string,
        operator_name string, product_id string, line_id string, line_text string,
        circuit_id string, transport string, unplanned boolean, failed boolean, bpuic bigint,
        stop_name string, arr_time timestamp_ntz, arr_actual timestamp_ntz, arr_status string,
        dep_time timestamp_ntz, dep_actual timestamp_ntz, dep_status string, transit boolean""",
    "stops": """
        pub_date date, stop_id string, stop_name string, stop_lat double, stop_lon double,
        location_type string, parent_station string""",
    "stop_times": """
        pub_date date, trip_id string, arrival_time string, departure_time string,
        stop_id string, stop_sequence int, pickup_type int, drop_off_type int""",
    "trips": """
        pub_date date, route_id string, service_id string, trip_id string,
        trip_headsign string, trip_short_name string, direction_id int""",
    "service_calendar": """
        pub_date date, service_id string, monday boolean, tuesday boolean, wednesday boolean,
        thursday boolean, friday boolean, saturday boolean, sunday boolean,
        start_date date, end_date date""",
    "geo_shapes": """
        uuid string, shape_name string, country string, region_code string, shape_level string,
        wkb_geometry binary""",
    "weather_stations": "site string, lat double, lon double",
    "weather_history": """
        site string,
        metadata struct<
            expire_time_gmt: bigint, language: string, location_id: string, status_code: bigint,
            transaction_id: string, units: string, version: string>,
        observations array<struct<
            valid_time_gmt: bigint, obs_name: string, temp: bigint, rh: bigint,
            precip_hrly: double, wspd: bigint, wx_phrase: string, clds: string, day_ind: string,
            dew_pt: bigint, feels_like: bigint, gust: bigint, heat_index: bigint,
            precip_total: double, pressure: double, uv_desc: string, uv_index: bigint,
            vis: double, wc: bigint, wdir: bigint, wdir_cardinal: string>>""",
    "sensor_sites": "location_name string, city_zone int, altitude double, lon double, lat double",
    "co2_readings": """
        measured_at timestamp_ntz, location_name string, sensor_unit_id string, co2 double""",
    "temp_humidity": """
        export_file string, measured_at timestamp_ntz,
        cells array<struct<header: string, reading: double>>""",
    "journey_requests": """
        request_id bigint, origin_stop_id string, target_stop_id string, dow int,
        depart_at string, arrive_by string, min_confidence double, rain boolean""",
}

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Tables:
    """Batch and streaming access to the input tables.

    `data_dir` is either a directory with one `<name>.parquet` file or directory per table, or
    `catalog:<schema>` to read tables of the same names from a catalog configured in the session.
    """

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        if self._schema:
            return self.spark.read.table(f"{self._schema}.{name}").to(
                StructType.fromDDL(SCHEMAS[name])
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def __contains__(self, name: str) -> bool:
        if self._schema:
            return self.spark.catalog.tableExists(f"{self._schema}.{name}")
        return Location(self.spark, self._path(name)).exists()

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that processes each file once, regardless of when it arrives."""
        reader = self.spark.readStream
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._schema:
            return reader.table(f"{self._schema}.{name}")
        # The file stream source only accepts a single file as a glob pattern, hence the braces.
        return reader.schema(SCHEMAS[name]).parquet(self._path(f"{{{name}}}"))

    def version(self, name: str) -> str | None:
        """Return a fingerprint that changes with the table, used to detect stale results."""
        if name not in self:
            return None
        if self._schema:
            # Without a file listing, changes can't be detected, so use a random value to force a refresh.
            files = sorted(self[name].inputFiles()) or [uuid4().hex]
            return hashlib.sha256("\n".join(files).encode()).hexdigest()
        return Location(self.spark, self._path(name)).version()

    @property
    def are_files(self) -> bool:
        """Whether the tables are plain files, so source file metadata is available for every row."""
        return not self._schema

    @property
    def _schema(self) -> str | None:
        source = str(self.data_dir)
        return (
            source.removeprefix(CATALOG_PREFIX)
            if source.startswith(CATALOG_PREFIX)
            else None
        )

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

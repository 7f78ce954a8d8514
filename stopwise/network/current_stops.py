"""A table of the latest version of each stop, maintained by upserting one publication at a time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from stopwise.sources.stages import StageStore
from stopwise.sources.upsert import UpsertTable

_ATTRIBUTE_COLUMNS = ("stop_name", "stop_lat", "stop_lon", "parent_station")
_SCHEMA = """
    stop_id string, stop_name string, stop_lat double, stop_lon double, parent_station string,
    first_pub_date date, last_pub_date date"""


class CurrentStops:
    """Manages a store's `current_stops` table and the log of publications applied to it."""

    def __init__(self, store: StageStore):
        # Unpartitioned: a publication lists nearly every stop, so each upsert would rewrite every partition.
        self._table = UpsertTable(store, "current_stops", StructType.fromDDL(_SCHEMA))
        self._log = store.root / "_applied_publications"

    def applied(self) -> list[date]:
        """Return the dates of the publications already applied to the table."""
        return [date.fromisoformat(name) for name in self._log.children()]

    def apply(self, stops: DataFrame, pub_date: date) -> None:
        """Upsert one publication: insert new stops and update existing ones if its version is newer."""
        updates_df = stops.where(col("pub_date") == pub_date).select(
            "stop_id",
            *_ATTRIBUTE_COLUMNS,
            col("pub_date").alias("first_pub_date"),
            col("pub_date").alias("last_pub_date"),
        )
        self._table.merge(pub_date.isoformat(), updates_df, _get_latest_versions)
        (self._log / pub_date.isoformat()).write_text("")

    def catch_up(self, stops: DataFrame) -> None:
        """Apply every publication in `stops` that is not yet in the log, oldest first."""
        pub_dates = {
            row.pub_date for row in stops.select("pub_date").distinct().collect()
        }
        for pub_date in sorted(pub_dates - set(self.applied())):
            self.apply(stops, pub_date)

    def read(self) -> DataFrame:
        """Return all stops ever published, with `is_current` flagging those in the latest publication."""
        latest_pub_date = lit(max(self.applied(), default=None)).cast("date")
        return self._table.read().withColumn(
            "is_current", col("last_pub_date") == latest_pub_date
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("stop_id")
        .agg(
            max_by(struct(*_ATTRIBUTE_COLUMNS), "last_pub_date").alias("newest"),
            F.min("first_pub_date").alias("first_pub_date"),
            F.max("last_pub_date").alias("last_pub_date"),
        )
        .select("stop_id", "newest.*", "first_pub_date", "last_pub_date")
    )

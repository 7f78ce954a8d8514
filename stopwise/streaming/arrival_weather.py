"""Two ways to join the live arrival and weather feeds, with identical results for on-time data.

`ArrivalWeatherTable` is the source of truth: it persists both feeds and includes arbitrarily late rows.
`WatermarkedMatchTable` is for a long-running service: it runs an append-only stream-stream join whose
state is bounded by watermarks set to the allowed lateness.
"""

import json
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    timestamp_seconds,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stopwise.delays.events import RUN_KEY, arrival_delay
from stopwise.functions.times import (
    HOUR,
    add_seconds,
    floor_time,
    seconds_between,
    slot_number,
)
from stopwise.operators.joins import join_splittable
from stopwise.sources.stages import StageStore
from stopwise.sources.tables import Tables
from stopwise.sources.upsert import UpsertTable
from stopwise.streaming.feeds import WEATHER_MEANS, complete_arrivals
from stopwise.streaming.runner import Feed, LiveTable, trigger
from stopwise.weather.observations import flatten
from stopwise.weather.site_groups import SiteGroups

ARRIVALS = "stop_events"
WEATHER = "weather_history"
ARRIVAL_KEY = [*RUN_KEY, "bpuic", "arr_time", "arr_actual"]

# An arrival matches observations in the interval (scheduled time - LOOK_BACK_SEC, scheduled time].
LOOK_BACK_SEC = HOUR
ALLOWED_LATENESS_SEC = 48 * HOUR

_WEATHER_JOIN_ALIASES = {"site": "at", "hour_start": "serves"}
_MATCH_COLUMNS = [*ARRIVAL_KEY, "site", "valid_time_gmt", *WEATHER_MEANS]


class ArrivalWeatherTable(LiveTable):
    """The `live_arrival_weather` table: every distinct arrival with its delay and matching weather.

    Each batch is merged into the affected week or day partitions, and the join is recomputed for them.
    An observation that is a month late is therefore still matched, re-sent rows are deduplicated, and a
    revised row counts as a separate row. The result is independent of file order and batch boundaries.
    """

    def __init__(
        self,
        sites: DataFrame,
        tables: Tables,
        store: StageStore,
        allowed_lateness_sec: int = ALLOWED_LATENESS_SEC,
        **options,
    ):
        feed = Feed(
            name="live_arrival_weather",
            source=ARRIVALS,
            further_sources=[WEATHER],
            moment="hour_start",
            contribute=_union_feeds,
            combine=lambda rows: rows.repartitionByRange(
                "hour_start", "bpuic", "site"
            ).distinct(),
            summarise=partial(_match_stored_rows, groups=SiteGroups(sites)),
            in_time_ranges=True,
        )
        super().__init__(feed, tables, store, **options)
        self._allowed_lateness_sec = allowed_lateness_sec
        lateness_schema = StructType.fromDDL(
            "feed string, n_rows bigint, late_rows bigint, newest timestamp_ntz"
        )
        self._log = UpsertTable(store, "live_arrival_weather_lateness", lateness_schema)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply_batch(batch_df, batch_id)
        max_event_times = (
            self._log.read().select("feed", slot_number(col("newest"), 1)).collect()
        )
        self._log.merge(
            str(batch_id),
            self._timeliness(batch_df, dict(max_event_times)),
            _aggregate_by_feed,
        )

    def read(self) -> DataFrame:
        return super().read().drop("hour_start")

    def lateness(self) -> DataFrame:
        """Return the cumulative row count, `late_rows` count and `newest` event time per `feed`.

        A row is late if it trails its feed's max event time in prior batches by more than the allowed lateness.
        """
        return self._log.read()

    def _timeliness(
        self, batch_df: DataFrame, max_event_sec_by_feed: Mapping[str, int]
    ) -> DataFrame:
        event_time = coalesce("arr_time", "local_time")
        feed = col("feed")
        max_event_sec = coalesce(
            *(
                when(feed == name, max_event_sec_by_feed.get(name))
                for name in (ARRIVALS, WEATHER)
            )
        )
        is_late = (
            max_event_sec.cast("long") - slot_number(event_time, 1)
            > self._allowed_lateness_sec
        )
        return batch_df.where(event_time >= col("hour_start")).select(
            feed,
            lit(1).alias("n_rows"),
            is_late.eqNullSafe(True).cast("int").alias("late_rows"),
            event_time.alias("newest"),
        )


class WatermarkedMatchTable:
    """The `timely_weather_matches` table: one row per distinct pair of arrival and matching observation.

    The watermark trails the slower feed's max event time by the allowed lateness. Rows after it are matched
    exactly as in a batch join; the others are dropped and counted. An arrival is evicted from state once the
    watermark passes it, and an observation an hour later. State and output files are committed together, so
    no match is lost or duplicated after a restart.

    The watermark only advances between batches, so a first batch that reads a whole archive would hold all
    of it in state. The backlog (arrivals older than that batch's own watermark) cannot match any later row.
    It is backfilled with a shuffle join instead, and only rows that may still match enter the state store.
    """

    def __init__(
        self,
        sites: DataFrame,
        tables: Tables,
        store: StageStore,
        allowed_lateness_sec: int = ALLOWED_LATENESS_SEC,
        files_per_batch: int | None = None,
    ):
        self._sites = sites
        self._tables = tables
        self._store = store
        self._name = "timely_weather_matches"
        self._allowed_lateness_sec = allowed_lateness_sec
        self._streams = {
            name: tables.stream(name, files_per_batch) for name in (ARRIVALS, WEATHER)
        }
        self._starts_with_archive = files_per_batch is None and tables.are_files
        self._backlog_stage = f"{self._name}_backlog"
        self._backlog_record = store.root / f"_{self._backlog_stage}"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process the available files and stop, or poll for new ones at `interval`, e.g. "1 minute"."""
        checkpoint = f"_{self._name}_checkpoint"
        if self._starts_with_archive and not (self._store.root / checkpoint).exists():
            self._match_backlog()
        writer = self._matches().writeStream.option(
            "checkpointLocation", self._store.path(checkpoint)
        )
        return (
            writer.format("parquet")
            .trigger(**trigger(interval))
            .start(self._store.path(self._name))
        )

    def read(self) -> DataFrame:
        """Return the arrivals matched to an observation so far, with the columns of `ArrivalWeatherTable`."""
        matches = self._store.spark.read.schema(self._matches().schema).parquet(
            self._store.path(self._name)
        )
        if backlog := self._backlog():
            streamed_matches = matches.where(
                _to_seconds("arr_time") >= backlog["end_sec"]
            )
            matches = streamed_matches.unionByName(
                self._store.read(self._backlog_stage)
            )
        return _aggregate_by_arrival(matches)

    def _backlog(self) -> dict | None:
        """Load the backfill metadata, if any: each feed's `files` at first start and the `end_sec` arrival cutoff."""
        return json.loads(self._backlog_record.read_text() or "null")

    def _match_backlog(self) -> None:
        feeds = {name: self._tables[name] for name in self._streams}
        arrivals = complete_arrivals(feeds[ARRIVALS])
        observations = _flatten_observations(feeds[WEATHER])
        arrival_sec = _to_seconds("arr_time")
        observation_sec = _to_seconds("local_time")
        max_event_times = [
            arrivals.agg(F.max(arrival_sec)).first()[0],
            observations.agg(F.max(observation_sec)).first()[0],
        ]
        if None in max_event_times:
            return
        end_sec = min(max_event_times) - self._allowed_lateness_sec
        site_arrivals = join_splittable(
            arrivals.where(arrival_sec < end_sec).distinct(), self._sites, ["bpuic"]
        )
        weather = _explode_join_hours(observations.distinct())
        self._store.write(
            self._backlog_stage,
            _join_observations(
                _with_hour_start(site_arrivals), weather, "inner"
            ).select(_MATCH_COLUMNS),
        )
        files = {
            name: df.agg(collect_set(_source_file_id())).first()[0]
            for name, df in feeds.items()
        }
        self._backlog_record.write_text(
            json.dumps({"end_sec": end_sec, "files": files})
        )

    def _matches(self) -> DataFrame:
        backlog = self._backlog()

        def read_pending_rows(
            feed: str, extract_rows: Callable, time_col: str, match_window_sec: int
        ) -> DataFrame:
            stream = self._streams[feed]
            if not backlog:
                return extract_rows(stream)
            is_backlog_file = _source_file_id().isin(backlog["files"][feed])
            recent_df = extract_rows(stream.where(is_backlog_file)).where(
                _to_seconds(time_col) + match_window_sec >= backlog["end_sec"]
            )
            return recent_df.union(extract_rows(stream.where(~is_backlog_file)))

        def deduplicate_with_watermark(
            df: DataFrame, time_col: str, watermark_col: str
        ) -> DataFrame:
            # Watermarks need instants. Treating local time as UTC avoids depending on the session time zone.
            timestamped_df = df.withColumn(
                watermark_col, timestamp_seconds(_to_seconds(time_col))
            )
            return timestamped_df.withWatermark(
                watermark_col, f"{self._allowed_lateness_sec} seconds"
            ).dropDuplicates()

        arrivals = read_pending_rows(ARRIVALS, complete_arrivals, "arr_time", 0)
        arrivals = _with_hour_start(
            deduplicate_with_watermark(arrivals, "arr_time", "arrived")
        )
        observations = read_pending_rows(
            WEATHER, _flatten_observations, "local_time", LOOK_BACK_SEC
        )
        observations = _explode_join_hours(
            deduplicate_with_watermark(observations, "local_time", "observed")
        )
        observations = observations.withColumnsRenamed(_WEATHER_JOIN_ALIASES)
        join_condition = f"""site = at AND hour_start = serves
            AND observed <= arrived AND observed > arrived - INTERVAL {LOOK_BACK_SEC} SECONDS"""
        return (
            arrivals.join(self._sites, "bpuic")
            .join(observations, expr(join_condition))
            .select(_MATCH_COLUMNS)
        )


def get_state_metrics(query: StreamingQuery) -> list[tuple[int, int, int]]:
    """Return (batch ID, rows dropped by the watermark, rows in state) for each recent micro-batch."""
    return [
        (
            batch.batchId,
            sum(
                operator.numRowsDroppedByWatermark for operator in batch.stateOperators
            ),
            sum(operator.numRowsTotal for operator in batch.stateOperators),
        )
        for batch in query.recentProgress
    ]


def _to_seconds(time_col: str) -> Column:
    return slot_number(col(time_col), 1)


def _source_file_id() -> Column:
    return concat_ws(
        "/", "_metadata.file_name", unix_millis("_metadata.file_modification_time")
    )


def _flatten_observations(downloads: DataFrame) -> DataFrame:
    return flatten(downloads, list(WEATHER_MEANS))


def _with_hour_start(arrivals: DataFrame) -> DataFrame:
    return arrivals.withColumn("hour_start", floor_time(col("arr_time"), LOOK_BACK_SEC))


def _explode_join_hours(observations: DataFrame) -> DataFrame:
    """Explode each observation into the one or two arrival hours it can match, for use as a join key."""
    window_start = col("local_time")
    window_end = add_seconds(col("local_time"), lit(LOOK_BACK_SEC - 1))
    hours = array_distinct(
        array(
            floor_time(window_start, LOOK_BACK_SEC),
            floor_time(window_end, LOOK_BACK_SEC),
        )
    )
    return observations.withColumn("hour_start", explode(hours))


def _join_observations(
    arrivals: DataFrame, observations: DataFrame, how: str, site_col: str = "site"
) -> DataFrame:
    """Join arrivals to the observations in their lookback window, on `site_col` and `hour_start`."""
    age_sec = seconds_between(col("local_time"), col("arr_time"))
    join_condition = expr(f"{site_col} = at AND hour_start = serves") & age_sec.between(
        0, LOOK_BACK_SEC - 1
    )
    weather = observations.withColumnsRenamed({site_col: "at", "hour_start": "serves"})
    # Force a sort-merge join: Spark estimates exploded data at its pre-explode size and would broadcast it.
    return arrivals.join(weather.hint("merge"), join_condition, how)


def _union_feeds(stop_events: DataFrame, downloads: DataFrame) -> DataFrame:
    arrivals = _with_hour_start(complete_arrivals(stop_events)).withColumn(
        "feed", lit(ARRIVALS)
    )
    observations = _explode_join_hours(_flatten_observations(downloads)).withColumn(
        "feed", lit(WEATHER)
    )
    return arrivals.unionByName(observations, allowMissingColumns=True)


def _match_stored_rows(rows: DataFrame, groups: SiteGroups) -> DataFrame:
    arrivals = rows.where(col("feed") == ARRIVALS).select(*ARRIVAL_KEY, "hour_start")
    observations = rows.where(col("feed") == WEATHER).drop("feed", *ARRIVAL_KEY)
    site_arrivals = arrivals.join(groups.stations, "bpuic", "left")
    weather = observations.join(groups.sites, "site")
    # An arrival's matches are all in one task, so also grouping by the join keys avoids another shuffle.
    matched = _aggregate_by_arrival(
        _join_observations(site_arrivals, weather, "left", "site_group"),
        "site_group",
        "hour_start",
    )
    return _with_hour_start(matched.drop("site_group", "hour_start"))


def _aggregate_by_arrival(matches: DataFrame, *extra_keys: str) -> DataFrame:
    return matches.groupBy(
        *ARRIVAL_KEY, *extra_keys, arrival_delay().alias("delay_sec")
    ).agg(
        count("valid_time_gmt").alias("observations"),
        *(avg(field).alias(mean_col) for field, mean_col in WEATHER_MEANS.items()),
    )


def _aggregate_by_feed(rows: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("n_rows", "late_rows"))
    return rows.groupBy("feed").agg(*counts, F.max("newest").alias("newest"))

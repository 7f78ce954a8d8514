"""Upsert a file stream into a table, one micro-batch at a time.

Arbitrarily late rows must be included, so a watermark could never evict anything from a state store.
Running aggregates are stored in the result table instead: each batch is aggregated separately and merged
into the affected week or day partitions. Memory usage stays constant, and the table is plain Parquet.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import StreamingQuery

from stopwise.sources.files import Location
from stopwise.sources.stages import StageStore
from stopwise.sources.tables import Tables
from stopwise.sources.upsert import UpsertTable

Transform = Callable[[DataFrame], DataFrame]

# For each partition period, a function that truncates a date to the start of its partition.
_PERIODS: dict[str, Callable[[Column], Column]] = {
    "day": lambda day: day,
    "week": lambda day: trunc(day, "week"),
}


@dataclass(frozen=True)
class Feed:
    """Defines how an input table is transformed into a live table.

    `contribute` maps input rows to the rows to merge. `combine` reduces them to one row per key; it must
    accept its own output and be order-independent. `moment` names the date or time column in the key.
    If the stored rows are intermediate, `summarise` derives the result from them, day by day.
    Each of the `further_sources` is passed to `contribute` as an additional argument.
    Set `in_time_ranges` if the output of `combine` is range-partitioned by time, to skip the write shuffle.
    """

    name: str
    source: str
    moment: str
    contribute: Callable[..., DataFrame]
    combine: Transform
    summarise: Transform | None = None
    further_sources: Sequence[str] = ()
    in_time_ranges: bool = False


def trigger(interval: str | None) -> dict:
    """Return trigger options: `processingTime` if an interval is given, otherwise `availableNow`."""
    return {"availableNow": True} if interval is None else {"processingTime": interval}


class LiveTable:
    """A feed's output table and its streaming checkpoint, kept in the same store.

    A batch rewrites every `period` partition it affects. "day" suits a live feed, whose batches only affect
    the latest day; "week" produces fewer files for an archive. The period is fixed at table creation.
    """

    def __init__(
        self,
        feed: Feed,
        tables: Tables,
        store: StageStore,
        files_per_batch: int | None = None,
        period: str = "week",
    ):
        _pin_partition_period(store.root / f"_{feed.name}_period", period)
        self._feed = feed
        streams = (
            tables.stream(name, files_per_batch)
            for name in (feed.source, *feed.further_sources)
        )
        self._contributions = feed.contribute(*streams)
        self._checkpoint = store.path(f"_{feed.name}_checkpoint")
        state_df = feed.combine(self._contributions)
        partition = _PERIODS[period](col(feed.moment).cast("date"))
        state_table_name = feed.name if feed.summarise is None else f"{feed.name}_rows"
        self._kept = self._result = UpsertTable(
            store, state_table_name, state_df.schema, partition, feed.in_time_ranges
        )
        if feed.summarise is not None:
            self._result = UpsertTable(
                store, feed.name, feed.summarise(state_df).schema, partition
            )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process the available files and stop, or poll for new ones at `interval`, e.g. "1 minute"."""
        writer = self._contributions.writeStream.option(
            "checkpointLocation", self._checkpoint
        )
        return (
            writer.foreachBatch(self.apply_batch).trigger(**trigger(interval)).start()
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Idempotent, because Spark replays the last batch after a restart."""
        merged_df = self._kept.merge(str(batch_id), batch_df, self._feed.combine)
        if self._feed.summarise is not None:
            self._result.replace_partitions(self._feed.summarise(merged_df))

    def read(self) -> DataFrame:
        """Read the current result table."""
        return self._result.read()

    def catch_up(self) -> DataFrame:
        """Process all new files and return the result."""
        self.start().awaitTermination()
        return self.read()


def _pin_partition_period(period_file: Location, period: str) -> None:
    """Persist the period and reject changes, which would make batches miss the stored rows to merge with."""
    if period not in _PERIODS:
        raise ValueError(f"period must be one of {sorted(_PERIODS)}")
    if not (stored_period := period_file.read_text()):
        period_file.write_text(period)
    elif stored_period != period:
        raise ValueError(
            f"this table is partitioned by {stored_period}, not by {period}"
        )

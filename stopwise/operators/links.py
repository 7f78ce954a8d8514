"""Link tables prepared for the repeated joins of a graph search."""

import copy
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from stopwise.sources import scratch

# Links may have a 1-based time `slot`, such as their hour, so that a search joins only those it can use.
SLOT_COLUMN = "slot"
ANY_TIME_SLOT = 0

# Link tables up to this estimated size are broadcast, which lets a search run without shuffles.
BROADCAST_THRESHOLD_CONF = "spark.stopwise.search.broadcastBytes"
BROADCAST_THRESHOLD_BYTES = 64 * 2**20

# Hubs (hot keys) are salted: their links are replicated at least this many times, and each search uses one replica.
SALT_COLUMN = "salt"
MIN_HUB_REPLICAS = 16


@dataclass(frozen=True)
class KeyedLinks:
    """Links prepared for joining. If there are `hubs`, the `salt` column is an additional join key.

    `tasks` is the number of join partitions, or 0 for a broadcast join that keeps the other side's partitioning.
    """

    rows: DataFrame
    hubs: Sequence[int] = ()
    copies: int = 1
    tasks: int = 0

    def salt(self, keys: Sequence[Column], search_id: Column) -> Column:
        """Return the salt that selects a search's replica of the links for `keys`, or 0 for non-hub keys."""
        return when(
            _hash_keys(keys).isin(self.hubs), pmod(F.hash(search_id), self.copies)
        ).otherwise(0)


class Links:
    """A link table materialized once to shared scratch storage, with its size estimated during the write."""

    def __init__(self, df: DataFrame):
        slot = (
            coalesce(SLOT_COLUMN, lit(ANY_TIME_SLOT))
            if SLOT_COLUMN in df.columns
            else lit(ANY_TIME_SLOT)
        )
        df = df.withColumn(SLOT_COLUMN, slot.cast("int"))
        self.rows, metrics = scratch.materialize_with_metrics(
            df, "links", size=F.sum(_estimate_row_bytes(df))
        )
        threshold = int(
            df.sparkSession.conf.get(
                BROADCAST_THRESHOLD_CONF, str(BROADCAST_THRESHOLD_BYTES)
            )
        )
        self.is_small = (metrics["size"] or 0) <= threshold

    @property
    def tasks(self) -> int:
        """The number of partitions used for a join, or 0 if the links are broadcast."""
        return (
            0
            if self.is_small
            else int(self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )

    def without(self, *columns: str) -> "Links":
        """Return a copy without `columns`, so they aren't broadcast or shuffled for joins."""
        pruned = copy.copy(self)
        pruned.rows = self.rows.drop(*columns)
        return pruned

    @contextmanager
    def keyed_by(self, keys: Sequence[str]) -> Iterator[KeyedLinks]:
        """Yield the links prepared for repeated joins on `keys` and the slot.

        A small table is broadcast. A large one is partitioned, sorted and cached once, so that only the
        other side of each join is shuffled. AQE can't split skewed partitions in such a join, so the links
        of hubs, which most searches pass through, are salted and replicated across several partitions.
        """
        if self.is_small:
            yield KeyedLinks(broadcast(self.rows))
            return
        tasks = self.tasks
        key_hash = _hash_keys([col(name) for name in keys])
        df = self.rows
        partition_cols = [*keys, SLOT_COLUMN]
        hubs = self._hubs(key_hash, tasks)
        # More replicas spread a hub's load further but duplicate its links; the square root balances the two.
        hub_replicas = max(
            MIN_HUB_REPLICAS, math.ceil(4 * math.sqrt(max(hubs.values(), default=0)))
        )
        if hubs:
            replicas = when(key_hash.isin(list(hubs)), hub_replicas).otherwise(1)
            df = df.withColumn(SALT_COLUMN, explode(sequence(lit(0), replicas - 1)))
            partition_cols = [*partition_cols, SALT_COLUMN]
        partitioned_df = (
            df.repartition(tasks, *partition_cols)
            .sortWithinPartitions(*partition_cols)
            .persist()
        )
        try:
            yield KeyedLinks(
                partitioned_df.hint("merge"), list(hubs), hub_replicas, tasks
            )
        finally:
            partitioned_df.unpersist()

    def _hubs(self, key_hash: Column, tasks: int) -> dict[int, float]:
        """Map each hot key's hash to its link count as a multiple of the average partition size.

        A key is hot if it has over four times the average degree and fills over a quarter of a partition,
        so there are at most `4 * tasks` of them.
        """
        degrees_df = self.rows.groupBy(key_hash.alias("key")).count()
        total_links, avg_degree = degrees_df.agg(F.sum("count"), avg("count")).first()
        hubs_df = degrees_df.where(
            col("count") > max(total_links / tasks / 4, 4 * avg_degree)
        )
        return {hub: degree * tasks / total_links for hub, degree in hubs_df.collect()}


def _hash_keys(keys: Sequence[Column]) -> Column:
    return xxhash64(*(key.cast("string") for key in keys))


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: one 8-byte word per column, plus any variable-length data."""
    size = lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size

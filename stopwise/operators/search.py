"""Batched graph searches, implemented as iterative joins between search rows and link (edge) tables.

The `search` column identifies the search a row belongs to. Each step copies the active rows (flagged
`due`) and joins the copies to the outgoing links of their node. The resulting rows are flagged `moved`
and reduced together with the existing rows.

A sweep is the sequence of steps run in a single job. With broadcast links, steps need no shuffle, so
a sweep chains many of them. With partitioned links, a sweep is one step, and only the active rows are
shuffled for the join. After each sweep, the rows are checkpointed to the shared directory to truncate
their lineage. Finished searches are excluded from later sweeps, and the previous rows of unfinished
searches are released, along with the sweep's shuffle files. Per-search link tables are pruned as
searches finish.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, concat, explode, least, lit, when

from stopwise.operators.links import (
    ANY_TIME_SLOT,
    SALT_COLUMN,
    SLOT_COLUMN,
    KeyedLinks,
    Links,
)
from stopwise.operators.spreading import estimate_task_count
from stopwise.session import SHUFFLE_CLEANUP_SETTINGS, rebind_to_session, with_settings
from stopwise.sources import scratch

log = logging.getLogger(__name__)

SEARCH_COLUMN = "search"
FOR_SEARCH_COLUMN = "for_search"
MOVED_COLUMN = "moved"
DUE_COLUMN = "due"

STEPS_PER_SWEEP = 10

# How often to count unfinished searches, and the remaining fraction at which their links are pruned.
_STEPS_PER_COUNT = 5
_PRUNING_THRESHOLD = 1 / 3

# All steps in a sweep have the same plan. Let them reuse generated code, and disable the
# checks that traverse the whole plan again for every step.
_SWEEP_SETTINGS = {
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.analyzer.failAmbiguousSelfJoin": "false",
    **SHUFFLE_CLEANUP_SETTINGS,
}


@dataclass(frozen=True)
class Lookup:
    """One join within a step. `on` maps the link table's join keys to expressions over the search row.

    Moving rows that fail the `needed` predicate are dropped before the join. The predicate is evaluated over
    a window partitioned by join keys and search, which shares its shuffle and sort with the join.
    """

    links: Links
    on: Mapping[str, Column]
    where: Column | None = None
    needed: Callable[[WindowSpec], Column] | None = None


@dataclass(frozen=True)
class Step:
    """The transition applied to each active row in one iteration of a search.

    Attributes:
        lookups: The left joins to apply. Their columns must not collide with the row's columns.
        valid: Filter applied after the joins. It must reject rows with no match in the first lookup.
        becomes: New values for the row's columns that change.
        derived: Helper columns for `valid` and `becomes`, added in order after the joins.
        slots: An array of time slots to probe in the first lookup, in addition to `ANY_TIME_SLOT`.
        leaves_trail: Whether to keep the original row after expanding it.
    """

    lookups: Sequence[Lookup]
    valid: Column
    becomes: Mapping[str, Column]
    derived: Mapping[str, Column] = field(default_factory=dict)
    slots: Column | None = None
    leaves_trail: bool = True


def propagate_labels(
    seeds: DataFrame, step: Step, label_aggs: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Propagate labels from `seeds` until they converge.

    `label_aggs` maps each label column to `F.min` or `F.max`, whichever selects the better value. All
    other columns identify a node; the result has one row per reached node.
    """
    node_keys = [col(name) for name in seeds.columns if name not in label_aggs]
    best = {name: agg_fn(col(name)) for name, agg_fn in label_aggs.items()}
    previous = {
        name: agg_fn(when(~col(MOVED_COLUMN), col(name)))
        for name, agg_fn in label_aggs.items()
    }
    is_improved = reduce(
        or_, (~best[name].eqNullSafe(previous[name]) for name in label_aggs)
    )
    agg_exprs = [
        expr.alias(name) for name, expr in {**best, DUE_COLUMN: is_improved}.items()
    ]
    return run_to_end(
        seeds, step, lambda rows, _: rows.groupBy(node_keys).agg(*agg_exprs)
    )


def run_to_end(
    seeds: DataFrame, step: Step, prune: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Apply `step` repeatedly, starting from `seeds`, until no active rows remain.

    After each step, `prune` receives the rows and the number of completed blocks of `STEPS_PER_SWEEP`
    steps. It returns the rows to keep, with the `moved` column replaced by `due`.
    """
    spark = seeds.sparkSession
    is_unfinished = F.max(DUE_COLUMN).over(Window.partitionBy(SEARCH_COLUMN))
    rows = initial_df = scratch.materialize(
        seeds.withColumn(DUE_COLUMN, lit(True)), "seeds"
    )
    state = scratch.LoopState("sweep")
    tasks = spark.sparkContext.defaultParallelism
    step_count = 0

    while True:
        is_broadcast = all(lookup.links.is_small for lookup in step.lookups)
        sweep_session = _create_sweep_session(spark, is_broadcast)
        prune_threshold = (
            _PRUNING_THRESHOLD * _get_search_ids(rows).count()
            if any(map(_can_prune, step.lookups))
            else 0
        )
        with ExitStack() as stack:
            tables = [
                stack.enter_context(lookup.links.keyed_by(list(lookup.on)))
                for lookup in step.lookups
            ]
            executor = _StepExecutor(step, tables, seeds.columns)
            while True:
                rows = rebind_to_session(sweep_session, rows)
                if is_broadcast:
                    rows = rows.repartition(tasks, SEARCH_COLUMN)
                for _ in range(STEPS_PER_SWEEP if is_broadcast else 1):
                    rows = (
                        executor.move(rows)
                        if is_broadcast
                        else executor.move_apart(rows, tasks)
                    )
                    rows, step_count = (
                        prune(rows, step_count // STEPS_PER_SWEEP),
                        step_count + 1,
                    )
                state.advance(rows, goes_on=is_unfinished)
                log.info(
                    "step %d leaves %d rows of unfinished searches",
                    step_count,
                    state.open_count,
                )
                if state.open is None:
                    finished_df = reduce(
                        DataFrame.unionByName, state.finished or [initial_df.limit(0)]
                    )
                    return rebind_to_session(spark, finished_df.select(seeds.columns))
                rows, tasks = state.open, estimate_task_count(spark, state.open_count)
                if (
                    prune_threshold
                    and step_count % _STEPS_PER_COUNT == 0
                    and _get_search_ids(rows).count() <= prune_threshold
                ):
                    break
        step = replace(
            step, lookups=[_prune_lookup(lookup, rows) for lookup in step.lookups]
        )


def get_valid_moves(rows: DataFrame, step: Step) -> DataFrame:
    """Return one row per valid move, with the original columns unchanged and the link columns added."""
    tables = [
        KeyedLinks(lookup.links.rows, tasks=lookup.links.tasks)
        for lookup in step.lookups
    ]
    return _StepExecutor(step, tables, rows.columns).options(rows)


def _get_search_ids(rows: DataFrame) -> DataFrame:
    return rows.select(col(SEARCH_COLUMN).alias(FOR_SEARCH_COLUMN)).distinct()


def _can_prune(lookup: Lookup) -> bool:
    return FOR_SEARCH_COLUMN in lookup.on and not lookup.links.is_small


def _prune_lookup(lookup: Lookup, rows: DataFrame) -> Lookup:
    """Filter the lookup's links to the searches still present in `rows`."""
    if not _can_prune(lookup):
        return lookup
    return replace(
        lookup,
        links=Links(
            lookup.links.rows.join(
                _get_search_ids(rows), FOR_SEARCH_COLUMN, "left_semi"
            )
        ),
    )


def _create_sweep_session(spark: SparkSession, is_broadcast: bool) -> SparkSession:
    settings = dict(_SWEEP_SETTINGS)
    if is_broadcast:
        # Without shuffles, AQE has nothing to optimize and would only plan the query twice.
        settings["spark.sql.adaptive.enabled"] = "false"
    return with_settings(spark, settings)


def _filter_and_copartition(
    rows: DataFrame, keys: Mapping[str, Column], needed: Column, tasks: int
) -> DataFrame:
    """Add the join `keys`, co-partition the rows with the link table, and filter them by `needed`."""
    rows = rows.withColumns(dict(keys))
    if tasks:
        rows = rows.repartition(tasks, *keys)
    return rows.withColumn("_needed", needed).where("_needed")


class _StepExecutor:
    """Applies a step, building its expressions once and reusing them in every iteration.

    Each copy of a row has a `_ticket` column. For a moving copy, it holds the time slot to probe. For a
    stationary copy, it holds a negative sentinel that matches no link.
    """

    def __init__(
        self, step: Step, tables: Sequence[KeyedLinks], columns: Sequence[str]
    ):
        probe_slot = col("_ticket")
        is_moved = probe_slot >= ANY_TIME_SLOT
        sentinel_slots = lit([ANY_TIME_SLOT - 1])
        self._go = (
            lit([ANY_TIME_SLOT])
            if step.slots is None
            else array_append(step.slots, ANY_TIME_SLOT)
        )
        active_slots = (
            concat(sentinel_slots, self._go) if step.leaves_trail else self._go
        )
        self._tickets = explode(
            when(col(DUE_COLUMN), active_slots).otherwise(sentinel_slots)
        )

        self._joins = []
        for lookup, table in zip(step.lookups, tables, strict=True):
            slot = least(probe_slot, lit(ANY_TIME_SLOT)) if self._joins else probe_slot
            join_keys, prefilter = {**lookup.on, SLOT_COLUMN: slot}, None
            if table.hubs:
                join_keys[SALT_COLUMN] = table.salt(
                    list(lookup.on.values()), col(SEARCH_COLUMN)
                )
            if lookup.needed is not None:
                probe_keys = {
                    f"_sought_{key}": value for key, value in join_keys.items()
                }
                needed = ~is_moved | lookup.needed(
                    Window.partitionBy(*probe_keys, SEARCH_COLUMN)
                )
                prefilter = partial(
                    _filter_and_copartition,
                    keys=probe_keys,
                    needed=needed,
                    tasks=table.tasks,
                )
                join_keys = dict(zip(join_keys, map(col, probe_keys), strict=True))
            conditions = [value == col(key) for key, value in join_keys.items()]
            if lookup.where is not None:
                conditions.append(lookup.where)
            self._joins.append((table.rows, reduce(and_, conditions), prefilter))

        self._stays = lit(True) if step.leaves_trail else ~col(DUE_COLUMN)
        self._unmoved = [*columns, lit(False).alias(MOVED_COLUMN)]
        self._derived = step.derived
        self._survives = ~is_moved | step.valid
        updates = {
            name: when(is_moved, expr).otherwise(col(name))
            for name, expr in step.becomes.items()
        }
        self._output = [updates.get(name, col(name)).alias(name) for name in columns]
        self._output.append(is_moved.alias(MOVED_COLUMN))

    def move(self, rows: DataFrame) -> DataFrame:
        """Apply one step, returning the stationary rows and the successors of the active rows."""
        return self._joined(rows.withColumn("_ticket", self._tickets), "left").select(
            self._output
        )

    def move_apart(self, materialized_df: DataFrame, tasks: int) -> DataFrame:
        """Apply one step like `move`, but with the stationary rows bypassing the joins."""
        moved_df = self.options(materialized_df.where(DUE_COLUMN)).select(self._output)
        return moved_df.unionByName(
            materialized_df.where(self._stays).select(self._unmoved)
        ).repartition(tasks, SEARCH_COLUMN)

    def options(self, rows: DataFrame) -> DataFrame:
        """Join every row to its valid outgoing links."""
        return self._joined(rows.withColumn("_ticket", explode(self._go)), "inner")

    def _joined(self, rows: DataFrame, first_join_type: str) -> DataFrame:
        for join_index, (links_df, condition, prefilter) in enumerate(self._joins):
            if prefilter is not None:
                rows = prefilter(rows)
            if join_index:
                rows = rows.drop(SLOT_COLUMN, SALT_COLUMN)
            rows = rows.join(
                links_df, condition, "left" if join_index else first_join_type
            )
        for name, expr in self._derived.items():
            rows = rows.withColumn(name, expr)
        return rows.where(self._survives)

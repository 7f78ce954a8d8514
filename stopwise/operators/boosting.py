"""Gradient-boosted trees for sparse features and arbitrary losses, including quantile loss.

Spark ML's trees bin every indicator of every row and do not support quantile loss. Here each tree level takes
one pass over the data: tasks aggregate the non-zero entries into histograms, Spark shuffles them in shards
keyed by node and cell, and all shards are searched for the best splits in parallel.

Rows are first sorted by their indicators. Each block then contains few stops, so the total histogram size
scales with the number of stops rather than stops times blocks. Most stops fall entirely within one block,
which, below the root, evaluates their splits locally and emits only the best candidate per node.

Models trained on the same rows, such as the folds and depths of a grid search, share their passes. The rows
and their scores are checkpointed, so losing an executor only costs re-reading one task's input and
reapplying a few trees.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, percentile_approx, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from stopwise.operators import histograms
from stopwise.operators.bundles import Bundles
from stopwise.operators.histograms import (
    BINS,
    HISTOGRAM,
    LEAF,
    SPLIT,
    TOTAL,
    Cells,
    Tree,
    total_score,
)
from stopwise.operators.losses import Loss
from stopwise.session import SHUFFLE_CLEANUP_SETTINGS, rebind_to_session, with_settings
from stopwise.sources import scratch

MAX_DEPTH = 12

# If the histograms of all tasks cannot exceed this many rows, they are merged on the driver without a shuffle.
MAX_UNSHUFFLED_CELLS_CONF = "spark.stopwise.boosting.unshuffledCells"
MAX_UNSHUFFLED_CELLS = 1 << 21

_CELLS_PER_RANGE = 64 * BINS
_MERGE_BATCH_CELLS = 1 << 21
_MAX_CELLS_PER_SHARD = 1 << 23
_ROWS_PER_BLOCK = 1 << 18
_MIN_ENTRIES_PER_TASK = 250_000
_MAX_VALUES_PER_TASK = 8_000_000

# Refresh the cached scores once a task would otherwise rescore this many rows with finished trees per pass.
_MAX_ROWS_RESCORED = 3_000_000
_MIN_TREES_RESCORED = 3
_MAX_TREES_RESCORED = 10

# Also checkpoint the scores after this many trees, to bound recomputation when an executor is lost.
_MAX_TREES_BEFORE_CHECKPOINT = 24

# Passes have a fixed plan, so AQE is unnecessary. There are hundreds, so their shuffle files need cleaning up.
_PASS_SETTINGS = {"spark.sql.adaptive.enabled": "false", **SHUFFLE_CLEANUP_SETTINGS}


class FitSpec(NamedTuple):
    """Specification of one model to train: its loss, tree depth and optional held-out fold."""

    loss: Loss
    depth: int
    without_fold: int | None = None


@dataclass(frozen=True, eq=False)
class Ensemble:
    """A fitted model. Its size depends only on the number and depth of its trees."""

    loss: Loss
    cells: Cells
    start: float
    trees: Sequence[Tree]

    def first(self, count: int) -> "Ensemble":
        """Return the model truncated to its first `count` trees."""
        return replace(self, trees=self.trees[:count])

    def predict(self) -> Column:
        """Return the prediction column for rows with `numbers` and `indicators`."""

        def predict_batch(numbers: pa.Array, indicators: pa.Array) -> pa.Array:
            score = np.full(len(numbers), self.start)
            if len(numbers):
                score = total_score(
                    self.trees, self.cells.of(numbers, indicators), score
                )
            return pa.array(self.loss.prediction(score))

        return arrow_udf(predict_batch, "double")("numbers", "indicators")

    def importances(self) -> dict[int, float]:
        """Map the index of each feature used in a split to its fraction of the total gain."""
        gains = Counter()
        for tree in self.trees:
            for node in np.flatnonzero(tree.gain):
                gains[self.cells.position(int(tree.cell[node]))] += float(
                    tree.gain[node]
                )
        return {
            feature_index: gain / gains.total() for feature_index, gain in gains.items()
        }


def train_ensembles(
    examples: DataFrame,
    indicator_counts: Sequence[int],
    fits: Sequence[FitSpec],
    num_trees: int,
    learning_rate: float = 0.1,
    initial_learning_rate: float | None = None,
    cuts: Sequence[Sequence[float]] | None = None,
) -> list[Ensemble]:
    """Train `num_trees` trees for each of `fits` on a materialized table, which is read three times.

    Each row has a finite `target`, a `fold` if any fit holds one out, and the `numbers` and `indicators`
    arrays from `OneHotEncoding.with_entries`. `indicator_counts` gives the cardinality of each categorical
    feature. Numeric features are bucketed into `BINS` bins of roughly equal frequency, with nulls in the last.
    Every indicator is a split candidate, however rare. A model with no training rows has a score of 0.

    `initial_learning_rate` overrides the learning rate for the first tree. `cuts` optionally supplies the bin
    boundaries, fewer than `BINS` per numeric feature.
    """
    fold = col("fold") if "fold" in examples.columns else lit(0)
    train_df = examples.select(
        "numbers", "indicators", col("target").cast("double"), fold.alias("fold")
    )
    first_row = train_df.first()
    if first_row is None:
        return [Ensemble(fit.loss, Cells([], 0), 0.0, []) for fit in fits]

    probabilities = [i / BINS for i in range(1, BINS)]
    features_to_bin = range(len(first_row.numbers) if cuts is None else 0)
    row_count, base_scores, *quantiles = train_df.agg(
        F.count("*"),
        F.array(
            *(fit.loss.start(_out_of_fold_target(fit.without_fold)) for fit in fits)
        ),
        *(percentile_approx(col("numbers")[i], probabilities) for i in features_to_bin),
    ).first()
    cuts = cuts or quantiles
    cells = Cells(
        [np.unique(values or []) for values in cuts], len(cuts) + sum(indicator_counts)
    )
    base_scores = [score or 0.0 for score in base_scores]
    entry_ends = np.cumsum([*[BINS] * len(cuts), *indicator_counts])

    rounds: list[list[Tree]] = []
    with _Examples(
        train_df, row_count, indicator_counts, cells, fits, base_scores
    ) as dataset:
        for _ in range(num_trees):
            if rounds:
                dataset.accept(rounds[-1])
            rounds.append(
                _grow_next_trees(
                    dataset,
                    fits,
                    entry_ends,
                    learning_rate if rounds else initial_learning_rate or learning_rate,
                )
            )
    return [
        Ensemble(fit.loss, cells, base_scores[i], [trees[i] for trees in rounds])
        for i, fit in enumerate(fits)
    ]


def _out_of_fold_target(fold: int | None) -> Column:
    return when(~col("fold").eqNullSafe(fold), col("target"))


def _has_splits(trees: Mapping[int, Tree]) -> bool:
    return any(tree.depth for tree in trees.values())


def _grow_next_trees(
    dataset: "_Examples",
    fits: Sequence[FitSpec],
    entry_ends: np.ndarray,
    learning_rate: float,
) -> list[Tree]:
    """Run one boosting round, growing one tree per fit level by level."""
    trees = [Tree(fit.depth) for fit in fits]
    growing = dict(enumerate(trees))
    while growing:
        splits = dataset.best_splits(growing)
        for tree in growing.values():
            tree.deepen()
        for fit, node, cell, gain, left, right, *totals in splits:
            tree = trees[fit]
            entry = entry_ends.searchsorted(cell, side="right")
            tree.cell[node], tree.entry[node], tree.gain[node] = cell, entry, gain
            tree.width[node] = (
                entry_ends[entry] - cell if cell < dataset.cells.first_indicator else 1
            )
            tree.value[2 * node : 2 * node + 2] = left, right
            tree.totals[2 * node : 2 * node + 2] = totals[:2], totals[2:]
        growing = {
            fit: trees[fit] for fit, *_ in splits if trees[fit].depth < fits[fit].depth
        }

    if quantile_trees := {
        i: trees[i] for i, fit in enumerate(fits) if fit.loss.quantile is not None
    }:
        for fit, node, value in dataset.leaf_quantiles(quantile_trees):
            trees[fit].value[node] = value
    for tree in trees:
        tree.value *= learning_rate
    return trees


class _Block(NamedTuple):
    """A batch of examples stored as one table row: bundled cells, targets, folds and per-fit scores."""

    bundles: Bundles
    target: np.ndarray
    fold: np.ndarray
    scores: np.ndarray

    def packed(self) -> pa.RecordBatch:
        codes, *metadata = (getattr(self.bundles, name) for name in _BUNDLE_COLUMNS)
        arrays = [
            _downcast(codes),
            *metadata,
            _downcast(self.target),
            _downcast(self.fold),
            self.scores,
        ]
        serialized = (
            array.dtype.str.encode().ljust(_DTYPE_HEADER_BYTES) + array.tobytes()
            for array in arrays
        )
        return pa.record_batch(
            [pa.array([value]) for value in serialized], names=_BLOCK_COLUMNS
        )


_DTYPE_HEADER_BYTES = 8
_BUNDLE_COLUMNS = ("codes", "sizes", "owners", "cells")
_BLOCK_COLUMNS = [*_BUNDLE_COLUMNS, *_Block._fields[1:]]
_BLOCK_SCHEMA = from_arrow_schema(pa.schema(dict.fromkeys(_BLOCK_COLUMNS, pa.binary())))
_HISTOGRAM_SCHEMA = from_arrow_schema(HISTOGRAM)
_SHARD_SCHEMA = pa.schema({"piece": pa.int32(), "histogram": pa.binary()})


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast losslessly where possible, since every pass copies all blocks from the cache to Python."""
    with np.errstate(all="ignore"):
        candidates = (values.astype(dtype) for dtype in (np.uint8, np.int16, np.int32))
        return next(
            (candidate for candidate in candidates if (candidate == values).all()),
            values,
        )


def _deserialize_array(typed: pa.BinaryScalar) -> np.ndarray:
    buffer = typed.as_buffer()
    return np.frombuffer(
        buffer,
        buffer[:_DTYPE_HEADER_BYTES].to_pybytes().decode().strip(),
        offset=_DTYPE_HEADER_BYTES,
    )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            codes, sizes, owners, cells, target, fold, scores = map(
                _deserialize_array, row
            )
            target = target.astype(float, copy=False)
            codes = codes.astype(np.intp).reshape(-1, len(target))
            cells = cells.reshape(-1, sizes.max())
            yield _Block(
                Bundles(codes, sizes, owners, cells),
                target,
                fold,
                scores.reshape(-1, len(target)),
            )


def _cluster_by_indicators(
    df: DataFrame, indicator_counts: Sequence[int], tasks: int
) -> DataFrame:
    """Range-partition and sort by indicators, highest cardinality first. A row hash splits skewed stops."""
    if not indicator_counts:
        return df.repartition(tasks)
    by_cardinality = sorted(
        range(len(indicator_counts)), key=lambda category: -indicator_counts[category]
    )
    sort_keys = [
        *(col("indicators")[category] for category in by_cardinality),
        xxhash64(*df.columns),
    ]
    return df.repartitionByRange(tasks, *sort_keys).sortWithinPartitions(*sort_keys)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], cells: Cells, starts: list[float]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffered = [batch]
        while (
            sum(map(len, buffered)) < _ROWS_PER_BLOCK
            and (next_batch := next(batches, None)) is not None
        ):
            buffered.append(next_batch)
        numbers, indicators, target, fold = pa.concat_batches(buffered).columns
        folds = fold.to_numpy().astype(np.int32)
        scores = np.repeat(np.float64(starts), len(target))
        yield _Block(
            Bundles.of(cells.of(numbers, indicators)), target.to_numpy(), folds, scores
        ).packed()


def _rescore_blocks(
    batches: Iterator[pa.RecordBatch], recent: list[list[Tree]]
) -> Iterator[pa.RecordBatch]:
    for block in _unpack_blocks(batches):
        scores = [
            block.bundles.total_score(trees, block.scores[fit])
            for fit, trees in enumerate(recent)
        ]
        yield block._replace(scores=np.array(scores)).packed()


def _build_histograms(
    batches: Iterator[pa.RecordBatch],
    fits: Sequence[FitSpec],
    recent: list[list[Tree]],
    growing: Mapping[int, Tree],
    of_residuals: bool,
    sorted_by: int | None,
    only_lighter: bool,
) -> Iterator[pa.RecordBatch]:
    for block in _unpack_blocks(batches):
        local_cells = (
            range(0) if sorted_by is None else block.bundles.inner_cells(sorted_by)
        )
        for fit, tree in growing.items():
            loss, _, holdout_fold = fits[fit]
            bundles, target, fold, score = *block[:3], block.scores[fit]
            nodes = bundles.leaves(tree)
            if only_lighter:
                row_indices = np.flatnonzero(
                    histograms.looked_up(tree.lighter_siblings(), nodes)
                )
                if not len(row_indices):
                    continue
                row_arrays = (bundles.codes, target, fold, score, nodes)
                codes, target, fold, score, nodes = (
                    array.take(row_indices, -1, mode="wrap") for array in row_arrays
                )
                bundles = replace(bundles, codes=codes)
            score = bundles.total_score(recent[fit], score)
            train_mask = (
                np.ones(len(fold), bool)
                if holdout_fold is None
                else fold != holdout_fold
            )
            if of_residuals:
                yield histograms.residual_histogram(
                    fit, nodes, target - score, train_mask
                )
                continue
            derivatives = loss.derivatives(target, score)
            if holdout_fold is not None:
                derivatives = (
                    np.multiply(derivative, train_mask, out=derivative)
                    for derivative in derivatives
                )
            for part in bundles.split_histograms(fit, nodes, *derivatives):
                yield (
                    histograms.without_losers(part, local_cells, tree, loss.ridge)
                    if tree.depth
                    else part
                )


def _merge_histograms(
    parts: Iterable[pa.RecordBatch], max_cells: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Sum histograms incrementally so they need not all fit in memory. Flush when the sum exceeds `max_cells`."""
    buffered, pending_cells = [], 0
    for part in parts:
        buffered.append(part)
        pending_cells += len(part)
        if pending_cells >= _MERGE_BATCH_CELLS:
            buffered = [histograms.added_up(buffered)]
            pending_cells = 0
            if len(buffered[0]) > max_cells:
                yield buffered.pop()
    if any(map(len, buffered)):
        yield histograms.added_up(buffered)


def _shard_histograms(
    parts: Iterator[pa.RecordBatch], count: int, whole_nodes: bool
) -> Iterator[pa.RecordBatch]:
    """Shard a task's histograms by node and cell range. Each shard is one row and includes its nodes' `TOTAL`."""
    for histogram in _merge_histograms(parts, _MERGE_BATCH_CELLS // 2):
        fit, node, cell = (column.to_numpy() for column in histogram.columns[:3])
        shard_ids = (
            fit + node + (0 if whole_nodes else cell // _CELLS_PER_RANGE)
        ) % count
        is_total = (cell == TOTAL) & (not whole_nodes)
        for shard_id in range(count):
            shard = histogram.filter((shard_ids == shard_id) | is_total)
            yield pa.record_batch(
                [[shard_id], [shard.serialize().to_pybytes()]], schema=_SHARD_SCHEMA
            )


def _evaluate_shard(
    batches: Iterator[pa.RecordBatch], judge: Callable
) -> Iterator[pa.RecordBatch]:
    buffers = (value.as_buffer() for batch in batches for value in batch["histogram"])
    for histogram in _merge_histograms(
        pa.ipc.read_record_batch(buffer, HISTOGRAM) for buffer in buffers
    ):
        yield from judge(pa.table(histogram)).to_batches()


class _Examples:
    """The training set as a checkpointed, cached table of blocks, with methods that run passes over it.

    The cached scores exclude the most recent few trees, which each pass reapplies.
    """

    def __init__(
        self,
        df: DataFrame,
        count: int,
        indicator_counts: Sequence[int],
        cells: Cells,
        fits: Sequence[FitSpec],
        starts: list[float],
    ):
        if not all(1 <= fit.depth <= MAX_DEPTH for fit in fits):
            raise ValueError(f"trees have a depth of 1 to {MAX_DEPTH}")
        spark = df.sparkSession
        entries_per_row = len(cells.cuts) + len(indicator_counts)
        max_parallelism = math.ceil(
            count * entries_per_row * len(fits) / _MIN_ENTRIES_PER_TASK
        )
        min_tasks = math.ceil(
            count * (entries_per_row + len(fits)) / _MAX_VALUES_PER_TASK
        )
        self._cores = min(max_parallelism, spark.sparkContext.defaultParallelism) or 1
        tasks = self._cores * math.ceil(min_tasks / self._cores)
        self.cells = cells
        self._fits = fits
        self._all_entries = count * (entries_per_row + 1)
        self._sorted_by = (
            len(cells.cuts) + int(np.argmax(indicator_counts))
            if indicator_counts
            else None
        )
        # Without indicators, node histograms have a fixed size, so the parent level can be kept for subtraction.
        self._subtracts = not indicator_counts and any(fit.depth > 1 for fit in fits)
        self._parents: pa.Table | None = None
        self._rows_per_task = count / self._cores
        self._unshuffled_cells = int(
            spark.conf.get(MAX_UNSHUFFLED_CELLS_CONF, str(MAX_UNSHUFFLED_CELLS))
        )
        self._relay = scratch.RollingCheckpoint()
        df = rebind_to_session(with_settings(spark, _PASS_SETTINGS), df)
        self._store(
            _cluster_by_indicators(df, indicator_counts, tasks),
            partial(_pack_blocks, cells=cells, starts=starts),
        )
        self._block_count = self._blocks.count()

    def __enter__(self) -> "_Examples":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def accept(self, trees: Sequence[Tree]) -> None:
        """Add one finished tree per fit to the scores, refreshing the cache or checkpoint when due."""
        self._recent = [
            [*previous, tree]
            for previous, tree in zip(self._recent, trees, strict=True)
        ]
        lag = len(self._recent[0])
        is_expensive = self._rows_per_task * len(trees) * lag >= _MAX_ROWS_RESCORED
        if lag >= (_MIN_TREES_RESCORED if is_expensive else _MAX_TREES_RESCORED):
            stale_df = self._blocks
            rescore = partial(_rescore_blocks, recent=self._recent)
            self._unwritten += lag
            if self._unwritten >= _MAX_TREES_BEFORE_CHECKPOINT:
                self._store(stale_df, rescore)
            else:
                self._keep(stale_df.mapInArrow(rescore, _BLOCK_SCHEMA))
                self._blocks.count()
            stale_df.unpersist()

    def best_splits(self, growing: Mapping[int, Tree]) -> list[tuple]:
        """Return the best `SPLIT` row for each deepest node of the growing trees that gains from a split."""
        ridges = np.array([fit.loss.ridge for fit in self._fits])
        find_splits = partial(
            histograms.best_splits,
            first_indicator=self.cells.first_indicator,
            ridges=ridges,
        )
        if self._subtracts:
            candidates = find_splits(self._deepest_level(growing))
        else:
            candidates = self._one_pass(growing, find_splits, SPLIT, of_residuals=False)
        sorted_columns = (
            candidates.sort_by([("gain", "ascending"), ("cell", "descending")])
            .to_pydict()
            .values()
        )
        return list(
            {split[:2]: split for split in zip(*sorted_columns, strict=True)}.values()
        )

    def leaf_quantiles(
        self, trees: Mapping[int, Tree]
    ) -> Iterator[tuple[int, int, float]]:
        """Return (fit, leaf, residual quantile) for each leaf, using the quantile of the fit's loss."""
        compute_quantiles = partial(
            histograms.leaf_quantiles, shares=[fit.loss.quantile for fit in self._fits]
        )
        return zip(
            *self._one_pass(trees, compute_quantiles, LEAF, of_residuals=True)
            .to_pydict()
            .values(),
            strict=True,
        )

    def _deepest_level(self, growing: Mapping[int, Tree]) -> pa.Table:
        """Return the full histogram of the deepest nodes.

        Below the root, only the lighter sibling is aggregated; the other is derived by histogram subtraction.
        """
        histogram = self._one_pass(growing, pa.table, HISTOGRAM, of_residuals=False)
        if _has_splits(growing):
            histogram = histograms.with_siblings(histogram, self._parents, growing)
        self._parents = histogram
        return histogram

    def _one_pass(
        self,
        trees: Mapping[int, Tree],
        judge: Callable,
        schema: pa.Schema,
        of_residuals: bool,
    ) -> pa.Table:
        """Build the histograms and evaluate them with `judge`: on the driver if small, otherwise per shard."""
        build = partial(
            _build_histograms, fits=self._fits, recent=self._recent, growing=trees
        )
        only_lighter = self._subtracts and not of_residuals and _has_splits(trees)
        build = partial(
            build,
            of_residuals=of_residuals,
            sorted_by=self._sorted_by,
            only_lighter=only_lighter,
        )
        cells_per_node = (
            histograms.RESIDUAL_CELLS if of_residuals else self.cells.count + 1
        )
        num_cells = cells_per_node * sum(1 << tree.depth for tree in trees.values())
        num_entries = len(trees) * self._all_entries
        if min(self._block_count * num_cells, num_entries) <= self._unshuffled_cells:
            return judge(self._blocks.mapInArrow(build, _HISTOGRAM_SCHEMA).toArrow())

        num_shards = self._cores * math.ceil(
            min(num_cells, num_entries) / _MAX_CELLS_PER_SHARD / self._cores
        )
        to_shards = partial(
            _shard_histograms,
            count=num_shards,
            whole_nodes=of_residuals or self._subtracts,
        )
        shards_df = self._blocks.mapInArrow(
            lambda blocks: to_shards(build(blocks)), from_arrow_schema(_SHARD_SCHEMA)
        )
        shuffled_df = shards_df.repartitionById(num_shards, "piece")
        return shuffled_df.mapInArrow(
            partial(_evaluate_shard, judge=judge), from_arrow_schema(schema)
        ).toArrow()

    def _store(self, df: DataFrame, to_blocks: Callable) -> None:
        checkpointed_df = self._relay.materialize(
            df.mapInArrow(to_blocks, _BLOCK_SCHEMA), "blocks"
        )
        # Tasks stream their blocks one at a time, and pre-aggregating more blocks per task shrinks the shuffle.
        self._keep(checkpointed_df.coalesce(self._cores))
        self._unwritten = 0

    def _keep(self, blocks_df: DataFrame) -> None:
        self._blocks = blocks_df.persist()
        self._recent: list[list[Tree]] = [[] for _ in self._fits]

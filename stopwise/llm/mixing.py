"""Mix sources to target weights using entropy balancing (Hainmueller 2012).

Of all sampling rates that give each source its target word count, the one closest in relative entropy to
sampling every document once is an exponential tilt: rate = min(cap, exp(multiplier * words)), with one
multiplier per source. Newton's method finds the multipliers by minimizing the convex dual.
"""

import json
import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from stopwise.llm.keys import document_key
from stopwise.llm.texts import apply_text_udf, split_words
from stopwise.operators.joins import join_splittable
from stopwise.operators.ordered import expand_duplicates
from stopwise.sources.literal import create_literal_df
from stopwise.sources.scratch import materialize, materialize_with_metrics

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# Only a weight, a target and a few multipliers per source are collected or broadcast.
MAX_SOURCES = 100_000

_TOLERANCE = 1e-6
_MAX_PASSES = 200
_STEP_SIZES = (1 / 16, 1 / 4, 1 / 2, 1, 2, 4, 16)
_DOCUMENTS_PER_BUCKET = 200
_UNIT_KEY = ["key", "source", "variant"]
_CELL_KEY = ["source", "size", "repeats"]
_PLAN_COLUMNS = ["size", "source_size", "target", "rate", "copies"]


def with_copy_counts(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    length_power: float = 1.0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add the `size` (word count), `source_size`, `target`, `rate` and `copies` columns.

    `weights` maps sources to weights (0 if missing). It can also be a callable that builds the mapping from
    the list of sources, sorted by code point with null last. `compute_capped_targets` divides `budget` times
    the total word count among the sources. Rates are tilted by size raised to `length_power`: 1 changes the
    fewest documents but affects long ones the most, while 0 preserves each source's length distribution.

    Copy counts are deterministic integers up to `max_copies`. Shorter documents compensate for the rounding
    error of longer ones, so a source's word count is within about one of its shortest documents of the
    target, unless a few long documents make that infeasible.

    Null and empty texts have size 0 and no copies. Null is treated as its own source. Duplicate rows count
    as separate documents, and their copy counts differ by at most one. Empty input returns no rows.
    """
    plan_df = _plan_copies(
        docs, weights, budget, max_copies, length_power, doc_id, text, source
    )
    input_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _PLAN_COLUMNS
    ]
    return plan_df.select(*input_cols, *_PLAN_COLUMNS)


def mix_sources(
    docs: DataFrame, weights: Weights, copy_number: str | None = None, **options
) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged as `with_copy_counts` plans for the same `options`.

    If `copy_number` is given, add a column of that name that numbers each row's copies from 1.
    """
    plan_df = _plan_copies(docs, weights, **options).where(col("copies") > 0)
    exploded_df = plan_df.select(
        "row", explode(sequence(lit(1), "copies")).alias("copy")
    )
    return exploded_df.select(
        "row.*", *([col("copy").alias(copy_number)] if copy_number else [])
    )


def _plan_copies(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    length_power: float = 1.0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return each `row` with `_PLAN_COLUMNS`. Duplicate rows are planned as one unit and split its copies."""
    unit_key_cols = [
        document_key(docs[doc_id], docs[text]).alias("key"),
        to_json(array(docs[source].cast("string"))).alias("source"),
        xxhash64(to_json(struct("*").dropFields(text))).alias("variant"),
    ]
    size = apply_text_udf(
        lambda texts: pa.array(split_words(texts).counts), "bigint", docs[text]
    )
    sizes_df = (
        docs.select(*unit_key_cols, size.alias("size"))
        .groupBy(*_UNIT_KEY, "size")
        .agg(count("*").alias("repeats"))
    )
    units_df, metrics = materialize_with_metrics(
        sizes_df, "sized", repeated=count_if(col("repeats") > 1)
    )
    cells = materialize(units_df.groupBy(_CELL_KEY).agg(count("*").alias("n")), "sizes")

    sources_df = _build_source_targets(cells, weights, budget, max_copies)
    features_df = cells.join(broadcast(sources_df), "source").withColumn(
        "feature", F.pow(col("size") / col("mean_size"), length_power)
    )
    rates_df = _solve_sampling_rates(features_df, sources_df, max_copies)
    plan_df = _allocate_copies(
        units_df, materialize(_round_to_quotas(rates_df, max_copies), "quotas")
    )

    keyed_df = docs.select(struct("*").alias("row"), *unit_key_cols)
    unique_plan_df = plan_df.where("repeats = 1").withColumn(
        "copies", col("copies").cast("int")
    )
    unique_df = join_splittable(keyed_df, unique_plan_df, _UNIT_KEY).select(
        "row", *_PLAN_COLUMNS
    )
    if not metrics["repeated"]:
        return unique_df
    deduped_df = join_splittable(
        keyed_df, plan_df.where("repeats > 1"), _UNIT_KEY
    ).dropDuplicates(_UNIT_KEY)
    deduped_df = deduped_df.withColumns(
        {"shared": col("copies"), "copies": col("repeats")}
    )
    row_copies = expr("CAST((shared + repeats - copy) DIV repeats AS INT)")
    return unique_df.union(
        expand_duplicates(deduped_df, _UNIT_KEY)
        .withColumn("copies", row_copies)
        .select("row", *_PLAN_COLUMNS)
    )


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_copies: int,
) -> dict[Source, float]:
    """Split the budget by weight, capping each source at `max_copies` times its size and redistributing the excess."""
    if budget < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the budget and the weights must not be negative")
    nonzero_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    remaining_words = Fraction(budget) * sum(sizes.values())
    remaining_weight = sum(nonzero_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for name in sorted(
        nonzero_weights, key=lambda name: sizes[name] / nonzero_weights[name]
    ):
        share = min(
            remaining_words * nonzero_weights[name] / remaining_weight,
            max_copies * sizes[name],
        )
        targets[name] = float(share)
        remaining_words = remaining_words - share
        remaining_weight = remaining_weight - nonzero_weights[name]
    return targets


def _cell_word_count() -> Column:
    return col("n") * col("repeats") * col("size")


def _build_source_targets(
    cells: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    totals_df = cells.groupBy("source").agg(
        F.sum(_cell_word_count()), F.sum(col("n") * col("repeats"))
    )
    source_totals = {
        json.loads(row[0])[0]: row
        for row in totals_df.orderBy("source").take(MAX_SOURCES + 1)
    }
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; weigh groups of them instead"
        )
    if callable(weights):
        weights = weights(
            sorted(source_totals, key=lambda name: (name is None, name or ""))
        )
    targets = compute_capped_targets(
        {name: row[1] for name, row in source_totals.items()},
        weights,
        budget,
        max_copies,
    )
    return create_literal_df(
        cells.sparkSession,
        [
            (source, size, max(size / n, 1.0), targets[name])
            for name, (source, size, n) in source_totals.items()
        ],
        "source string, source_size bigint, mean_size double, target double",
    )


class _DualPoint(NamedTuple):
    """The dual's gradient (expected word count minus the target) and curvature at one source's multiplier."""

    multiplier: float
    gradient: float
    curvature: float


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("multiplier") * col("feature")), lit(float(max_copies)))


def _solve_sampling_rates(
    features_df: DataFrame, sources_df: DataFrame, max_copies: int
) -> DataFrame:
    """Add the sampling `rate` of each cell.

    Each document belongs to one source, so the Hessian is diagonal and all sources take their Newton steps
    in the same passes. Each pass performs a line search by evaluating several step sizes at once.
    """
    is_interior = (col("target") > 0) & (
        col("target") < max_copies * col("source_size")
    )
    targets = dict(sources_df.where(is_interior).select("source", "target").collect())
    best: dict[str, _DualPoint] = {}
    damping = dict.fromkeys(targets, 1.0)
    candidates = [(source, 0.0) for source in targets]
    for _ in range(_MAX_PASSES):
        if not candidates:
            break
        points_by_source = _evaluate_dual(features_df, candidates, max_copies)
        candidates = []
        for source, points in points_by_source.items():
            previous_best = [best[source]] if source in best else []
            valid_points = [point for point in points if point.curvature > 0]
            best[source] = point = min(
                previous_best + valid_points, key=lambda point: abs(point.gradient)
            )
            damping[source] = damping[source] / 32 if [point] == previous_best else 1.0
            if abs(point.gradient) > _TOLERANCE * max(targets[source], 1):
                step = -damping[source] * point.gradient / point.curvature
                candidates += [
                    (source, point.multiplier + step_size * step)
                    for step_size in _STEP_SIZES
                ]
    if candidates:
        raise ArithmeticError(
            f"the rates of source {candidates[0][0]} did not converge"
        )

    multipliers_df = _broadcast_multipliers(
        features_df, [(source, point.multiplier) for source, point in best.items()]
    )
    rate = (
        when((col("size") == 0) | (col("target") == 0), 0.0)
        .when(is_interior, _sampling_rate(max_copies))
        .otherwise(float(max_copies))
        .alias("rate")
    )
    return features_df.join(multipliers_df, "source", "left").select(
        *_CELL_KEY, "n", "source_size", "target", rate
    )


def _broadcast_multipliers(
    features_df: DataFrame, multipliers: list[tuple[str, float]]
) -> DataFrame:
    return broadcast(
        create_literal_df(
            features_df.sparkSession, multipliers, "source string, multiplier double"
        )
    )


def _evaluate_dual(
    features_df: DataFrame, candidates: list[tuple[str, float]], max_copies: int
) -> dict[str, list[_DualPoint]]:
    """Evaluate the dual's gradient and curvature at each candidate multiplier in one pass over the cells.

    Sums use decimals so that results are reproducible regardless of summation order.
    """

    def decimal_sum(term: Column) -> Column:
        return F.sum(term.cast("decimal(38, 12)")).cast("double")

    expected_words = _cell_word_count() * _sampling_rate(max_copies)
    is_capped = col("multiplier") * col("feature") > math.log(max_copies)
    curvature = when(is_capped, 0).otherwise(expected_words * col("feature"))
    totals_df = (
        features_df.join(
            _broadcast_multipliers(features_df, sorted(set(candidates))), "source"
        )
        .groupBy("source", "multiplier")
        .agg(decimal_sum(expected_words) - F.max("target"), decimal_sum(curvature))
    )
    points: dict[str, list[_DualPoint]] = {}
    for source, *values in sorted(totals_df.collect()):
        points.setdefault(source, []).append(_DualPoint(*values))
    return points


def _round_to_quotas(rates_df: DataFrame, max_copies: int) -> DataFrame:
    """Add each cell's integer `quota` of copies using error diffusion, longest documents first.

    A task processes one row per distinct size and repeat count in a source, not one per document.
    """

    def diffuse_rounding_error(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["size", "repeats"], ascending=False)
        deficit, capacity = cells["target"].iloc[0], max_copies * int(
            cells["source_size"].iloc[0]
        )
        error, quotas = 0.0, []
        for size, n, rate in zip(
            cells["size"], cells["n"] * cells["repeats"], cells["rate"], strict=True
        ):
            error, capacity = error + size * n * rate, capacity - size * n * max_copies
            ideal_quota = min(max(error / size, 0), n * max_copies) if size else 0
            # Round to the nearest integer, unless the shorter documents could not compensate for the error.
            *_, quota = min(
                (
                    max(
                        0, rounded * size - deficit, deficit - rounded * size - capacity
                    ),
                    abs(rounded - ideal_quota),
                    rounded,
                )
                for rounded in (math.floor(ideal_quota), math.ceil(ideal_quota))
            )
            error, deficit = error - quota * size, deficit - quota * size
            quotas.append(quota)
        return cells.assign(quota=quotas)

    schema = rates_df.withColumn("quota", lit(0).cast("bigint")).schema
    return rates_df.groupBy("source").applyInPandas(diffuse_rounding_error, schema)


def _allocate_copies(units_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    """Distribute each cell's quota evenly over its documents, in hash order.

    To avoid skew, a large cell (e.g. many copies of one text) is split into buckets that round independently.
    """
    key_hash = xxhash64("key")
    bucket = pmod(key_hash, ceil(col("n") / _DOCUMENTS_PER_BUCKET))
    rank = row_number().over(
        Window.partitionBy(*_CELL_KEY, "lot").orderBy(key_hash, "key", "variant")
    )
    cumulative_quota = rank * col("quota") + pmod(xxhash64(*_CELL_KEY, "lot"), "n")
    return (
        units_df.join(quotas_df, _CELL_KEY)
        .withColumn("lot", bucket)
        # Otherwise the window would reuse the join's partitioning and keep all of a cell's buckets in one partition.
        .repartition(*_CELL_KEY, "lot")
        .withColumn("dealt", cumulative_quota)
        .withColumn("copies", expr("dealt DIV n - (dealt - quota) DIV n"))
        .select(*_UNIT_KEY, "repeats", *_PLAN_COLUMNS)
    )

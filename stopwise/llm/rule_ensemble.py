"""Sparse, interpretable rule ensemble (RuleFit, Friedman and Popescu 2008) scored as a Spark column."""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from stopwise.sources.scratch import materialize_with_count, materialize_with_metrics

_BRANCH_RE = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)

# A fixed partitioning of the sample makes the forest's random sampling reproducible across clusters.
_TRAINING_TASKS = 4

_DAMPING = 1e-9
_MIN_GAIN = 1e-12


class Condition(NamedTuple):
    """A split condition: `feature > threshold` if `above` is true, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        """Return the condition as a Spark SQL expression."""
        return (
            f"{_value(self.feature)} {'>' if self.above else '<='} {self.threshold!r}D"
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are `intercept` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the probability of label 1, using only built-in expressions over the feature columns."""
        terms = [
            when(_rule_predicate(rule), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        by_weight = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_weight
        )
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def fit_rule_ensemble(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_training_rows: int = 50_000,
    trees: int = 24,
    depth: int = 3,
    penalty: float = 0.0005,
    seed: int = 42,
) -> RuleEnsemble:
    """Extract a rule from every path of a shallow random forest, then select and weight rules with a lasso.

    Trains on at most `max_training_rows` of the rows labelled 0 or 1, sampled by a hash of the whole row.
    Null features are treated as 0. Unless both classes are present, the model has no rules and predicts
    the smoothed positive rate, which is 0.5 for empty input.
    """
    sample, count, positives = _sample_training_rows(
        df, features, label, max_training_rows, seed
    )
    baseline = RuleEnsemble(math.log((positives + 1) / (count - positives + 1)), {})
    if positives in (0, count):
        return baseline

    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=128, seed=seed
    )
    forest = forest.fit(
        sample.select("label", array_to_vector(array(*features)).alias("features"))
    )
    rules = sorted(
        {
            rule
            for tree in forest.trees
            for rule in _parse_tree_paths(tree.toDebugString, features)
        }
    )
    if not rules:
        return baseline
    intercept, *weights = fit_logistic_lasso(
        *_aggregate_rule_patterns(sample, rules), penalty
    ).tolist()
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights, strict=True) if weight},
    )


def _value(feature: str) -> str:
    return f"coalesce(DOUBLE(`{feature}`), 0D)"


def _rule_predicate(rule: Rule) -> Column:
    return expr(" AND ".join(condition.sql() for condition in rule))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms as a balanced tree to keep the expression depth logarithmic."""
    half = len(terms) // 2
    return (
        _balanced_sum(terms[:half]) + _balanced_sum(terms[half:]) if half else terms[0]
    )


def _sample_training_rows(
    df: DataFrame, features: Sequence[str], label: str, max_rows: int, seed: int
) -> tuple[DataFrame, int, int]:
    """Return the `max_rows` labelled rows with the smallest hashes, their count and the positive count."""
    sample_key = pmod(xxhash64(to_json(struct("*")), lit(seed)), lit(1 << 52)) / (
        1 << 52
    )
    labelled = df.where(col(label).isin(0, 1)).select(
        sample_key.alias("draw"),
        col(label).cast("double").alias("label"),
        *(expr(_value(name)).alias(name) for name in features),
    )
    labelled, count = materialize_with_count(labelled, "labelled")
    # Pre-filter so that tasks emit little more than the sample in total, rather than `max_rows` rows each.
    candidates = labelled.where(col("draw") * count < 1.1 * max_rows + 100)
    sample, metrics = materialize_with_metrics(
        candidates.orderBy(labelled.columns).limit(max_rows),
        "sample",
        n=F.count("label"),
        ones=F.sum("label"),
    )
    partitioned = sample.repartition(_TRAINING_TASKS).sortWithinPartitions(
        labelled.columns
    )
    return partitioned, metrics["n"], int(metrics["ones"] or 0)


def _aggregate_rule_patterns(
    sample: DataFrame, rules: Sequence[Rule]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the sample by matched rules and label.

    Returns the design matrix (an intercept column, then one indicator per rule), the labels, and each
    group's share of the sample.
    """
    indicators = array(lit(True), *map(_rule_predicate, rules)).alias("met")
    patterns = (
        sample.groupBy(indicators, "label").count().orderBy("met", "label").toArrow()
    )
    matrix = patterns["met"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    counts = patterns["count"].to_numpy()
    return (
        matrix.reshape(len(counts), -1).astype(float),
        patterns["label"].to_numpy(),
        counts / counts.sum(),
    )


def fit_logistic_lasso(
    design: np.ndarray, labels: np.ndarray, shares: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L1-regularised logistic regression using Newton steps and coordinate descent.

    The first weight is the intercept and is not penalised. Rule indicators are not standardised, so a
    rule with low support needs more evidence to be selected.
    """
    penalties = np.append(0, np.full(design.shape[1] - 1, penalty))

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return shares @ (
            np.logaddexp(0, logits) - labels * logits
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    while True:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (shares * (probs - labels))
        hessian = design.T * (
            shares * probs * (1 - probs)
        ) @ design + _DAMPING * np.eye(len(weights))
        proposal, curvature, gain = weights.copy(), hessian.diagonal(), math.inf
        while gain > _MIN_GAIN:
            unpenalised = proposal - gradient / curvature
            deltas = (
                np.sign(unpenalised)
                * np.maximum(np.abs(unpenalised) - penalties / curvature, 0)
                - proposal
            )
            best = np.argmax(deltas**2 * curvature)
            proposal[best] += deltas[best]
            gradient += hessian[best] * deltas[best]
            gain = deltas[best] ** 2 * curvature[best]
        next_weights = min(
            (proposal + (weights - proposal) * (1 - 0.5**n) for n in range(12)),
            key=loss,
        )
        if loss(weights) - loss(next_weights) <= _MIN_GAIN:
            return weights
        weights = next_weights


def _parse_tree_paths(debug_string: str, features: Sequence[str]) -> Iterator[Rule]:
    """Yield the path to every non-root node of a tree, parsed from Spark ML's indented `toDebugString`."""
    path: list[tuple[int, Condition]] = []
    for indent, feature, comparison, threshold in _BRANCH_RE.findall(debug_string):
        path = [step for step in path if step[0] < len(indent)]
        path.append(
            (
                len(indent),
                Condition(features[int(feature)], comparison == ">", float(threshold)),
            )
        )
        # Keep only the deepest condition per feature and direction, since it is the tightest bound.
        yield tuple(
            sorted({condition[:2]: condition for _, condition in path}.values())
        )

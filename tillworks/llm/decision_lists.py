"""Decision lists over numeric features, learned by sequential covering and evaluated as CASE WHEN.

The learner uses incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995). It
grows a conjunction of thresholds on two thirds of the examples, prunes it on the held-out third,
removes the covered examples, and repeats.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum true positives (correct rejections) and precision a rule needs on the holdout set.
MIN_SUPPORT = 2
MIN_PRECISION = 0.8

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    statistic: str
    above: bool
    value: float

    def holds(self, data: Examples | DataFrame) -> np.ndarray | Column:
        values = data[self.statistic]
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    thresholds: tuple[Threshold, ...]

    def holds(self, data: Examples | DataFrame) -> np.ndarray | Column:
        return reduce(and_, (threshold.holds(data) for threshold in self.thresholds))

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def first_matching_rule(rules: Sequence[Rule], df: DataFrame) -> Column:
    """Return the first matching rule for each row as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(df), str(rule))
    return case_expr


def learn_rules(examples: Examples, labels: np.ndarray) -> list[Rule]:
    """Learn ordered rules covering the positive examples. The input must be in random order."""
    rules = []
    while labels.any() and not labels.all():
        holdout_mask = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            holdout_mask[np.flatnonzero(class_mask)[1::3]] = True
        thresholds = _grow_rule(_subset(examples, ~holdout_mask), labels[~holdout_mask])
        rule = _prune_rule(
            thresholds, _subset(examples, holdout_mask), labels[holdout_mask]
        )
        if rule is None:
            break
        rules.append(rule)
        uncovered_mask = ~rule.holds(examples)
        examples = _subset(examples, uncovered_mask)
        labels = labels[uncovered_mask]
    return rules


def _subset(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _grow_rule(examples: Examples, labels: np.ndarray) -> list[Threshold]:
    """Greedily add thresholds by FOIL gain until no negatives are covered or no gain remains."""
    thresholds = []
    while not labels.all():
        splits = [
            split
            for item in examples.items()
            for split in _find_best_splits(*item, labels)
        ]
        gain, best_threshold = max(
            splits, key=lambda split: split[0], default=(0, None)
        )
        if gain <= 0:
            break
        thresholds.append(best_threshold)
        covered_mask = best_threshold.holds(examples)
        examples, labels = _subset(examples, covered_mask), labels[covered_mask]
    return thresholds


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, Threshold]]:
    """Find a feature's best upper and lower thresholds among midpoints of adjacent values."""
    distinct, inverse_indices = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return []
    n_below = np.cumsum(np.bincount(inverse_indices))[:-1]
    pos_below = np.cumsum(np.bincount(inverse_indices, labels))[:-1]
    counts = {
        False: (pos_below, n_below),
        True: (labels.sum() - pos_below, len(values) - n_below),
    }
    splits = []
    for above, (true_pos, n_covered) in counts.items():
        gains = true_pos * np.log2(np.maximum(true_pos, 1) / n_covered / labels.mean())
        idx = gains.argmax()
        splits.append(
            (
                gains[idx],
                Threshold(feature, above, float(distinct[idx : idx + 2].mean())),
            )
        )
    return splits


def _prune_rule(
    thresholds: list[Threshold], examples: Examples, labels: np.ndarray
) -> Rule | None:
    """Prune trailing thresholds that do not improve the score on the holdout set."""
    best_rule, best_score = None, 0
    for length in range(1, len(thresholds) + 1):
        rule = Rule(tuple(thresholds[:length]))
        covered = labels[rule.holds(examples)]
        true_pos = covered.sum()
        false_pos = (~covered).sum()
        if (
            true_pos >= max(MIN_SUPPORT, MIN_PRECISION * len(covered))
            and true_pos - false_pos > best_score
        ):
            best_rule, best_score = rule, true_pos - false_pos
    return best_rule

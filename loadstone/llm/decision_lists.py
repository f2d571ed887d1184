"""Decision lists: ordered, human-readable threshold rules that Spark can evaluate.

Rules are learned by sequential covering with reduced-error pruning (Cohen, "Fast Effective Rule
Induction", 1995). The caller is responsible for limiting the size of the training sample.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = TypeVar("Values", Column, np.ndarray)


class Threshold(NamedTuple):
    """A predicate of the form ``feature > value`` or ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the predicate on Spark columns or NumPy arrays."""
        values = features[self.feature]
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


class Rule(tuple[Threshold, ...]):
    """A conjunction of one or more thresholds."""

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the conjunction on Spark columns or NumPy arrays."""
        first = self[0].holds(features)
        return first & Rule(self[1:]).holds(features) if self[1:] else first

    def __str__(self) -> str:
        return " and ".join(map(str, self))


class Examples(NamedTuple):
    """Training data: finite feature values by name and a mask of the positive examples."""

    features: Mapping[str, np.ndarray]
    positive: np.ndarray

    def where(self, mask: np.ndarray) -> "Examples":
        """Filter the examples with a boolean mask."""
        features = {name: values[mask] for name, values in self.features.items()}
        return Examples(features, self.positive[mask])

    def coverage(self, rule: Rule) -> tuple[int, int]:
        """Return the rule's true positive and false positive counts."""
        covered = self.positive[rule.holds(self.features)]
        return int(covered.sum()), int((~covered).sum())


def learn_rules(
    examples: Examples, min_support: int = 3, min_precision: float = 0.8
) -> list[Rule]:
    """Learn rules that cover the positive examples and return them in evaluation order.

    Each rule is grown on two thirds of the examples not yet covered and pruned on the remaining
    third. Learning stops at the first rule that covers fewer than ``min_support`` positive
    examples, has precision below ``min_precision`` or fails validation on that holdout set.
    Single-class input yields no rules.
    """
    rules = []
    while examples.positive.any():
        holdout_mask = _stratified_holdout_mask(examples.positive)
        unpruned_rule = _grow_rule(examples.where(~holdout_mask))
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, examples.where(holdout_mask))
        tp, fp = examples.coverage(rule)
        holdout_tp, holdout_fp = examples.where(holdout_mask).coverage(rule)
        if (
            tp < max(min_support, min_precision * (tp + fp))
            or holdout_tp < holdout_fp + 2
        ):
            break
        rules.append(rule)
        examples = examples.where(~rule.holds(examples.features))
    return rules


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a single ``CASE WHEN`` that returns the text of the first matching rule, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def _stratified_holdout_mask(positive: np.ndarray) -> np.ndarray:
    return np.where(positive, np.cumsum(positive), np.cumsum(~positive)) % 3 == 0


def _grow_rule(examples: Examples) -> Rule:
    """Greedily add the highest-gain threshold until no negatives are covered or no gain remains."""
    thresholds = []
    while not examples.positive.all():
        gain, _, best = max(
            _best_threshold(examples, name) for name in examples.features
        )
        if gain <= 0:
            break
        thresholds.append(best)
        examples = examples.where(best.holds(examples.features))
    return Rule(thresholds)


def _best_threshold(examples: Examples, feature: str) -> tuple[float, float, Threshold]:
    """Find the feature's split with the highest FOIL gain, midway between two adjacent values.

    Returns the gain, the relative gap between those values and the threshold. The gap serves as a
    tie-breaker, since the split in the widest gap is the most likely to generalize.
    """
    values, value_idx = np.unique(examples.features[feature], return_inverse=True)
    cum_total = np.cumsum(np.bincount(value_idx))
    cum_pos = np.cumsum(np.bincount(value_idx, examples.positive))
    best = 0.0, 0.0, Threshold(feature, True, 0.0)
    sides = {
        False: (cum_pos, cum_total),
        True: (cum_pos[-1] - cum_pos, cum_total[-1] - cum_total),
    }
    for above, (tp, covered) in sides.items() if len(values) > 1 else ():
        lift = np.maximum(tp[:-1], 1) * cum_total[-1] / (covered[:-1] * cum_pos[-1])
        gains = tp[:-1] * np.log2(lift)
        split = gains.argmax()
        low, high = values[split : split + 2].tolist()
        gap = (high - low) / (abs(high) + abs(low))
        best = max(
            best,
            (float(gains[split]), gap, Threshold(feature, above, (low + high) / 2)),
        )
    return best


def _prune_rule(rule: Rule, holdout: Examples) -> Rule:
    """Return the shortest rule prefix with the best smoothed precision on the holdout set."""

    def smoothed_precision(prefix: Rule) -> float:
        tp, fp = holdout.coverage(prefix)
        return (tp + 1) / (tp + fp + 2)

    return max(
        (Rule(rule[:length]) for length in range(1, len(rule) + 1)),
        key=smoothed_precision,
    )

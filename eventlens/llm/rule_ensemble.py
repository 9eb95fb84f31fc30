"""Sparse rule ensemble (RuleFit, Friedman and Popescu, 2008): boosted trees generate rules and a lasso selects them."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_QUANTILES = np.linspace(0, 1, 129)[1:-1]
_LEARNING_RATE = 0.3
_MIN_LEAF_SIZE = 3


class Condition(NamedTuple):
    statistic: str
    above: bool
    bound: float

    def holds(self, statistics):
        """Evaluate the condition on either a dict of arrays or a struct column."""
        value = statistics[self.statistic]
        return value > self.bound if self.above else value <= self.bound

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.bound:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of the split conditions on the path from a tree's root to one of its nodes."""

    conditions: tuple[Condition, ...] = ()

    def holds(self, statistics):
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def narrowed(self, condition: Condition) -> "Rule":
        """Return a rule with ``condition`` added, replacing any looser one with the same statistic and direction."""
        others = [
            c
            for c in self.conditions
            if (c.statistic, c.above) != (condition.statistic, condition.above)
        ]
        return Rule(tuple(sorted([*others, condition])))

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model where the log-odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        terms = [
            F.when(rule.holds(statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def reasons(self, statistics: Column) -> Column:
        """Return descriptions of the matching rules and their weights, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        descriptions = [
            F.when(rule.holds(statistics), f"{weight:+.2f} if {rule}")
            for rule, weight in ranked
        ]
        return F.array_compact(F.array(*descriptions).cast("array<string>"))


def fit(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int,
    depth: int,
    sparsity: float,
) -> RuleEnsemble:
    """Fit a rule ensemble on equal-length arrays. The L1 penalty is ``sparsity / sqrt(n)`` for n rows."""
    candidates = sorted(
        dict.fromkeys(_generate_boosted_rules(statistics, labels, trees, depth)),
        key=lambda r: len(r.conditions),
    )
    rules_by_coverage: dict[bytes, Rule] = {}
    for rule in candidates:
        covered = rule.holds(statistics)
        rules_by_coverage.setdefault(np.packbits(covered ^ covered[0]).tobytes(), rule)
    rules = list(rules_by_coverage.values())
    design = np.array(
        [np.ones(len(labels), bool), *(rule.holds(statistics) for rule in rules)]
    ).T
    intercept, *weights = fit_lasso_logistic(
        design, labels, sparsity / np.sqrt(max(len(labels), 1))
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the mean logistic loss plus an L1 ``penalty`` on all weights except the first (the intercept).

    Each Newton step solves a quadratic approximation by coordinate descent, followed by a backtracking line search.
    """
    weights = np.zeros(design.shape[1])
    weights[0] = _base_margin(labels)
    if len(set(labels.tolist())) < 2:
        return weights
    design = design.astype(np.float32)
    penalties = np.where(np.arange(len(weights)) > 0, penalty, 0.0)

    def compute_margins(coefs: np.ndarray) -> np.ndarray:
        return (design @ coefs.astype(np.float32)).astype(float)

    def compute_loss(coefs: np.ndarray) -> float:
        return np.logaddexp(
            0, compute_margins(coefs) * (1 - 2 * labels)
        ).mean() + penalties @ np.abs(coefs)

    for _ in range(30):
        probs = _sigmoid(compute_margins(weights))
        gradient = (probs - labels).astype(np.float32) @ design / len(labels)
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        scaled = design[:, active]
        scaled *= np.sqrt(np.maximum(probs * (1 - probs), 1e-5) / len(labels)).astype(
            np.float32
        )[:, None]
        step = np.zeros_like(weights)
        step[active] = (
            _coordinate_descent(
                scaled.T @ scaled, gradient[active], weights[active], penalties[active]
            )
            - weights[active]
        )
        prev_loss = compute_loss(weights)
        while compute_loss(weights + step) > prev_loss and np.abs(step).max() > 1e-6:
            step /= 2
        weights += step
        if prev_loss - compute_loss(weights) < 1e-7:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = gradient.astype(float)
    hessian = hessian.astype(float)
    for _ in range(200):
        max_change = 0.0
        for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = (
                np.sign(rho) * max(abs(rho) - penalties[j], 0.0) / hessian[j, j]
            )
            gradient += (new_weight - weights[j]) * hessian[j]
            max_change, weights[j] = (
                max(max_change, abs(new_weight - weights[j])),
                new_weight,
            )
        if max_change < 1e-5:
            break
    return weights


def _generate_boosted_rules(
    statistics: dict[str, np.ndarray], labels: np.ndarray, trees: int, depth: int
) -> Iterator[Rule]:
    """Grow gradient-boosted trees, each on a random half of the statistics, and yield a rule per non-root node."""
    if len(set(labels.tolist())) < 2:
        return
    rng = np.random.default_rng(0)
    bins = {
        name: np.searchsorted(np.quantile(values, _QUANTILES), values)
        for name, values in statistics.items()
    }
    margins = np.full(len(labels), _base_margin(labels))
    for _ in range(trees):
        probs = _sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        features = rng.permutation(list(statistics))[
            : (len(statistics) + 1) // 2
        ].tolist()
        nodes = [(Rule(), np.arange(len(labels)), depth)]
        while nodes:
            rule, rows, remaining_depth = nodes.pop()
            splits = [
                (
                    *_find_best_split(
                        bins[name][rows], residuals[rows], hessians[rows]
                    ),
                    name,
                )
                for name in features
                if remaining_depth
            ]
            gain, split_bin, name = max(splits, default=(0.0, 0, ""))
            if gain <= 1e-6:
                margins[rows] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            left_rows = rows[bins[name][rows] <= split_bin]
            right_rows = rows[bins[name][rows] > split_bin]
            threshold = (
                float(
                    statistics[name][left_rows].max()
                    + statistics[name][right_rows].min()
                )
                / 2
            )
            for above, child_rows in ((False, left_rows), (True, right_rows)):
                nodes.append(
                    (
                        rule.narrowed(Condition(name, above, threshold)),
                        child_rows,
                        remaining_depth - 1,
                    )
                )
                yield nodes[-1][0]


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the highest second-order split gain and the last bin on the left of that split."""
    cum_count, cum_resid, cum_hess = (
        np.cumsum(np.bincount(bins, values)) for values in (None, residuals, hessians)
    )
    gains = cum_resid**2 / (cum_hess + 1) + (cum_resid[-1] - cum_resid) ** 2 / (
        cum_hess[-1] - cum_hess + 1
    )
    gains = np.where(
        np.minimum(cum_count, cum_count[-1] - cum_count) >= _MIN_LEAF_SIZE,
        gains - gains[-1],
        0.0,
    )
    return float(gains.max()), int(gains.argmax())


def _base_margin(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]

"""An interpretable quality classifier: a sparse set of weighted rules over text statistics.

Shallow gradient-boosted trees generate candidate rules, one per root-to-node path. A lasso logistic
regression selects and weights them (Friedman and Popescu, "Predictive learning via rule ensembles",
2008). Statistics and rules are column expressions, so scoring is a single scan inside the JVM.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import with_optimizer_barrier, text_or_empty, extract_words
from tillhouse.llm.labelled import sample_labelled_documents, logistic

_TREES = 40
_DEPTH = 3
_SMALLEST_LEAF = 2
_LEARNING_RATE = 0.2


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    threshold: float

    def holds[T: (Column, np.ndarray)](self, statistics: Column | dict[str, T]) -> T:
        value = statistics[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Statistics = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        terms = [
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join((f"{self.intercept:+.2f}", *rules))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a model on at most ``max_examples`` labelled documents. A higher ``penalty`` selects fewer rules.

    With only one class, the model has no rules and gives a constant score. With no labels, that score is 0.5.
    """
    sample = with_statistics(sample_labelled_documents(documents, labels, max_examples))
    table = (
        sample.select("row.draw", "row.label", "statistics.*")
        .toArrow()
        .sort_by("draw")
        .drop_columns("draw")
    )
    statistics = {name: table[name].to_numpy() for name in table.column_names}
    targets = statistics.pop("label")
    prior = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    # Deduplicate rules that match the same examples, keeping the shortest.
    candidate_rules = sorted(
        _generate_boosted_rules(statistics, targets, prior), key=len, reverse=True
    )
    rules = list(
        {
            _evaluate_rule(rule, statistics).tobytes(): rule for rule in candidate_rules
        }.values()
    )
    if not rules:
        return RuleEnsemble(prior, {})
    design_matrix = np.column_stack(
        [_evaluate_rule(rule, statistics) for rule in rules]
    )
    intercept, weights = _fit_lasso_logistic(
        design_matrix, targets, penalty * np.sqrt([len(rule) for rule in rules])
    )
    return RuleEnsemble(
        intercept,
        {rules[i]: float(weights[i]) for i in np.argsort(-abs(weights)) if weights[i]},
    )


def score(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``row`` (a struct of all input columns), ``statistics`` and ``score``, the probability of good quality.

    The score depends only on the full text, so duplicate rows and null ids need no special handling.
    Null text is treated as empty, with all statistics 0. Empty input returns no rows.
    """
    return with_statistics(documents).withColumn(
        "score", model.probability(F.col("statistics"))
    )


def with_statistics(documents: DataFrame) -> DataFrame:
    """Return ``row`` and ``statistics``, a struct of language-independent numeric features."""
    tokenized = documents.select(
        F.struct("*").alias("row"),
        text_or_empty().alias("text"),
        extract_words(text_or_empty()).alias("words"),
        extract_words(text_or_empty(), r"[^\n]+").alias("lines"),
    )
    n_chars = F.length("text")
    n_words = F.size("words")
    n_lines = F.size("lines")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    ratios = {
        "chars_per_word": (n_chars, n_words),
        "words_per_line": (n_words, n_lines),
        # The raw type-token ratio falls with text length; the ratio of logarithms is much less sensitive to it.
        "word_variety": (F.log1p(F.size(F.array_distinct("words"))), F.log1p(n_words)),
        "doubled_word_share": (count_matches(r"(?<!\S)(\S++)(?=\s\1(?!\S))"), n_words),
        "distinct_line_share": (F.size(F.array_distinct("lines")), n_lines),
        "capitals_per_char": (count_matches(r"\p{Lu}"), n_chars),
        "digits_per_char": (count_matches("[0-9]"), n_chars),
        "symbols_per_word": (count_matches(r"[!#$%&*+<=>@^_|~]"), n_words),
        "stops_per_word": (count_matches("[.,;:?]"), n_words),
    }
    ratio_columns = (
        F.coalesce(F.try_divide(*operands), F.lit(0.0)).alias(name)
        for name, operands in ratios.items()
    )
    statistics = F.struct(n_words.cast("double").alias("words"), *ratio_columns)
    return tokenized.select(
        "row", with_optimizer_barrier(statistics).alias("statistics")
    )


def _evaluate_rule[T: (Column, np.ndarray)](
    rule: Rule, statistics: Column | dict[str, T]
) -> T:
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _generate_boosted_rules(
    statistics: Statistics, targets: np.ndarray, prior: float
) -> Iterator[Rule]:
    """Yield the root-to-node paths of boosted trees, each fitted to the residuals on a random feature subset."""
    rng = np.random.default_rng(0)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in statistics.items()
    }
    margins = np.full(len(targets), prior)
    for _ in range(_TREES):
        feature_subset = {
            str(name): sort_indices[name]
            for name in rng.choice(
                list(sort_indices), 2 * len(sort_indices) // 3, replace=False
            )
        }
        probabilities = logistic(margins)
        residuals = targets - probabilities
        hessians = probabilities * (1 - probabilities)
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(targets), bool))]
        while nodes:
            rule, node_mask = nodes.pop()
            if len(rule) < _DEPTH and (
                split := _find_best_split(
                    statistics, feature_subset, node_mask, residuals, hessians
                )
            ):
                for condition in (split, split._replace(is_above=False)):
                    nodes.append(
                        ((*rule, condition), node_mask & condition.holds(statistics))
                    )
                    yield nodes[-1][0]
            else:
                margins[node_mask] += (
                    _LEARNING_RATE
                    * residuals[node_mask].sum()
                    / (hessians[node_mask].sum() + 1)
                )


def _find_best_split(
    statistics: Statistics,
    sort_indices: Statistics,
    node_mask: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Condition | None:
    """Find the highest-gain split of the examples in ``node_mask``, at the midpoint of two adjacent values."""
    best_split, best_gain = None, 0.1
    for name, order in sort_indices.items():
        rows = order[node_mask[order]]
        values = statistics[name][rows]
        cum_residuals = np.cumsum(residuals[rows])
        cum_hessians = np.cumsum(hessians[rows])
        split_indices = np.flatnonzero(np.diff(values))
        split_indices = split_indices[
            (split_indices + 1 >= _SMALLEST_LEAF)
            & (split_indices + _SMALLEST_LEAF < len(rows))
        ]
        if len(split_indices):
            left_scores = cum_residuals[split_indices] ** 2 / (
                cum_hessians[split_indices] + 1
            )
            right_scores = (cum_residuals[-1] - cum_residuals[split_indices]) ** 2 / (
                cum_hessians[-1] - cum_hessians[split_indices] + 1
            )
            gains = (
                left_scores
                + right_scores
                - cum_residuals[-1] ** 2 / (cum_hessians[-1] + 1)
            )
            if gains.max() > best_gain:
                best_index = split_indices[gains.argmax()]
                best_split = Condition(
                    name, True, float(values[best_index : best_index + 2].mean())
                )
                best_gain = gains.max()
    return best_split


def _fit_lasso_logistic(
    design_matrix: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights by accelerated proximal gradient descent, aggregating identical rows first."""
    _, unique_indices, group_ids = np.unique(
        np.packbits(design_matrix, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    frequencies = np.bincount(group_ids) / len(targets)
    positive_frequencies = np.bincount(group_ids, targets) / len(targets)
    means = frequencies @ design_matrix[unique_indices]
    centred = np.column_stack(
        [np.ones(len(unique_indices)), design_matrix[unique_indices] - means]
    )
    step_size = 4 / np.linalg.eigvalsh(centred.T * frequencies @ centred)[-1]
    shrinkage = step_size * np.append(0, penalties)
    weights = lookahead = np.zeros(centred.shape[1])
    for iteration in range(3000):
        updated = (
            lookahead
            - step_size
            * (frequencies * logistic(centred @ lookahead) - positive_frequencies)
            @ centred
        )
        weights, previous_weights = (
            np.sign(updated) * np.maximum(abs(updated) - shrinkage, 0),
            weights,
        )
        lookahead = weights + iteration / (iteration + 3) * (weights - previous_weights)
    return float(weights[0] - means @ weights[1:]), weights[1:]

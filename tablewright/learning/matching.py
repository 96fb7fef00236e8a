"""Supervised and unsupervised match scoring for pairs of export rows.

Pairs are aggregated into counts per pattern of comparison levels before fitting. The comparisons
bound the number of patterns, so the cost of fitting is independent of the number of pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from tablewright.learning.comparisons import (
    Comparisons,
    match_probability,
    contact_comparisons,
    comparison_levels,
    assign_split,
    join_pair_rows,
)
from tablewright.sources.scratch import materialize


@dataclass(frozen=True)
class MatchModel:
    """Prior log odds of a match, and a log-odds weight for each level of each comparison."""

    prior: float
    weights: dict[str, list[float]]

    def score(self) -> Column:
        """Return a pair's match probability, computed from its ``comparison_levels`` columns."""
        return match_probability(self.prior, self.weights)


def fit_supervised(
    train_df: DataFrame,
    comparisons: Comparisons,
    label_col: str,
    reg_param: float = 1e-3,
) -> MatchModel:
    """Fit a logistic regression on pairs with comparison levels and a 0/1 label."""
    sizes = {name: len(conditions) + 1 for name, conditions in comparisons.items()}
    patterns = materialize(
        train_df.groupBy(*sizes, label_col).count().orderBy(*sizes, label_col)
    )
    if patterns.isEmpty():
        return MatchModel(0.0, {name: [0.0] * size for name, size in sizes.items()})

    indicators = [
        col(name) == level for name, size in sizes.items() for level in range(size)
    ]
    features = array_to_vector(array(*indicators).cast("array<double>"))
    regression = LogisticRegression(
        labelCol=label_col, weightCol="count", regParam=reg_param, tol=1e-5
    )
    model = regression.fit(patterns.withColumn("features", features))
    weights = np.split(
        model.coefficients.toArray(), np.cumsum(list(sizes.values()))[:-1]
    )
    return MatchModel(
        model.intercept, {name: w.tolist() for name, w in zip(sizes, weights)}
    )


def fit_unsupervised(
    pairs: DataFrame, comparisons: Comparisons, iterations: int = 200
) -> MatchModel:
    """Fit a match/non-match mixture model to the comparison levels by expectation maximization.

    This is the Fellegi-Sunter model ("A theory for record linkage", 1969). Initialization assumes
    only that pairs agreeing on more fields are more likely to match.
    """
    names = list(comparisons)
    pattern_counts = sorted(pairs.groupBy(*names).count().collect())
    table = np.array(pattern_counts, dtype=np.int64).reshape(-1, len(names) + 1)
    patterns, counts = table[:, :-1].T, table[:, -1]

    def estimate_log_probs(
        level: np.ndarray, expected_counts: np.ndarray, size: int
    ) -> np.ndarray:
        smoothed = np.bincount(level, expected_counts, size) + 0.5
        return np.log(smoothed / smoothed.sum())

    match_probs = (patterns == 0).mean(axis=0)
    for _ in range(iterations):
        matches, non_matches = counts * match_probs, counts * (1 - match_probs)
        prior = np.log((matches.sum() + 1) / (non_matches.sum() + 1))
        weights = [
            estimate_log_probs(level, matches, len(conditions) + 1)
            - estimate_log_probs(level, non_matches, len(conditions) + 1)
            for level, conditions in zip(patterns, comparisons.values())
        ]
        log_odds = prior + sum(
            weight[level] for weight, level in zip(weights, patterns)
        )
        match_probs = 1 / (1 + np.exp(-log_odds))
    return MatchModel(
        float(prior), {name: w.tolist() for name, w in zip(names, weights)}
    )


def score_supervised(
    raw: DataFrame, pairs: DataFrame, comparisons: Comparisons, label_col: str
) -> DataFrame:
    """Fit a model for ``label_col`` on the ``train`` split only, then score all pairs."""
    split = assign_split(col(label_col).isin(0, 1), col("pair_id")).alias("split")
    levels_df = materialize(
        join_pair_rows(pairs, raw).select(
            "pair_id", split, label_col, *comparison_levels(comparisons)
        ),
        "levels",
    )
    model = fit_supervised(
        levels_df.filter(col("split") == "train"), comparisons, label_col
    )
    scored = levels_df.select("pair_id", "split", model.score().alias("score"))
    return scored.withColumn("predicted", col("score") >= 0.5)


def score_unsupervised(raw: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score the probability that each pair is the same customer, using only contact fields."""
    comparisons = contact_comparisons()
    candidates = join_pair_rows(pairs.select("pair_id", "left_seq", "right_seq"), raw)
    levels_df = materialize(
        candidates.select("pair_id", *comparison_levels(comparisons)), "levels"
    )
    model = fit_unsupervised(levels_df, comparisons)
    return levels_df.select("pair_id", model.score().alias("score"))

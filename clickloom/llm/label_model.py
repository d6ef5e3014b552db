"""Estimate labeling rule accuracies without ground truth (Dawid and Skene, 1979; Ratner et al., 2016).

Each document has a latent label, good or bad. Votes are assumed conditionally independent given that label, and each
rule has its own accuracy when it does not abstain. Abstentions carry no information.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Initial estimates. They also act as pseudo-counts, which prevents extreme estimates on a tiny corpus.
_PRIOR_ACCURACY = 0.8
_PRIOR_GOOD_SHARE = 0.6
_PRIOR_WEIGHT = 4.0
# Rules are never fully independent. Without this cap, the model ends up treating one of them as ground truth.
_HIGHEST_ACCURACY = 0.99
_MAX_STEPS, _TOLERANCE = 500, 1e-9
# Up to this many vote patterns are collected to the driver once. Above that, each E-step is one Spark aggregation.
_FETCHED_PATTERNS = 10_000

VotePattern = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """The estimated share of good documents, and the accuracy of each rule in the order of the votes."""

    good_share: float
    accuracies: tuple[float, ...]

    @property
    def weights(self) -> list[float]:
        """The log-odds weight of each rule's vote. A rule no better than chance has zero weight."""
        return [max(0.0, _log_odds(accuracy)) for accuracy in self.accuracies]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        evidence = sum(weight * votes[rule] for rule, weight in enumerate(self.weights))
        return 1 / (1 + F.exp(-evidence - _log_odds(self.good_share)))


class _ExpectedCounts(NamedTuple):
    """E-step statistics: total rows, expected good rows, and each rule's expected correct votes and votes cast."""

    rows: float
    good: float
    right: list[float]
    cast: list[float]


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the model by expectation-maximisation on the ``votes`` of all rows, for any number of rules.

    Rows with the same votes are indistinguishable to the model, so the iterations need only the count of each pattern.
    """
    if n_rules < 1:
        raise ValueError("A label model needs at least one rule.")
    patterns = materialize(votes_df.groupBy("votes").count(), "vote-patterns")
    e_step = partial(_e_step_in_spark, patterns)
    if len(collected := patterns.take(_FETCHED_PATTERNS + 1)) <= _FETCHED_PATTERNS:
        e_step = partial(
            _tally, {tuple(votes): count for votes, count in sorted(collected)}
        )
    model = LabelModel(_PRIOR_GOOD_SHARE, (_PRIOR_ACCURACY,) * n_rules)
    for _ in range(_MAX_STEPS):
        previous, model = model, _m_step(e_step(model))
        if (
            math.dist(
                (previous.good_share, *previous.accuracies),
                (model.good_share, *model.accuracies),
            )
            < _TOLERANCE
        ):
            break
    return model


def _tally(counts: Mapping[VotePattern, int], model: LabelModel) -> _ExpectedCounts:
    """Run the E-step on the driver, scoring the rules against each pattern's posterior as a soft label."""
    prior = _log_odds(model.good_share)
    weights = model.weights
    n_good = 0.0
    n_correct = [0.0] * len(weights)
    n_votes = [0] * len(weights)
    for votes, count in counts.items():
        posterior = (1 + math.tanh((prior + math.sumprod(weights, votes)) / 2)) / 2
        n_good += count * posterior
        for rule, vote in enumerate(votes):
            if vote != ABSTAIN:
                n_correct[rule] += count * (
                    posterior if vote == GOOD else 1 - posterior
                )
                n_votes[rule] += count
    return _ExpectedCounts(sum(counts.values()), n_good, n_correct, n_votes)


def _e_step_in_spark(patterns: DataFrame, model: LabelModel) -> _ExpectedCounts:
    """Compute the same counts as :func:`_tally` in one aggregation over the materialized patterns."""
    count, posterior = F.col("count"), F.col("belief")
    votes = [F.col("votes")[rule] for rule in range(len(model.accuracies))]
    n_correct = [
        F.sum(count * F.abs(vote) * (0.5 + vote * (posterior - 0.5))) for vote in votes
    ]
    n_votes = [F.sum(count * F.abs(vote)) for vote in votes]
    scored = patterns.withColumn("belief", model.posterior(F.col("votes")))
    return _ExpectedCounts(
        *scored.agg(
            F.sum(count),
            F.sum(count * posterior),
            F.array(*n_correct),
            F.array(*n_votes),
        ).first()
    )


def _m_step(counts: _ExpectedCounts) -> LabelModel:
    accuracies = (
        min(_smoothed_ratio(*votes, _PRIOR_ACCURACY), _HIGHEST_ACCURACY)
        for votes in zip(counts.right, counts.cast)
    )
    return LabelModel(
        _smoothed_ratio(counts.good, counts.rows, _PRIOR_GOOD_SHARE), tuple(accuracies)
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _smoothed_ratio(part: float, total: float, prior: float) -> float:
    return (part + _PRIOR_WEIGHT * prior) / (total + _PRIOR_WEIGHT)

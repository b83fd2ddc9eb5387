"""Estimate the accuracy of each labelling rule without ground-truth labels.

A rule that does not abstain votes for the true class with its own accuracy, independently of the other rules (Dawid
and Skene, 1979; Ratner et al., "Data Programming", 2016). Fitting needs only the count of each distinct vote pattern.

Accuracy is estimated separately per class. Most rules detect only one kind of low-quality text and pass the others;
with a single accuracy, dominated by the many good documents, they would outvote the rules that do detect it.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors initialize each estimate and count as PRIOR_VOTES observations, so a rule that rarely votes keeps some weight.
# A rule is expected to pass nearly all good documents and to detect about half of the bad ones.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.95
PRIOR_ACCURACY_ON_BAD = 0.5
PRIOR_VOTES = 10
TOLERANCE = 1e-7


class RuleAccuracy(NamedTuple):
    """A rule's accuracy on good documents and on bad documents, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return the vote's contribution to the log odds that a document is good."""
        likelihood_ratios = {
            GOOD: self.on_good / (1 - self.on_bad),
            ABSTAIN: 1,
            BAD: (1 - self.on_good) / self.on_bad,
        }
        return math.log(likelihood_ratios[vote])


class LabelModel(NamedTuple):
    """Model parameters: the fraction of good documents and each rule's accuracy."""

    good_share: float
    accuracies: tuple[RuleAccuracy, ...]

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return a column with the probability that a document is good, given its votes."""
        log_ratios = [
            F.when(vote == GOOD, rule.evidence(GOOD))
            .when(vote == BAD, rule.evidence(BAD))
            .otherwise(0.0)
            for vote, rule in zip(votes, self.accuracies)
        ]
        return 1 / (1 + F.exp(-sum(log_ratios, F.lit(_logit(self.good_share)))))

    def probability(self, votes: Sequence[int]) -> float:
        """Compute the ``posterior`` for a single vote pattern in plain Python."""
        return 1 / (
            1
            + math.exp(
                -sum(
                    map(RuleAccuracy.evidence, self.accuracies, votes),
                    _logit(self.good_share),
                )
            )
        )


def fit_label_model(
    vote_counts: Mapping[tuple[int, ...], int], known_accuracies: Sequence[float | None]
) -> LabelModel:
    """Fit the model to vote pattern counts by expectation-maximisation, holding ``known_accuracies`` fixed.

    Rules are constrained to be no worse than chance, which prevents label switching. Votes from rules of known accuracy
    are excluded: they reject documents that all other rules correctly pass, which would bias those rules' estimates.
    """
    masked_counts: Counter[tuple[int, ...]] = Counter()
    for votes, count in vote_counts.items():
        masked_counts[
            tuple(
                ABSTAIN if fixed else vote
                for vote, fixed in zip(votes, known_accuracies)
            )
        ] += count
    vote_counts = dict(sorted(masked_counts.items()))
    priors = [
        RuleAccuracy(
            accuracy or PRIOR_ACCURACY_ON_GOOD, accuracy or PRIOR_ACCURACY_ON_BAD
        )
        for accuracy in known_accuracies
    ]
    model = LabelModel(PRIOR_GOOD_SHARE, tuple(priors))
    while True:
        good_counts = {
            votes: count * model.probability(votes)
            for votes, count in vote_counts.items()
        }
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in vote_counts.items()
        }
        accuracies = [
            priors[i] if fixed else _estimate_accuracy(i, good_counts, bad_counts)
            for i, fixed in enumerate(known_accuracies)
        ]
        updated = LabelModel(
            _smoothed_rate(
                sum(good_counts.values()), sum(vote_counts.values()), PRIOR_GOOD_SHARE
            ),
            tuple(accuracies),
        )
        deltas = [
            abs(updated.good_share - model.good_share),
            *map(math.dist, updated.accuracies, model.accuracies),
        ]
        model = updated
        if max(deltas) < TOLERANCE:
            return model


def _estimate_accuracy(
    rule_index: int,
    good_counts: Mapping[tuple[int, ...], float],
    bad_counts: Mapping[tuple[int, ...], float],
) -> RuleAccuracy:
    """Estimate a rule's accuracy from the expected counts of good and bad documents per vote pattern."""

    def estimate_for_class(
        counts: Mapping[tuple[int, ...], float], label: int, prior: float
    ) -> float:
        rule_votes = [
            (votes[rule_index], count)
            for votes, count in counts.items()
            if votes[rule_index] != ABSTAIN
        ]
        return _smoothed_rate(
            sum(count for vote, count in rule_votes if vote == label),
            sum(count for _, count in rule_votes),
            prior,
        )

    on_good = estimate_for_class(good_counts, GOOD, PRIOR_ACCURACY_ON_GOOD)
    return RuleAccuracy(
        on_good,
        max(estimate_for_class(bad_counts, BAD, PRIOR_ACCURACY_ON_BAD), 1 - on_good),
    )


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + PRIOR_VOTES * prior) / (trials + PRIOR_VOTES)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))

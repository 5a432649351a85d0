"""Combining rules that vote or abstain, without labels.

Expectation-maximisation estimates how reliable each rule is from how the
rules agree, and turns the votes on a row into a probability.  It works on
counts per pattern of votes, of which there are at most ``3 ** rules``
however many rows were counted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

#: Expected share of yes among a rule's votes on good rows, and of no among its votes on bad ones:
#: a rule seldom speaks against a good row, but a bad row breaks only some of the rules.
YES_ON_GOOD, NO_ON_BAD = 0.97, 0.4
#: Pseudo-votes that hold each rule's reliability near these when it rarely votes.
PRIOR_VOTES = 20.0


@dataclass(frozen=True)
class VoteModel:
    """Prior log odds, and the log odds that each rule's yes and no add."""

    prior: float
    yes: tuple[float, ...]
    no: tuple[float, ...]

    def probability(self, votes: tuple[int, ...]) -> float:
        odds = self.prior + sum(
            yes if vote > 0 else no if vote < 0 else 0.0 for vote, yes, no in zip(votes, self.yes, self.no, strict=True)
        )
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def fit_votes(counts: dict[tuple[int, ...], int], rules: int, prior: float = 0.9, rounds: int = 100) -> VoteModel:
    """Fit by expectation-maximisation on ``{votes: rows}``; a vote is 1 (yes), -1 (no) or 0 (abstains).

    ``prior`` is the expected share of yes rows and starts the search.  A
    rule is never taken to mean the opposite of what it says.  Without any
    rows the priors are returned.
    """
    total = sum(counts.values())
    share = prior
    right_yes, right_no = [YES_ON_GOOD] * rules, [NO_ON_BAD] * rules
    for _ in range(rounds):
        model = VoteModel(
            math.log(share / (1 - share)),
            tuple(math.log(a / (1 - b)) for a, b in zip(right_yes, right_no, strict=True)),
            tuple(math.log((1 - a) / b) for a, b in zip(right_yes, right_no, strict=True)),
        )
        if not total:
            break
        positive = {votes: n * model.probability(votes) for votes, n in counts.items()}
        new_share = min(0.99, max(0.01, (sum(positive.values()) + prior * PRIOR_VOTES) / (total + PRIOR_VOTES)))
        for j in range(rules):
            yes_on_yes = sum(p for votes, p in positive.items() if votes[j] > 0)
            all_on_yes = sum(p for votes, p in positive.items() if votes[j])
            no_on_no = sum(counts[votes] - p for votes, p in positive.items() if votes[j] < 0)
            all_on_no = sum(counts[votes] - p for votes, p in positive.items() if votes[j])
            right_yes[j] = _within((yes_on_yes + YES_ON_GOOD * PRIOR_VOTES) / (all_on_yes + PRIOR_VOTES), 0.9)
            right_no[j] = _within((no_on_no + NO_ON_BAD * PRIOR_VOTES) / (all_on_no + PRIOR_VOTES), 0.15)
        if abs(new_share - share) < 1e-9:
            break
        share = new_share
    return model


def _within(rate: float, least: float) -> float:
    return min(0.9999, max(least, rate))

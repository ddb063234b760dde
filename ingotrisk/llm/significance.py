"""Significance tests for rules: each token must improve precision by more than chance.

Among the examples that match a rule with one token removed, that token splits the correct and
incorrect examples into a 2x2 contingency table, which is scored with a likelihood-ratio test.
Longer rules come from a larger search space, so they need more evidence to correct for multiple
testing (Webb, "Discovering Significant Patterns", 2007).
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def evidence(
    true_pos: Column, false_pos: Column, false_neg: Column, true_neg: Column
) -> Column:
    """Return the log-likelihood ratio that a token matches correct examples over incorrect ones.

    The test is one-sided: the result is zero if the association goes the other way.
    """

    def weighted_entropy(n_pos: Column, n_neg: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log((n_pos + n_neg) / n)).otherwise(0)
            for n in (n_pos, n_neg)
        )

    entropy_before = weighted_entropy(true_pos + false_neg, false_pos + true_neg)
    entropy_after = weighted_entropy(true_pos, false_pos) + weighted_entropy(
        false_neg, true_neg
    )
    improves_precision = (
        true_pos.cast("double") * true_neg > false_pos.cast("double") * false_neg
    )
    return F.when(improves_precision, entropy_before - entropy_after).otherwise(0.0)


def evidence_upper_bound(true_pos: Column, true_neg: Column) -> Column:
    """Return an upper bound on a token's :func:`evidence` in any longer rule.

    Adding tokens can only decrease both counts, and at best removes all false positives and
    false negatives.
    """
    return evidence(true_pos, F.lit(0), F.lit(0), true_neg)


def needed_evidence(n_tokens: Column, n_choices: int, level: float | None) -> Column:
    """Return the evidence threshold for each token of a rule, given ``n_choices`` distinct tokens.

    One-token rules get half of the significance level, two-token rules a quarter, and so on. Each
    share is divided among both verdicts and all token sequences of that length (a Bonferroni
    correction). A ``level`` of ``None`` disables the threshold.
    """
    if level is None:
        return F.lit(-math.inf)
    return n_tokens * math.log(2 * max(n_choices, 1)) + math.log(2 / level)

"""Statistical scores as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, ln, log2, try_divide, when

# Probabilities are floored at this value before their logarithm is taken.
_MIN_PROBABILITY = 1e-10
_ROUNDING_MARGIN = 0.01


def _binomial_log_likelihood(
    successes: Column, trials: Column, probability: Column
) -> Column:
    floor = lit(_MIN_PROBABILITY)
    return successes * ln(greatest(probability, floor)) + (trials - successes) * ln(
        greatest(1 - probability, floor)
    )


def log_likelihood_ratio(
    n_pair: Column, n_first: Column, n_second: Column, n_total: Column
) -> Column:
    """Compute Dunning's (1993) log-likelihood ratio for the dependence of a word on the preceding word.

    The score is 0 where one of the two words makes up the whole corpus.
    """
    other_successes = n_second - n_pair
    other_trials = n_total - n_first
    marginal_probability = n_second / n_total
    log_ratio = (
        _binomial_log_likelihood(n_pair, n_first, n_pair / n_first)
        + _binomial_log_likelihood(
            other_successes, other_trials, try_divide(other_successes, other_trials)
        )
        - _binomial_log_likelihood(n_pair, n_first, marginal_probability)
        - _binomial_log_likelihood(other_successes, other_trials, marginal_probability)
    )
    return when(n_total > greatest(n_first, n_second), 2 * log_ratio).otherwise(0.0)


def log_likelihood_ratio_upper_bound(
    n_pair: Column, n_word: Column, max_other: Column, n_total: Column
) -> Column:
    """Bound ``log_likelihood_ratio`` for a bigram whose other word (either one) occurs at most ``max_other`` times.

    The ratio is symmetric, and convex in either count, unless the corpus is so large that probabilities are floored.
    """
    max_score = greatest(
        *(
            log_likelihood_ratio(n_pair, n_word, n_other, n_total)
            for n_other in (n_pair, max_other)
        )
    )
    return when(n_total * _MIN_PROBABILITY < 1, max_score + _ROUNDING_MARGIN).otherwise(
        float("inf")
    )


def smoothed_idf(doc_freq: Column, n_docs: Column) -> Column:
    """Compute smoothed IDF for phrase ranking. The result is at least 1, so no phrase gets zero weight."""
    return ln((n_docs + 1) / (doc_freq + 1)) + 1


def plain_idf(doc_freq: Column, n_docs: Column) -> Column:
    """Compute unsmoothed base-2 IDF for the topic model."""
    return log2(n_docs / doc_freq)

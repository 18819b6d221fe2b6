"""Calibrate count thresholds to a maximum false-negative probability."""

from itertools import accumulate
from math import comb


def binomial_lower_bound(n_trials: int, p: float, alpha: float) -> int:
    """Return the largest count k such that P(X < k) <= alpha, for X ~ Binomial(n_trials, p)."""
    pmf = (
        comb(n_trials, k) * p**k * (1 - p) ** (n_trials - k) for k in range(n_trials)
    )
    return sum(cdf <= alpha for cdf in accumulate(pmf))

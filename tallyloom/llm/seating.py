"""Gibbs sampling conditionals for the Pitman-Yor process, in its Chinese restaurant representation.

Prediction depends only on the table count of each dish, so only those counts are sampled. In a restaurant with
T tables, the dishes are coupled by the factor (strength | discount)_T, which can be written as a gamma integral.
Conditioned on that integral's auxiliary variable, the dishes are independent and can be sampled locally in each task.
"""

import math

import numpy as np
from numpy.random import Generator

from tallyloom.llm.tokens import run_start_mask

MAX_EXACT_CUSTOMERS = 256

# Candidate values for the strength (concentration) parameter, with a uniform prior.
STRENGTH_GRID = np.geomspace(0.1, 10_000, 21)


def sample_table_rates(
    rng: Generator, table_counts: np.ndarray, discount: float, strength: float
) -> np.ndarray:
    """Sample each restaurant's auxiliary variable, its new-table rate, given its table count."""
    return discount * rng.gamma(strength / discount + table_counts)


def sample_table_counts(
    rng: Generator, customer_counts: np.ndarray, rates: np.ndarray, discount: float
) -> np.ndarray:
    """Sample each dish's table count t given its customer count c, with probability proportional to `S(c, t) * rate**t`.

    S is the generalized Stirling number, the total weight of all ways to seat c customers at t tables. Above
    `MAX_EXACT_CUSTOMERS` it is too expensive to tabulate, so a saddle-point approximation is used instead.
    """
    table_counts = np.minimum(customer_counts, 1)
    log_rates = np.log(np.maximum(rates, 1e-300))
    exact_idx = np.flatnonzero(
        (customer_counts > 1) & (customer_counts <= MAX_EXACT_CUSTOMERS)
    )
    exact_idx = exact_idx[
        np.argsort(customer_counts[exact_idx].astype(np.uint16), kind="stable")
    ]
    log_stirling = _log_stirling_table(
        customer_counts[exact_idx].max(initial=1), discount
    )
    for group_idx in np.split(
        exact_idx, np.flatnonzero(run_start_mask(customer_counts[exact_idx]))
    )[1:]:
        n_customers = customer_counts[group_idx[0]]
        logits = (
            log_stirling[n_customers, 1 : n_customers + 1, None]
            + np.arange(n_customers)[:, None] * log_rates[group_idx]
        )
        cumulative = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
        table_counts[group_idx] = 1 + (
            cumulative < rng.random(len(group_idx)) * cumulative[-1]
        ).sum(axis=0)
    approx_mask = customer_counts > MAX_EXACT_CUSTOMERS
    table_counts[approx_mask] = 1 + _approximate_extra_tables(
        rng, customer_counts[approx_mask] - 1, log_rates[approx_mask], discount
    )
    return table_counts


def strength_log_likelihood(
    customer_counts: np.ndarray, table_counts: np.ndarray, discount: float
) -> np.ndarray:
    """Return the log-likelihood of each value in `STRENGTH_GRID`, given per-restaurant customer and table counts."""

    def sum_log_rising_factorials(
        starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        lengths, frequencies = np.unique(lengths, return_counts=True)
        log_gamma = np.vectorize(math.lgamma, otypes=[float])
        return (
            log_gamma(starts[:, None] + lengths) - log_gamma(starts)[:, None]
        ) @ frequencies

    return sum_log_rising_factorials(
        STRENGTH_GRID / discount, table_counts
    ) - sum_log_rising_factorials(STRENGTH_GRID, customer_counts)


def sample_strength(rng: Generator, log_likelihood: np.ndarray) -> float:
    """Sample a value from `STRENGTH_GRID`, given `strength_log_likelihood` summed over all restaurants."""
    return float(
        STRENGTH_GRID[np.argmax(log_likelihood + rng.gumbel(size=len(STRENGTH_GRID)))]
    )


def estimate_discount(n_singletons: float, n_doubletons: float) -> float:
    """Return Ney's discount estimate from the number of items seen once and twice, clipped away from 0 and 1."""
    return min(
        max((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2), 0.1), 0.95
    )


def _log_stirling_table(max_customers: int, discount: float) -> np.ndarray:
    table = np.full((max_customers + 1, max_customers + 1), -np.inf)
    table[1, 1] = 0
    for n in range(1, max_customers):
        log_join_weights = table[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        table[n + 1, 1 : n + 2] = np.logaddexp(
            np.append(log_join_weights, -np.inf), table[n, : n + 1]
        )
    return table


def _approximate_extra_tables(
    rng: Generator, customer_counts: np.ndarray, log_rates: np.ndarray, discount: float
) -> np.ndarray:
    """Sample a binomial matching the mean and variance at the saddle point x, where `rate * x * (1 - x)**(d - 1) = c`."""
    target = np.log(customer_counts) - log_rates
    log_odds = target.copy()
    for _ in range(50):
        log_x = -np.logaddexp(0, -log_odds)
        log_1mx = -np.logaddexp(0, log_odds)
        log_odds -= (log_x + (discount - 1) * log_1mx - target) / (
            1 - discount * np.exp(log_x)
        )
    mean = np.minimum(
        -np.exp(log_rates) * np.expm1(discount * log_1mx) / discount, customer_counts
    )
    variance_reduction = (
        customer_counts * np.exp(log_1mx) / (1 - discount * np.exp(log_x))
    )
    trials = np.clip(
        np.ceil(mean * mean / np.maximum(variance_reduction, 1e-200)),
        np.maximum(np.ceil(mean), 1),
        customer_counts,
    )
    return rng.binomial(trials.astype(np.int64), mean / trials)

"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating only through the number of tables serving each dish, so table sizes are
marginalized out (Teh, 2006). The c customers of a dish then occupy t tables with probability
proportional to `S(c, t) * rate**t`, where S denotes the generalized Stirling numbers for discount d, and
`rate = d * g * p`. Here p is the dish's probability in the parent, and `g ~ Gamma(strength / d + T)` is an
auxiliary variable for a restaurant with T tables. Dishes are conditionally independent given g and p, so
tasks can resample them in parallel.
"""

from __future__ import annotations

import numpy as np

# Above this customer count the conditional is nearly normal, so a normal approximation is used.
MAX_EXACT_CUSTOMERS = 1024


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's table count from its conditional distribution."""
    tables = np.minimum(customers, 1)
    order = np.argsort(customers, kind="stable")
    offsets = np.searchsorted(customers[order], np.arange(MAX_EXACT_CUSTOMERS + 2))
    log_stirling = np.zeros(1)
    for count in range(2, min(customers.max(initial=0), MAX_EXACT_CUSTOMERS) + 1):
        log_stirling = next_log_stirling(log_stirling, discount)
        if len(dishes := order[offsets[count] : offsets[count + 1]]):
            log_weights = log_stirling + np.outer(
                np.log(rates[dishes]), np.arange(count)
            )
            cum_weights = np.exp(
                log_weights - log_weights.max(axis=1, keepdims=True)
            ).cumsum(axis=1)
            tables[dishes] = 1 + (
                cum_weights < rng.random((len(dishes), 1)) * cum_weights[:, -1:]
            ).sum(axis=1)

    large_dishes = order[offsets[-1] :]
    mean, variance = table_count_moments(
        customers[large_dishes], rates[large_dishes], discount
    )
    tables[large_dishes] = np.clip(
        np.rint(rng.normal(mean, np.sqrt(variance))), 1, customers[large_dishes]
    )
    return tables


def next_log_stirling(row: np.ndarray, discount: float) -> np.ndarray:
    """Compute log S(c + 1, 1..c + 1) from log S(c, 1..c): the new customer joins an existing table or starts one."""
    existing_table_term = row + np.log(len(row) - discount * np.arange(1, len(row) + 1))
    return np.logaddexp(
        np.append(existing_table_term, -np.inf), np.append(-np.inf, row)
    )


def table_count_moments(
    customers: np.ndarray, rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the conditional mean and variance at the saddle point y, where `c = rate * (1 - y) * y**(d - 1)`."""
    low = np.full(len(customers), -700.0)
    high = np.zeros(len(customers))
    for _ in range(64):
        middle = (low + high) / 2
        is_below_root = np.log(rates * -np.expm1(middle)) + (
            discount - 1
        ) * middle > np.log(customers)
        low = np.where(is_below_root, middle, low)
        high = np.where(is_below_root, high, middle)
    saddle_point = np.exp(low)
    expected = rates / discount * -np.expm1(discount * low)
    damping = 1 - discount + discount * saddle_point
    # The next-order term of the mean comes from table size skew, unless one extra table holds nearly all customers.
    dominant_table_prob = np.exp(-rates * saddle_point**discount)
    skew_correction = (1 - saddle_point) * (1 - discount) / (2 * damping**2)
    mean = expected + dominant_table_prob + (1 - dominant_table_prob) * skew_correction
    return mean, np.maximum(expected - customers * saddle_point / damping, 0)

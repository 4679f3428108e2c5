"""Gibbs conditionals for the Pitman-Yor Chinese restaurant process, vectorized over dishes and restaurants.

Predictions depend on the seating arrangement only through the table count of each dish. Given one auxiliary
gamma variable per restaurant, these counts are conditionally independent, so all dishes can be resampled
in parallel: `c` customers occupy `t` tables with probability proportional to `S(c, t) * weight ** t`, where
the generalized Stirling number `S` sums over the possible arrangements (Teh, "A Bayesian Interpretation of
Interpolated Kneser-Ney", 2006).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_EXACT_CUSTOMERS = 512
_BISECTION_STEPS = 50


@dataclass(frozen=True)
class Restaurants:
    """The restaurants at one level of the Pitman-Yor hierarchy, which share `discount` and `strength` parameters."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength be positive."
            )

    def predict(
        self,
        dish_customers: np.ndarray,
        dish_tables: np.ndarray,
        customers: np.ndarray,
        tables: np.ndarray,
        parent: np.ndarray,
    ) -> np.ndarray:
        """Return the predictive probability of a dish, where `parent` is its probability under the base distribution."""
        new_table_mass = (self.strength + self.discount * tables) * parent
        return (dish_customers - self.discount * dish_tables + new_table_mass) / (
            self.strength + customers
        )

    def draw_openness(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary gamma variable given its table count. Larger values favor new tables."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count of each dish.

        Each weight is the restaurant's auxiliary variable times the dish's parent probability.
        """
        tables = np.minimum(customers, 1)
        weights = np.maximum(weights, 1e-300)
        non_singletons = np.flatnonzero(customers > 1)
        non_singletons = non_singletons[
            np.argsort(customers[non_singletons], kind="stable")
        ]
        offsets = np.searchsorted(
            customers[non_singletons], np.arange(MAX_EXACT_CUSTOMERS + 2)
        )
        log_stirling = np.zeros(1)
        for count in range(2, min(MAX_EXACT_CUSTOMERS, customers.max(initial=0)) + 1):
            # Stirling recurrence: the last customer either starts a new table or joins an existing one.
            log_existing = log_stirling + np.log(
                count - 1 - self.discount * np.arange(1, count)
            )
            log_stirling = np.logaddexp(
                np.append(-np.inf, log_stirling), np.append(log_existing, -np.inf)
            )
            if len(dishes := non_singletons[offsets[count] : offsets[count + 1]]):
                log_mass = log_stirling + np.log(weights[dishes, None]) * np.arange(
                    count
                )
                cumulative_mass = np.exp(
                    log_mass - log_mass.max(axis=1, keepdims=True)
                ).cumsum(axis=1)
                tables[dishes] += (
                    cumulative_mass
                    < cumulative_mass[:, -1:] * rng.random((len(dishes), 1))
                ).sum(axis=1)
        frequent_dishes = non_singletons[offsets[-1] :]
        tables[frequent_dishes] = self._draw_many_tables(
            customers[frequent_dishes], weights[frequent_dishes], rng
        )
        return tables

    def _draw_many_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts from a binomial that matches the conditional's mean and variance at its saddle point.

        The saddle point solves `customers = weight * z * (1 - z) ** (discount - 1)` and is found by bisection
        on the log odds of `z`.
        """
        low = np.full(len(customers), -60.0)
        high = np.full(len(customers), 600.0)
        for _ in range(_BISECTION_STEPS):
            log_odds = (low + high) / 2
            log_z = -np.logaddexp(0, -log_odds)
            log_one_minus_z = -np.logaddexp(0, log_odds)
            below_target = np.log(weights) + log_z + (
                self.discount - 1
            ) * log_one_minus_z < np.log(customers)
            low = np.where(below_target, log_odds, low)
            high = np.where(below_target, high, log_odds)
        mean = -weights / self.discount * np.expm1(self.discount * log_one_minus_z)
        success_prob = (
            customers / (1 + (1 - self.discount) * np.exp(log_odds)) / mean
        ).clip(1e-6, 1)
        trials = np.ceil(mean / success_prob).astype(np.int64)
        return np.minimum(1 + rng.binomial(trials, mean / trials), customers)

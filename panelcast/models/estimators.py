"""Tabular estimators: tree ensembles, plus ridge regression as an example of a custom estimator.

An estimator is any picklable object with ``fit(x, y)`` and ``predict(x)``. Estimators that fit several series
faster as a batch implement ``fit_each(samples)`` instead, which returns one fitted model per sample.
"""

import copy
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np

from panelcast.models.splits import Level, Predictors
from panelcast.models.trees import (
    Bag,
    Trees,
    split_trees_round_robin,
    grow_bagged_trees,
    grow_trees,
    concat_trees,
)

Sample = tuple[np.ndarray, np.ndarray]

# Rows per forest in each tree-growing pass. This sets the order of random draws, so changing it changes seeded results.
ROWS_PER_PASS = 8192
# Large enough to amortize NumPy's call overhead, small enough to fit in the CPU cache.
_FORESTS_PER_PASS = 4


def fit_each(estimator, samples: list[Sample]) -> list:
    """Fit one model per sample, using the estimator's batched ``fit_each`` if it has one."""
    if hasattr(estimator, "fit_each"):
        return estimator.fit_each(samples)
    models = [copy.deepcopy(estimator) for _ in samples]
    for model, sample in zip(models, samples):
        model.fit(*sample)
    return models


@dataclass(frozen=True)
class RandomForest:
    """Random forest that averages trees grown on bootstrap samples, considering every feature at each split."""

    n_trees: int = 100
    max_depth: int = 10
    seed: int = 42

    def fit_each(self, samples: list[Sample]) -> list[Trees]:
        """Fit forests in small batches, grouping samples of similar length because they need similar pass counts."""
        forests = {}
        shape_order = sorted(
            range(len(samples)), key=lambda idx: samples[idx][0].shape[::-1]
        )
        for _, group in groupby(shape_order, key=lambda idx: samples[idx][0].shape[1]):
            while batch := list(islice(group, _FORESTS_PER_PASS)):
                batch_forests = grow_bagged_trees(
                    [self._bag(*samples[idx]) for idx in batch], self.max_depth
                )
                for idx, forest in zip(batch, batch_forests):
                    y = samples[idx][1]
                    forests[idx] = forest._replace(
                        value=(forest.value + np.median(y)).clip(y.min(), y.max())
                    )
        return [forests[idx] for idx in range(len(samples))]

    def _bag(self, x: np.ndarray, y: np.ndarray) -> Bag:
        rng, n = np.random.default_rng(self.seed), len(y)
        draws = (
            rng.integers(n, size=(self.n_trees, n))
            + n * np.arange(self.n_trees)[:, None]
        )
        counts = np.bincount(draws.ravel(), minlength=draws.size).reshape(draws.shape)
        return Bag(
            x,
            y - np.median(y),
            counts,
            min(self.n_trees, max(1, ROWS_PER_PASS // n)),
            rng,
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees initialized at the target mean. A leaf's value is its residual sum / (rows + ``l2``)."""

    n_trees: int = 200
    max_depth: int = 3
    learning_rate: float = 0.1
    l2: float = 0.0

    def fit_each(self, samples: list[Sample]) -> list[Trees]:
        """Fit one ensemble per sample. Boosting rounds are sequential, so each round is batched across samples."""
        predictors = Predictors([x for x, _ in samples])
        roots = Level(predictors, predictors.order, predictors.sizes, self.l2)
        means = np.array([y.mean().clip(y.min(), y.max()) for _, y in samples])
        residuals = np.concatenate([y for _, y in samples]) - means.repeat(
            predictors.sizes
        )
        rounds = []
        for _ in range(self.n_trees):
            trees, fitted = grow_trees(roots, residuals, self.max_depth)
            residuals -= self.learning_rate * fitted
            rounds.append(trees)

        # Rescale so the trees' mean equals the boosted sum, which lets them be stored and explained like a forest.
        trees = concat_trees(rounds)
        sample_ids = np.tile(np.arange(len(samples)), self.n_trees)
        value = (
            means[sample_ids].repeat(trees.sizes)
            + self.n_trees * self.learning_rate * trees.value
        )
        return split_trees_round_robin(trees._replace(value=value), len(samples))


@dataclass
class Ridge:
    """Least squares with an L2 penalty on the coefficients. The intercept is not penalized."""

    penalty: float = 1.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> "Ridge":
        self.x_mean, self.y_mean = x.mean(axis=0), y.mean()
        design = np.vstack(
            [x - self.x_mean, np.sqrt(self.penalty) * np.eye(x.shape[1])]
        )
        self.slopes = np.linalg.lstsq(
            design, np.append(y - self.y_mean, np.zeros(x.shape[1]))
        )[0]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.y_mean + (x - self.x_mean) @ self.slopes

"""Fit ordinary least squares from means and co-moments aggregated by Spark."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# A standard deviation below this fraction of a variable's mean is treated as rounding error.
_VARIANCE_TOLERANCE = 1e-14
# Features are collinear if their correlation matrix has an eigenvalue below this threshold.
_NOISE_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """The row count, means and scatter matrix (sums of centred cross-products) of a dataset."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, n: int, means, covariances) -> Moments:
        """Build moments; ``covariances`` is the population covariance upper triangle, row-major."""
        upper = np.zeros((len(means), len(means)))
        upper[np.triu_indices(len(means))] = covariances
        return cls(int(n), np.array(means, float), n * (upper + np.triu(upper, 1).T))

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of two datasets (Chan, Golub and LeVeque, 1979)."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + correction,
        )

    @property
    def varies(self) -> np.ndarray:
        return np.diag(self.scatter) > self.n * np.square(
            _VARIANCE_TOLERANCE * self.mean
        )

    @property
    def norm(self) -> np.ndarray:
        """The L2 norm of each centred variable, or 1 for a constant variable."""
        return np.sqrt(np.where(self.varies, np.diag(self.scatter), 1))

    @property
    def correlations(self) -> np.ndarray:
        """The correlation matrix; entries for constant variables are 0, even on the diagonal."""
        norm, varies = self.norm, self.varies
        return self.scatter / np.outer(norm, norm) * np.outer(varies, varies)


EMPTY_MOMENTS = Moments(0, np.zeros(0), np.zeros((0, 0)))


@dataclass(frozen=True)
class OLSFit:
    """An ordinary least-squares fit. ``coefficients`` starts with the intercept."""

    n: int
    coefficients: tuple[float, ...]
    sse: float
    sst: float
    # Variance of each coefficient per unit of error variance; None if the terms are collinear.
    unit_variances: tuple[float, ...] | None
    # Means of the features and the target, and their scatter matrix flattened in row-major order.
    means: tuple[float, ...]
    scatter: tuple[float, ...]

    @property
    def moments(self) -> Moments:
        scatter = np.reshape(self.scatter, (len(self.means), -1))
        return Moments(self.n, np.array(self.means), scatter)

    @property
    def whitening(self) -> np.ndarray:
        """The matrix that maps centred features to uncorrelated scores with unit sum of squares."""
        moments = self.moments
        return _whitening_matrix(moments.correlations) / moments.norm[:-1, None]

    @property
    def freedom(self) -> int:
        return self.n - len(self.coefficients)

    @property
    def r2(self) -> float | None:
        return 1 - self.sse / self.sst if self.sst else None

    @property
    def r2_adj(self) -> float | None:
        if self.r2 is None or self.freedom <= 0:
            return None
        return 1 - (1 - self.r2) * (self.n - 1) / self.freedom

    @property
    def rmse(self) -> float:
        return (self.sse / self.n) ** 0.5


def solve(moments: Moments) -> OLSFit:
    """Regress the last variable on the others, with an intercept.

    Uses the minimum-norm solution when features are constant or collinear.
    """
    n = moments.n
    mean = moments.mean
    norm = moments.norm
    corr = moments.correlations
    whitening = _whitening_matrix(corr)
    projection = corr[-1, :-1] @ whitening
    weights = whitening @ projection
    slopes = weights * norm[-1] / norm[:-1]
    scaled_sse = corr[-1, -1] - projection @ projection
    if scaled_sse < 8 * np.finfo(float).eps * (1 + weights @ weights):
        scaled_sse = 0.0

    variances = None
    if whitening.shape[1] == len(slopes):
        intercept_variance = (
            1 / float(n) + np.square(mean[:-1] / norm[:-1] @ whitening).sum()
        )
        slope_variances = np.square(whitening).sum(axis=1) / np.square(norm[:-1])
        variances = (float(intercept_variance), *slope_variances.tolist())
    return OLSFit(
        n=int(n),
        coefficients=(float(mean[-1] - slopes @ mean[:-1]), *slopes.tolist()),
        sse=float(scaled_sse * norm[-1] ** 2),
        sst=float(corr[-1, -1] * norm[-1] ** 2),
        unit_variances=variances,
        means=tuple(mean.tolist()),
        scatter=tuple(moments.scatter.ravel().tolist()),
    )


def _whitening_matrix(correlations: np.ndarray) -> np.ndarray:
    """Return one column per non-degenerate principal component, scaled to unit sum of squares."""
    eigenvalues, eigenvectors = np.linalg.eigh(correlations[:-1, :-1])
    above_tolerance = eigenvalues > _NOISE_TOLERANCE
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

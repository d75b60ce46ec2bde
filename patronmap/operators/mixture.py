"""Full-covariance Gaussian mixture model that gives each customer a membership probability for every segment.

Expectation-maximisation (EM) is initialised from the best k-means fit. The many slowly converging early iterations run
on the cell summary, and passes over all customers then finish the fit. Each pass is a single aggregation of built-in
column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, ClusterSettings
from patronmap.errors import DataError
from patronmap.functions.kernels import nearest
from patronmap.functions.vectors import project_columns
from patronmap.operators.cells import CellSummary, summarise_points
from patronmap.operators.kmeans import require_distinct_points, sweep_kmeans

# Variance floor as a fraction of the points' variance. Without it, a component on duplicate points would collapse.
MIN_VARIANCE = 1e-7
SETTLED_ON_CELLS, MAX_STEPS_ON_CELLS = 1e-9, 5000
SETTLED, MAX_PASSES = 2e-5, 500


@dataclass(frozen=True, eq=False)
class Mixture:
    """The weight, mean and covariance of each Gaussian component."""

    columns: tuple[str, ...]
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def whitened(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each component's whitening matrix and log(weight * peak density)."""
        cholesky_factors = np.linalg.cholesky(self.covariances)
        log_normalisers = np.log(
            np.sqrt(2 * np.pi) * cholesky_factors.diagonal(axis1=1, axis2=2)
        ).sum(axis=1)
        return np.linalg.inv(cholesky_factors), np.log(self.weights) - log_normalisers

    def with_memberships(self, points: DataFrame) -> DataFrame:
        """Add raw_cluster (the most probable component, first on ties), probabilities p1, p2, ... and log_density."""
        unit_scales = np.ones(len(self.columns))
        log_probs = {}
        for component, (mean, whitening_matrix, log_peak) in enumerate(
            zip(self.means, *self.whitened(), strict=True), start=1
        ):
            z_scores = [
                project_columns(self.columns, mean, unit_scales, row)
                for row in whitening_matrix
            ]
            log_probs[f"p{component}"] = (
                float(log_peak) - sum(z * z for z in z_scores) / 2
            )
        row_max = F.greatest(*log_probs)
        return (
            points.withColumns(log_probs)
            .withColumn(
                "log_density",
                row_max
                + F.log(sum(F.exp(F.col(name) - row_max) for name in log_probs)),
            )
            .withColumns(
                {name: F.exp(F.col(name) - F.col("log_density")) for name in log_probs}
            )
            .withColumn(
                "raw_cluster",
                F.array_position(F.array(*log_probs), row_max).cast("int"),
            )
            .select(*points.columns, "raw_cluster", *log_probs, "log_density")
        )


def _build_mixture_from_moments(
    columns: tuple[str, ...],
    origins: np.ndarray,
    moments: np.ndarray,
    variance_floor: float,
) -> Mixture:
    """Estimate the mixture (M-step) from each component's weighted sum of outer products of (1, x - origin)."""
    sizes = moments[:, 0, 0].clip(min=np.finfo(float).tiny)
    mean_offsets = moments[:, 0, 1:] / sizes[:, None]
    covariances = (
        moments[:, 1:, 1:] / sizes[:, None, None]
        - mean_offsets[:, :, None] * mean_offsets[:, None]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariances)
    covariances = (
        eigenvectors * eigenvalues.clip(min=variance_floor)[:, None]
    ) @ eigenvectors.transpose(0, 2, 1)
    return Mixture(columns, sizes / sizes.sum(), origins + mean_offsets, covariances)


def _fit_to_cells(
    cells: CellSummary, centers: np.ndarray, variance_floor: float
) -> Mixture:
    """Run EM on the cell summary, modelling each cell as a small isotropic distribution."""
    dimensions = len(cells.columns)
    log_likelihood = -np.inf
    responsibilities = (
        nearest(cells.means, centers)[0] == np.arange(len(centers))[:, None]
    ).astype(float)
    isotropic_moments = np.diag([0, *[1 / dimensions] * dimensions])
    for _ in range(MAX_STEPS_ON_CELLS):
        offsets = np.insert(cells.means - centers[:, None], 0, 1, axis=2)
        cell_weights = responsibilities * cells.sizes
        moments = (offsets.transpose(0, 2, 1) * cell_weights[:, None]) @ offsets
        moments += np.multiply.outer(cell_weights @ cells.spreads, isotropic_moments)
        mixture = _build_mixture_from_moments(
            cells.columns, centers, moments, variance_floor
        )
        centers, (whitening_matrices, log_peaks) = mixture.means, mixture.whitened()
        squared_mahalanobis = (
            (whitening_matrices @ (cells.means.T - centers[:, :, None])) ** 2
        ).sum(axis=1)
        log_probs = (
            log_peaks[:, None]
            - (
                squared_mahalanobis
                + np.outer(
                    (whitening_matrices**2).sum(axis=(1, 2)), cells.spreads / dimensions
                )
            )
            / 2
        )
        log_densities = np.logaddexp.reduce(log_probs)
        responsibilities = np.exp(log_probs - log_densities)
        previous_log_likelihood = log_likelihood
        log_likelihood = np.average(log_densities, weights=cells.sizes)
        if log_likelihood - previous_log_likelihood < SETTLED_ON_CELLS:
            break
    return mixture


def _run_em_iteration(
    points: DataFrame, mixture: Mixture, variance_floor: float
) -> tuple[float, Mixture]:
    """Run one EM iteration over all points. Return the input mixture's mean log-likelihood and the updated mixture."""
    moment_exprs = []
    for component, mean in enumerate(mixture.means.tolist(), start=1):
        terms = [
            "1",
            *(
                f"(`{name}` - ({origin!r}D))"
                for name, origin in zip(mixture.columns, mean, strict=True)
            ),
        ]
        rows = (
            ", ".join(f"sum(p{component} * {min(a, b)} * {max(a, b)})" for b in terms)
            for a in terms
        )
        moment_exprs.append(
            F.expr(f"array({', '.join(f'array({row})' for row in rows)})")
        )
    log_likelihood, *moments = (
        mixture.with_memberships(points)
        .agg(F.avg("log_density"), *moment_exprs)
        .first()
    )
    return log_likelihood, _build_mixture_from_moments(
        mixture.columns, mixture.means, np.array(moments), variance_floor
    )


def fit_mixture(
    points: DataFrame,
    columns: Sequence[str],
    settings: ClusterSettings = DEFAULTS.clustering,
) -> Mixture:
    """Fit ``settings.k`` components, stopping when a full pass improves the mean log-likelihood by less than SETTLED."""
    cells = summarise_points(points, columns, settings.max_cells)
    require_distinct_points(cells, settings.k)
    kmeans_fit = sweep_kmeans(points, cells, [settings.k], settings)[settings.k]
    variance_floor = MIN_VARIANCE * (
        kmeans_fit.wcss / cells.points or kmeans_fit.centers.var(axis=0).sum()
    )
    mixture = _fit_to_cells(cells, kmeans_fit.centers, variance_floor)
    previous_log_likelihood = -np.inf
    for _ in range(MAX_PASSES):
        log_likelihood, mixture = _run_em_iteration(points, mixture, variance_floor)
        if log_likelihood - previous_log_likelihood < SETTLED:
            return mixture
        previous_log_likelihood = log_likelihood
    raise DataError(f"The mixture did not settle in {MAX_PASSES} passes")

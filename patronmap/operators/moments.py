"""Column means, standard deviations and covariances, and z-score standardisation.

Covariances use a two-pass algorithm: one scan for the means and one for the centred cross products. This is more
numerically stable than a single pass, and each scan is a plain sum with at most one value per pair of columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.errors import DataError
from patronmap.functions.numeric import is_finite
from patronmap.functions.vectors import sum_cross_products
from patronmap.operators.reshape import unpivot_features
from patronmap.sources.schemas import CUSTOMER_KEY


@dataclass(frozen=True)
class Moments:
    """Statistics over the finite values of each column. A constant column's standard deviation is exactly 0."""

    columns: tuple[str, ...]
    rows: int
    unusable: tuple[int, ...]
    mean: tuple[float, ...]
    deviation: tuple[float, ...]

    def require_complete(self) -> Moments:
        """Raise ``DataError`` on null or non-finite values instead of silently dropping their rows."""
        errors = [
            f"{name}: {count:,}"
            for name, count in zip(self.columns, self.unusable, strict=True)
            if count
        ]
        if errors:
            raise DataError(f"Missing or non-finite values in {'; '.join(errors)}")
        return self

    def require_varying(self) -> Moments:
        """Raise ``DataError`` if there are fewer than two rows or any column has zero variance."""
        if self.rows < 2:
            raise DataError(
                f"At least two customers are needed, but there are {self.rows}"
            )
        constant_cols = [
            name
            for name, stddev in zip(self.columns, self.deviation, strict=True)
            if not stddev
        ]
        if constant_cols:
            raise DataError(
                f"Constant columns cannot be standardised: {', '.join(constant_cols)}"
            )
        return self

    def z_score(self, column: str, center: bool = True, scale: bool = True) -> Column:
        """Return (value - mean) / sample standard deviation. Scaling a constant column yields null."""
        index = self.columns.index(column)
        centered = F.col(column) - (self.mean[index] if center else 0.0)
        return (
            F.try_divide(centered, F.lit(self.deviation[index])) if scale else centered
        )


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute each column's row count, invalid value count, mean and standard deviation in a single scan."""
    value = F.when(is_finite("value"), F.col("value"))
    has_variance = F.min(value) < F.max(value)
    stats_df = (
        unpivot_features(df, columns)
        .groupBy("feature")
        .agg(
            F.count("*"),
            F.count("*") - F.count(value),
            F.coalesce(F.when(has_variance, F.avg(value)), F.min(value), F.lit(0.0)),
            F.when(has_variance, F.stddev_samp(value)).otherwise(0.0),
        )
    )
    stats_by_feature = {feature: stats for feature, *stats in stats_df.collect()}
    row_counts, invalid_counts, means, stddevs = zip(
        *(stats_by_feature.get(name, (0, 0, 0.0, 0.0)) for name in columns), strict=True
    )
    return Moments(tuple(columns), row_counts[0], invalid_counts, means, stddevs)


def compute_scatter_sums(
    df: DataFrame, columns: Sequence[str], center: Sequence[float]
) -> DataFrame:
    """Return one row where ``scatter[a][b]``, for b <= a, is the sum of cross products about ``center``."""
    return df.agg(sum_cross_products(columns, center).alias("scatter"))


def compute_scatter_matrix(
    df: DataFrame, columns: Sequence[str], center: Sequence[float]
) -> np.ndarray:
    """Collect the result of ``compute_scatter_sums`` into a symmetric matrix."""
    matrix = np.zeros((len(columns), len(columns)))
    for i, sums in enumerate(compute_scatter_sums(df, columns, center).first().scatter):
        matrix[i, : i + 1] = matrix[: i + 1, i] = sums
    return matrix


def standardize(
    df: DataFrame, columns: Sequence[str], center: bool = True, scale: bool = True
) -> DataFrame:
    """Replace the columns with their z-scores. Raises on missing values, and on constant columns when scaling."""
    moments = compute_column_moments(df, columns).require_complete()
    if scale:
        moments.require_varying()
    return df.withColumns(
        {name: moments.z_score(name, center, scale) for name in columns}
    )


def build_modelling_matrix(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per customer and model feature, with its value and z-score. Raises on missing values."""
    moments = compute_column_moments(features, columns).require_complete()

    def build_feature_struct(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("feature"),
            value.alias("value"),
            moments.z_score(name).alias("z"),
        )

    return features.select(
        CUSTOMER_KEY, F.inline(F.array(*map(build_feature_struct, columns)))
    )

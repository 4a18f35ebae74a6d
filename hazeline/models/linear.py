"""Linear and logistic models, fitted on the cluster and applied as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    expm1,
    expr,
    greatest,
    least,
    lit,
)

# Keeps extreme extrapolations finite; e^20 µg/m³ is far beyond the range of any instrument.
_MAX_LOG_VALUE = 20.0

# Features whose ratio of variance to squared mean is below this are constant up to numerical noise.
_MIN_RELATIVE_VARIANCE = 1e-10

_MISSING_SUFFIX = "_missing"
_ONE_SQL = "CAST(1 AS DOUBLE)"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column. `weights` is empty if there was no training data."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @property
    def score(self) -> Column:
        """The linear predictor: the intercept plus the weighted sum of a row's features."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    @property
    def probability(self) -> Column:
        """The predicted probability of a logistic model: the sigmoid of the score."""
        return 1 / (1 + exp(-self.score))

    @property
    def concentration(self) -> Column:
        """The score converted from the `log1p` scale to a finite, non-negative concentration."""
        return expm1(least(greatest(self.score, lit(0.0)), lit(_MAX_LOG_VALUE)))


def encode_nullable_features(features: Mapping[str, Column]) -> dict[str, Column]:
    """Encode each nullable feature as a zero-filled value and a missing indicator."""
    return {
        **{
            f"{name}_value": coalesce(value, lit(0.0))
            for name, value in features.items()
        },
        **{
            name + _MISSING_SUFFIX: value.isNull().cast("double")
            for name, value in features.items()
        },
    }


def product_sums(columns: Sequence[str]) -> Column:
    """Aggregate the sums of pairwise products of `columns`, in the order `product_matrix` expects."""
    sums = (
        f"coalesce(sum({left} * {right}), 0D)"
        for left, right in combinations_with_replacement(columns, 2)
    )
    return expr(f"array({', '.join(sums)})")


def product_matrix(sums: Sequence[float], size: int) -> np.ndarray:
    """Unpack the result of `product_sums` over `size` columns into a symmetric Gram matrix."""
    matrix = np.zeros((size, size))
    upper_indices = np.triu_indices(size)
    matrix[upper_indices] = matrix.T[upper_indices] = sums
    return matrix


@dataclass(frozen=True)
class Moments:
    """Column means and covariances, the sufficient statistics for least squares.

    They are computed in one aggregation and can be reused for any number of models over these columns.
    MLlib would convert every row to a vector, once per model.
    """

    names: Sequence[str]
    count: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of the given double columns, skipping rows where any of them is missing.

        The missing indicators from `encode_nullable_features` are used as grouping keys rather than in
        the products, which cuts the number of sums to a third. For n indicators, at most 2^n groups are
        collected to the driver.
        """
        indicators = [name for name in columns if name.endswith(_MISSING_SUFFIX)]
        terms = [_ONE_SQL, *(name for name in columns if name not in indicators)]
        basis = dict(zip(terms, np.eye(len(terms)), strict=True))
        grouped_df = (
            df.dropna(subset=list(columns))
            .groupBy(*indicators)
            .agg(product_sums(terms).alias("sums"))
        )
        matrix = np.zeros((len(columns) + 1, len(columns) + 1))
        for group in grouped_df.collect():
            # Within a group, each indicator is a multiple of the constant term.
            expansion = np.array(
                [
                    group[name] * basis[_ONE_SQL] if name in indicators else basis[name]
                    for name in (_ONE_SQL, *columns)
                ]
            )
            matrix += expansion @ product_matrix(group.sums, len(terms)) @ expansion.T
        count = int(matrix[0, 0])
        matrix /= max(count, 1)
        means = matrix[0, 1:]
        return cls(columns, count, means, matrix[1:, 1:] - np.outer(means, means))

    def fit(
        self, label: str, features: Sequence[str], ridge: float = 1e-4
    ) -> LinearModel:
        """Fit `label` by least squares. A small `ridge` penalty keeps the system solvable with collinear features."""
        if not self.count:
            return LinearModel()
        variances = np.diag(self.covariances)
        label_index = self.names.index(label)
        has_variance = variances > _MIN_RELATIVE_VARIANCE * self.means**2
        feature_indices = [
            index for index in map(self.names.index, features) if has_variance[index]
        ]
        weights = np.zeros(len(self.names))
        regularised_cov = self.covariances[
            np.ix_(feature_indices, feature_indices)
        ] + ridge * np.diag(variances[feature_indices])
        weights[feature_indices] = np.linalg.solve(
            regularised_cov, self.covariances[feature_indices, label_index]
        )
        intercept = float(self.means[label_index] - weights @ self.means)
        return LinearModel(
            intercept,
            {name: float(weights[self.names.index(name)]) for name in features},
        )

    def error_covariances(self, models: Mapping[str, LinearModel]) -> np.ndarray:
        """Return the residual covariance matrix on this data for fitted `models`, which are keyed by label."""
        residual_weights = np.array(
            [
                [(name == label) - model.weights.get(name, 0.0) for name in self.names]
                for label, model in models.items()
            ]
        )
        return residual_weights @ self.covariances @ residual_weights.T


def fit_logistic(
    df: DataFrame, label: str, features: Sequence[str], ridge: float = 1e-2
) -> LinearModel:
    """Fit a logistic regression for the boolean column `label`, skipping rows where it is null."""
    feature_vector = array_to_vector(array(*features).cast("array<double>")).alias(
        "features"
    )
    train_df = df.dropna(subset=[label]).select(
        col(label).cast("double").alias("label"), feature_vector
    )
    if train_df.isEmpty():
        return LinearModel()
    model = LogisticRegression(family="binomial", regParam=ridge, tol=1e-4).fit(
        train_df
    )
    return LinearModel(
        model.intercept,
        dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
    )

"""Multiple linear regression using ordinary least squares (OLS)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.functions.numeric import finite, linear_combination
from tablewright.functions.statistics import rmse, varies
from tablewright.operators.filters import all_present

# Eigenvalues of the feature correlation matrix below this are treated as zero (rounding error).
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. If there is no unique solution, only ``n_rows`` is populated."""

    n_rows: int
    coefficients: dict[str, float | None]
    intercept: float | None = None
    rmse: float | None = None
    r2: float | None = None


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Fit OLS with an intercept and no regularization, using rows where all values are finite.

    The first pass computes covariances and the second residuals. MLlib's ``LinearRegression`` is
    not used because it returns an arbitrary solution for collinear features.
    """
    columns = [*features, target]
    valid_df = df.select(*[finite(name).alias(name) for name in columns]).filter(
        all_present(columns)
    )
    pairs = combinations_with_replacement(map(col, columns), 2)
    n_rows, has_variance, means, upper_triangle = valid_df.agg(
        F.count("*"),
        F.array(*map(varies, columns)),
        F.array(*[F.avg(col(name)) for name in columns]),
        F.array(*[F.covar_pop(a, b) for a, b in pairs]),
    ).first()
    unfitted_model = LinearModel(n_rows, dict.fromkeys(features))
    if n_rows <= len(features) or not all(has_variance[:-1]):
        return unfitted_model

    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    std_devs = np.sqrt(covariance.diagonal()[:-1])
    correlations = covariance[:-1, :-1] / np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return unfitted_model
    if not has_variance[-1]:
        return LinearModel(n_rows, dict.fromkeys(features, 0.0), means[-1], rmse=0.0)

    weights = (
        np.linalg.solve(correlations, covariance[:-1, -1] / std_devs) / std_devs
    ).tolist()
    intercept = float(means[-1] - np.dot(weights, means[:-1]))
    train_rmse = valid_df.agg(
        rmse(target, linear_combination(zip(weights, features), intercept))
    ).first()[0]
    r2 = max(0.0, float(1 - train_rmse**2 / covariance[-1, -1]))
    return LinearModel(n_rows, dict(zip(features, weights)), intercept, train_rmse, r2)

"""Linear regression by full-batch gradient descent, with its loss history."""

from collections.abc import Mapping
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, least, when

from priceloom.functions.rules import is_finite
from priceloom.sources.tables import literal_rows


def run_gradient_descent(
    df: DataFrame,
    features: Mapping[str, str],
    target_col: str,
    steps: int,
    learning_rate: float,
) -> DataFrame:
    """Fit a linear regression and return each step's pre-update MSE and post-update weights and bias.

    Weights and bias are initialized to 0. ``features`` maps each weight's name to its column. Features are
    standardized, and rows with a null or non-finite value are dropped. The full-batch gradient depends only on
    the means and covariances, so Spark computes these in one pass and every step reuses them without approximation.
    """
    columns = [*features.values(), target_col]
    covariance_exprs = [
        when(F.min(a) < F.max(a), covar_pop(a, b)).otherwise(0.0)
        for a, b in product(columns, repeat=2)
    ]
    valid_df = df.where(
        least(*(is_finite(col(name)).eqNullSafe(True) for name in columns))
    )
    target_mean, *covariances = valid_df.agg(avg(target_col), *covariance_exprs).first()
    history = []
    if target_mean is not None:
        history = _compute_training_history(
            np.reshape(covariances, (len(columns), -1)),
            target_mean,
            steps,
            learning_rate,
        )
    schema = ", ".join(
        ["step int", *(f"{name} double" for name in ["loss", *features, "bias"])]
    )
    return literal_rows(df.sparkSession, history, schema)


def _compute_training_history(
    covariance: np.ndarray, target_mean: float, steps: int, learning_rate: float
) -> list[tuple]:
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    scale = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    # Means of x x^T, x y and y^2, where x is the standardized features followed by a 1 for the bias.
    xx = np.eye(len(covariance))
    xx[:-1, :-1] = covariance[:-1, :-1] * np.outer(scale, scale)
    xy = np.append(covariance[:-1, -1] * scale, target_mean)
    yy = covariance[-1, -1] + target_mean**2

    weights, history = np.zeros(len(xy)), []
    for step in range(1, steps + 1):
        loss = max(0.0, weights @ xx @ weights - 2 * weights @ xy + yy)
        weights = weights - learning_rate * 2 * (xx @ weights - xy)
        history.append((step, loss, *weights))
    return history

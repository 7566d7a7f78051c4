"""Tail probabilities and critical values that Spark lacks. These run in Python, so use them on aggregated rows only."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, when

MIN_P_VALUE = 1e-300
# At or above this threshold, the expansion around the normal quantile is accurate to double precision.
LARGE_DEGREES_OF_FREEDOM = 1000


def t_critical(dof: Column, confidence: float) -> Column:
    """Return the two-sided critical value of Student's t, or null for less than one degree of freedom."""

    @pandas_udf("double")
    def compute_critical_values(values: pd.Series) -> pd.Series:
        critical_by_dof = {
            value: student_t_critical(int(value), confidence)
            for value in values[values >= 1].unique()
        }
        return values.map(critical_by_dof).astype("float64")

    return compute_critical_values(dof)


def normal_two_sided_p(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""

    @pandas_udf("double")
    def erfc(values: pd.Series) -> pd.Series:
        return values.map(math.erfc, na_action="ignore")

    return flush_to_zero(erfc(F.abs(z) / math.sqrt(2)))


def flush_to_zero(p_value: Column) -> Column:
    """Replace p-values close to double-precision underflow with 0."""
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def student_t_critical(dof: int, confidence: float) -> float:
    """Return t such that P(|T| <= t) = ``confidence`` (Abramowitz and Stegun 26.7.3 to 26.7.5)."""
    if dof >= LARGE_DEGREES_OF_FREEDOM:
        z = NormalDist().inv_cdf((1 + confidence) / 2)
        terms = (
            z,
            (z**3 + z) / 4,
            (5 * z**5 + 16 * z**3 + 3 * z) / 96,
            (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
            (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
        )
        return sum(term / dof**power for power, term in enumerate(terms))
    low, high = 0.0, math.pi / 2
    while low < (angle := (low + high) / 2) < high:
        low, high = (
            (angle, high)
            if _student_t_central_probability(angle, dof) < confidence
            else (low, angle)
        )
    return math.sqrt(dof) * math.tan(angle)


def _student_t_central_probability(angle: float, dof: int) -> float:
    """Compute P(|T| <= sqrt(dof) * tan(angle)) using the finite series for integer degrees of freedom."""
    if dof == 1:
        return 2 * angle / math.pi
    sine, cosine = math.sin(angle), math.cos(angle)
    indices = np.arange(1 + dof % 2, dof - 2, 2)
    series_sum = 1 + np.cumprod(indices / (indices + 1) * cosine**2).sum()
    return (
        2 / math.pi * (angle + sine * cosine * series_sum)
        if dof % 2
        else sine * series_sum
    )

"""Tail probabilities of the t and chi-square distributions.

Spark SQL has neither, so tests aggregate in Spark and evaluate the tail on their few
aggregate rows through these pandas UDFs.  A tail is the density integrated from the
statistic to infinity, with points spaced doubly exponentially: dense near the statistic,
reaching far out, and accurate for heavy and light tails alike.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_STEP = 1 / 512
_U = np.arange(-5, 6, _STEP)
# Logs of the distances from the statistic and of the weights there.
_LOG_DISTANCE = math.pi / 2 * np.sinh(_U)
_LOG_WEIGHT = np.log(math.pi / 2 * np.cosh(_U) * _STEP) + _LOG_DISTANCE


def _log_gamma_half_step(x: float) -> float:
    """log(gamma(x + 1/2) / gamma(x)), by its asymptotic series where the two are large."""
    if x < 30:
        return math.lgamma(x + 0.5) - math.lgamma(x)
    return math.log(x) / 2 - 1 / (8 * x) + 1 / (192 * x**3) - 1 / (640 * x**5)


def t_two_sided_p(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or math.isnan(t) or math.isnan(dof) or dof <= 0:
        return float("nan")
    if t == 0 or math.isinf(t):
        return float(t == 0)
    x = abs(t) + np.exp(_LOG_DISTANCE)
    # log(1 + x^2 / dof), written so that no square overflows.
    spread = np.where(x < 1e100, np.log1p(np.minimum(x, 1e100) ** 2 / dof), 2 * np.log(x) - math.log(dof))
    log_density = _log_gamma_half_step(dof / 2) - math.log(dof * math.pi) / 2 - (dof + 1) / 2 * spread
    return min(1.0, 2 * float(np.exp(log_density + _LOG_WEIGHT).sum()))


def chi2_upper_tail(stat: float, dof: float) -> float:
    """P(X >= stat) for a chi-square variable with ``dof`` degrees of freedom; 1 when dof is 0."""
    if dof is None or dof <= 0 or stat <= 0:
        return 1.0
    if dof == 1:
        return math.erfc(math.sqrt(stat / 2))
    x = stat + np.exp(_LOG_DISTANCE)
    log_density = (dof / 2 - 1) * np.log(x / 2) - x / 2 - math.lgamma(dof / 2) - math.log(2)
    return min(1.0, float(np.exp(log_density + _LOG_WEIGHT).sum()))


@F.pandas_udf(DoubleType())
def t_two_sided_p_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided_p(a, b) for a, b in zip(t, dof)], dtype="float64")


@F.pandas_udf(DoubleType())
def chi2_upper_tail_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_upper_tail(a, b) for a, b in zip(stat, dof)], dtype="float64")

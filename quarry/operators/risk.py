"""Odds of an outcome for each code of several factors, the other factors held equal."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 100


def ridge_logistic(design: np.ndarray, people: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Intercept and coefficients of grouped rows, by Newton steps.

    They maximise the log-likelihood minus half the sum of squared coefficients, the
    intercept's excluded.  The penalty makes the best values unique and finite.
    """
    x = np.column_stack([np.ones(len(design)), design])
    penalty = np.r_[0.0, np.ones(design.shape[1])]

    def loss(beta: np.ndarray) -> float:
        z = x @ beta
        return people @ np.logaddexp(0, z) - positives @ z + penalty @ beta**2 / 2

    beta = np.zeros(x.shape[1])
    for _ in range(MAX_STEPS):
        p = 1 / (1 + np.exp(-(x @ beta)))
        slope = x.T @ (positives - people * p) - penalty * beta
        curve = (x.T * (people * p * (1 - p))) @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        # A full step can overshoot while the fit is still far off.
        while loss(beta + step) > loss(beta) + 1e-9 and np.abs(step).max() > 1e-12:
            step = step / 2
        beta = beta + step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def adjusted_odds(rows: DataFrame, factors: Sequence[str], positive: Column) -> DataFrame:
    """``(factor, value, people, positives, odds_ratio)`` for every code of every factor.

    ``factors`` hold codes without NULLs.  Rows are counted by combination of codes first, so the
    model is fitted on at most as many rows as there are combinations, however many people there are.
    ``odds_ratio`` is relative to the factor's average code; NULL if all rows are positive or none is.
    """
    cells = rows.groupBy(*factors).agg(
        F.count(F.lit(1)).alias("people"), F.count(F.when(positive, F.lit(1))).alias("positives")
    )

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, so that sums do not depend on how rows arrive.
        cells = cells.sort_values(list(factors))
        codes = [(f, v) for f in factors for v in sorted(cells[f].unique())]
        member = np.column_stack([cells[f] == v for f, v in codes]).astype(float)
        people, positives = cells["people"].to_numpy(float), cells["positives"].to_numpy(float)
        mixed = 0 < positives.sum() < people.sum()
        odds = np.exp(ridge_logistic(member, people, positives)[1:]) if mixed else [None] * len(codes)
        return pd.DataFrame(
            {
                "factor": [f for f, _ in codes],
                "value": [v for _, v in codes],
                "people": (people @ member).astype("int64"),
                "positives": (positives @ member).astype("int64"),
                "odds_ratio": odds,
            }
        )

    return cells.groupBy().applyInPandas(
        fit, "factor string, value double, people long, positives long, odds_ratio double"
    )

"""Ridge logistic regression using Newton's method, for analyses that need precise coefficients.

MLlib's L-BFGS stops when the loss plateaus, which is sufficient for prediction but leaves the trailing digits
of the coefficients unstable. Newton's method converges to within rounding error in a few iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 100
# Convergence is quadratic near the optimum, so the error after a step this small is negligible.
STEP_TOLERANCE = 1e-7
# A relative loss increase below this value is treated as rounding noise rather than an overshoot.
LOSS_TOLERANCE = 1e-12


def fit_ridge_logistic(
    df: DataFrame, feature_cols: Sequence[str], penalty: float = 1.0
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return the intercept followed by the coefficients.

    Minimises the total log loss plus `penalty` / 2 times the sum of squared coefficients. The intercept is not
    penalised. `df` must have the feature columns, `trials` and `successes`, and include both outcomes. It is
    read once per iteration, and only the loss, gradient and Hessian are collected to the driver.
    """
    design_df = df.withColumn(
        "x", F.array(F.lit(1.0), *feature_cols).cast("array<double>")
    )
    penalty_matrix = np.diag([0.0] + [penalty] * len(feature_cols))
    best_coefs = np.zeros(len(penalty_matrix))
    best_loss = np.inf
    step = np.zeros(len(penalty_matrix))
    for _ in range(MAX_ITERATIONS):
        candidate_coefs = best_coefs + step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            design_df, candidate_coefs
        )
        loss += candidate_coefs @ penalty_matrix @ candidate_coefs / 2
        if loss > best_loss * (1 + LOSS_TOLERANCE):
            step /= 2
            continue
        best_coefs, best_loss = candidate_coefs, loss
        step = -np.linalg.solve(
            hessian + penalty_matrix, gradient + penalty_matrix @ candidate_coefs
        )
        if np.abs(step).max() < STEP_TOLERANCE:
            return best_coefs + step
    raise ArithmeticError(
        f"The logistic regression did not converge in {MAX_ITERATIONS} passes."
    )


def _compute_loss_and_derivatives(
    design_df: DataFrame, coefs: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log loss, gradient and Hessian in a single aggregation grouped by coefficient index."""
    coef_indices = range(len(coefs))
    rows = (
        design_df.withColumn("beta", F.lit(coefs))
        .withColumn(
            "logit",
            F.expr(
                "aggregate(zip_with(x, beta, (a, b) -> a * b), 0D, (a, b) -> a + b)"
            ),
        )
        .selectExpr("*", "1 / (1 + exp(-logit)) AS p", "posexplode(x) AS (place, own)")
        .groupBy("place")
        .agg(
            F.expr(
                "sum(trials * (greatest(logit, 0) + log1p(exp(-abs(logit)))) - successes * logit)"
            ),
            F.expr("sum((trials * p - successes) * own)"),
            *(
                F.expr(f"sum(trials * p * (1 - p) * own * x[{j}])")
                for j in coef_indices
            ),
        )
        .collect()
    )
    sums = np.array(sorted(rows))
    return sums[0, 1], sums[:, 2], sums[:, 3:]

"""Fit MLlib models on terms defined as SQL expressions, with a temporal train/test split."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.frames import create_literal_df
from wardline.sources.store import TableStore

logger = logging.getLogger(__name__)

HOLD_OUT_FROM = datetime(2151, 7, 1)


def is_held_out(hold_out_from: datetime) -> Column:
    """Flag stays admitted at or after a UTC cutoff. Splitting by admission keeps each stay within a single split."""
    return F.expr(f"intime >= TIMESTAMP_NTZ '{hold_out_from.isoformat()}'")


def fit_classifier(
    df: DataFrame, terms: Mapping[str, str], label_col: str, penalty: float = 10.0
) -> PipelineModel:
    """Fit a ridge logistic regression on a boolean label, using a few passes of iteratively reweighted least squares.

    The prior adds pseudo-observations with even odds around the reference patient and a total weight of one row.
    This keeps the fit well defined when the input is empty, has only one class, or has a constant term.
    """
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=penalty, tol=1e-3
    )
    prior = [
        {"level": level, "label": label, "weight": 0.25}
        for level in (-0.1, 0.1)
        for label in (0.0, 1.0)
    ]
    return _fit(df, terms, F.col(label_col), estimator, prior)


def fit_regression(
    df: DataFrame, terms: Mapping[str, str], target: Column, expected: float
) -> PipelineModel:
    """Fit a ridge regression in one pass. A weak prior makes it predict `expected` if the training data is empty."""
    estimator = LinearRegression(weightCol="weight", regParam=5.0, solver="normal")
    return _fit(
        df,
        terms,
        target,
        estimator,
        prior=[{"level": 0.0, "label": expected, "weight": 1e-6}],
    )


def save_model(model: PipelineModel, store: TableStore, name: str) -> None:
    """Save a fitted model alongside a job's tables and log its path."""
    model.write().overwrite().save(store.path(name))
    if store.is_temporary:
        logger.warning(
            "The model %s lasts only until this application ends: name a destination.",
            store.path(name),
        )
    else:
        logger.info("Stored the model %s.", store.path(name))


def with_prediction(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the `prediction` column from a fitted or loaded model."""
    return model.transform(df).selectExpr(*df.columns, "prediction")


def with_risk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `risk`, the outcome probability predicted by a model from `fit_classifier`."""
    return with_prediction(model, df).withColumnRenamed("prediction", "risk")


def _fit(
    df: DataFrame,
    terms: Mapping[str, str],
    label: Column,
    estimator: Estimator,
    prior: list[dict[str, float]],
) -> PipelineModel:
    """Fit on `df` plus the `prior` pseudo-observations, each a weighted `label` with all terms set to `level`.

    The estimator's penalty is divided by the row count, so regularization weakens as the sample grows. The returned
    pipeline includes the term transformations, so a saved model needs only the raw input columns for scoring.
    """
    term_exprs = ", ".join(
        f"coalesce(double({sql}), 0D) AS _term_{name}" for name, sql in terms.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {term_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"_term_{name}" for name in terms], outputCol="features"
        ),
    ]
    assembled_df = PipelineModel(stages).transform(df)
    observed_df = assembled_df.select(
        "features", label.cast("double").alias("label"), F.lit(1.0).alias("weight")
    )
    prior_df = create_literal_df(
        df.sparkSession, prior, "level double, label double, weight double"
    ).select(
        array_to_vector(F.array_repeat("level", len(terms))).alias("features"),
        "label",
        "weight",
    )
    training_df = observed_df.union(prior_df).persist()
    try:
        penalty_per_row = estimator.getRegParam() / training_df.count()
        return PipelineModel(
            [*stages, estimator.setRegParam(penalty_per_row).fit(training_df)]
        )
    finally:
        training_df.unpersist()

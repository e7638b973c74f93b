"""Generalized linear models, fitted with MLlib, stored as a table of weights and scored with a column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from salesmart.storage.scratch import create_local_dataframe

_INTERCEPT = "(intercept)"
_L2_PENALTY = 1e-4
# Floating-point sums vary slightly between runs; rounding the weights makes predictions reproducible.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the linear predictor as an expression over the feature columns."""
        terms = [
            f"{weight:.17e} * {feature}"
            for feature, weight in sorted(self.weights.items())
        ]
        return expr(" + ".join([f"{self.intercept:.17e}", *terms]))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(_INTERCEPT, self.intercept), *self.weights.items()]
        return create_local_dataframe(spark, rows, "feature string, weight double")

    @classmethod
    def from_frame(cls, weights_df: DataFrame) -> LinearModel:
        weights = dict(weights_df.collect())
        return cls(weights.pop(_INTERCEPT), weights)


def fit_linear(
    train_df: DataFrame, features: Sequence[str], label: str, family: str
) -> LinearModel:
    """Fit a 'binomial' (logit link) or 'poisson' (log link) model. Each iteration scans `train_df`.

    Constant features are dropped. If the label or all features are constant, or there are no rows,
    return an intercept-only model based on the smoothed mean.
    """
    variation_checks = [
        f"min({name}) < max({name}) AS {name}" for name in (*features, label)
    ]
    stats = train_df.selectExpr(
        "count(*) AS _rows", f"coalesce(sum({label}), 0) AS _total", *variation_checks
    ).collect()[0]
    varying_features = [name for name in features if stats[name]]
    if not varying_features or not stats[label]:
        mean = (stats["_total"] + 0.5) / (stats["_rows"] + 1)
        return LinearModel(
            math.log(mean / (1 - mean) if family == "binomial" else mean), {}
        )
    assembled_df = VectorAssembler(
        inputCols=varying_features, outputCol="features"
    ).transform(train_df)
    model = GeneralizedLinearRegression(
        family=family, labelCol=label, regParam=_L2_PENALTY, tol=1e-3
    ).fit(assembled_df)
    weights = [round(float(weight), _DECIMALS) for weight in model.coefficients]
    return LinearModel(
        round(model.intercept, _DECIMALS),
        dict(zip(varying_features, weights, strict=True)),
    )

"""Helpers for training and scoring MLlib linear models with column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true, and 0.0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def assemble_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add the ``features`` vector that MLlib trains on."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(df.withColumns(dict(features))).drop(*features)


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel,
    features: Mapping[str, Column],
) -> Column:
    """Return the model's linear predictor. Unlike ``transform``, this avoids building a vector per row."""
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), features.values())
    )
    return sum(terms, lit(model.intercept))


def predict_probability(
    model: LogisticRegressionModel, features: Mapping[str, Column]
) -> Column:
    """Return the predicted probability of the positive class (label 1)."""
    return 1 / (1 + exp(-linear_score(model, features)))

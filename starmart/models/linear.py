"""Linear and logistic regression models, fitted with Spark ML and scored with column expressions."""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from itertools import pairwise
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, exp, greatest, least, lit, struct

from starmart.storage import files
from starmart.storage.scratch import materialize_and_measure

Features = Mapping[str, Column]

# L2 regularisation strength, roughly equivalent to this many rows. Stabilises fits on small datasets.
_PRIOR_ROWS = 2.0


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept and a weight per named feature. Null features are treated as 0."""

    intercept: float
    weights: dict[str, float]

    def predict(self, features: Features) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (
            _to_double_or_zero(features[name]) * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, lit(self.intercept))

    def probability(self, features: Features) -> Column:
        """Return the positive class probability for a model fitted with `fit_logistic`."""
        return 1 / (1 + exp(-self.predict(features)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a JSON file."""
        files.publish_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by `save`."""
        return cls(**files.read_json(spark, path))


def fit_least_squares(df: DataFrame, features: Features, label: Column) -> LinearModel:
    """Fit ridge regression using the normal equations, which avoids iterative passes over the data."""
    examples = _build_training_examples(df, features, label)
    estimator = LinearRegression(solver="normal")
    return _fit(estimator, examples, features, constant=lambda label, count: label)


def fit_logistic(df: DataFrame, features: Features, label: Column) -> LinearModel:
    """Fit logistic regression on a boolean label, using the exact feature values of all rows."""
    return _fit(
        LogisticRegression(tol=1e-4),
        _build_training_examples(df, features, label),
        features,
        constant=lambda label, count: log(count + 1) * (1 if label else -1),
    )


def piecewise_linear_basis(
    name: str, value: Column, knots: list[float]
) -> dict[str, Column]:
    """Build piecewise linear basis features in [0, 1], one per interval between knots.

    The features are constant beyond the outer knots, which limits the effect of outliers. Nulls
    get a separate indicator feature.
    """
    basis = {
        f"{name}_{index}": least(
            greatest((value - start) / (end - start), lit(0)), lit(1)
        )
        for index, (start, end) in enumerate(pairwise(knots))
    }
    return {**basis, f"{name}_unknown": value.isNull()}


def _to_double_or_zero(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))


def _build_training_examples(
    df: DataFrame, features: Features, label: Column
) -> DataFrame:
    feature_columns = (
        _to_double_or_zero(feature).alias(name) for name, feature in features.items()
    )
    return df.select(label.cast("double").alias("label"), *feature_columns)


def _fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Features,
    constant: Callable[[float, int], float],
) -> LinearModel:
    """Fit the estimator. If all labels are equal, return an intercept-only model using `constant`."""
    label_stats = struct(F.count("*"), F.min("label"), F.max("label"))
    examples, (count, min_label, max_label) = materialize_and_measure(
        examples, "examples", label_stats
    )
    if min_label == max_label:
        return LinearModel(constant(min_label, count) if count else 0.0, {})
    vectors = examples.withColumn("features", array_to_vector(array(*features)))
    fitted = estimator.setRegParam(_PRIOR_ROWS / count).fit(vectors)
    weights = fitted.coefficients.toArray().tolist()
    return LinearModel(fitted.intercept, dict(zip(features, weights, strict=True)))

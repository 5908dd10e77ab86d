"""Linear and logistic models, trained with MLlib and scored as native column expressions.

Training takes a few passes over the data. Scoring runs entirely in Spark-generated code and works
on both batch and streaming DataFrames.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, from_json, lit

from tillworks.sources.scratch import materialize_with_metrics, release

# L2 regularization strength, expressed as an equivalent number of training examples.
_PRIOR_EXAMPLES = 10

_TOLERANCE = 1e-4
_MODEL_SCHEMA = "intercept double, slopes map<string, double>"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per numeric feature column."""

    intercept: float
    slopes: dict[str, float]

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (col(column) * slope for column, slope in self.slopes.items())
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Convert the linear predictor from log-odds to a probability."""
        return 1 / (1 + exp(-self.value()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single-row Parquet table."""
        model_struct = from_json(lit(json.dumps(asdict(self))), _MODEL_SCHEMA).alias(
            "model"
        )
        spark.range(1, numPartitions=1).select(model_struct).select(
            "model.*"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a saved model from `path`."""
        return cls(**spark.read.schema(_MODEL_SCHEMA).parquet(path).first().asDict())


def fit_logistic(train_df: DataFrame, feature_cols: Sequence[str]) -> LinearModel:
    """Fit a logistic regression on rows with a `label` in [0, 1] and a `weight`.

    Adds a pseudo-observation of weight 0.5 per class, so a solution exists even if one is absent.
    """
    pseudo_observations = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label",
        "0.5D AS weight",
        *(f"0D AS {column}" for column in feature_cols),
    )
    augmented_df = train_df.unionByName(pseudo_observations, allowMissingColumns=True)
    return _fit_glm(augmented_df, feature_cols, "binomial")


def fit_least_squares(train_df: DataFrame, feature_cols: Sequence[str]) -> LinearModel:
    """Fit weighted least squares on one or more rows with a numeric `label` and a `weight`."""
    return _fit_glm(train_df, feature_cols, "gaussian")


def _fit_glm(
    train_df: DataFrame, feature_cols: Sequence[str], family: str
) -> LinearModel:
    train_df, metrics = materialize_with_metrics(train_df, weight=F.sum("weight"))
    regression = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        regParam=_PRIOR_EXAMPLES / metrics["weight"],
        tol=_TOLERANCE,
    )
    model = regression.fit(
        train_df.withColumn("features", array_to_vector(array(*feature_cols)))
    )
    release(train_df)
    slopes = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(feature_cols, slopes, strict=True)))

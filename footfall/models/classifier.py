"""Train, save and apply a logistic regression model over named feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.sources.scratch import materialize

_NUM_HASHED_FEATURES = 4096
_REGULARIZATION = 0.01


def train_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_path: str
) -> None:
    """Train a classifier for the boolean column ``label_col``, and save it to the new directory ``model_path``.

    String features are treated as categorical, and unseen or null values are tolerated. One featureless example
    per class is added as a prior, so that single-class or empty training data still produces a model.
    """
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    labeled_df = examples.select(
        *feature_cols, col(label_col).cast("double").alias("label")
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        regParam=_REGULARIZATION, tol=1e-5, probabilityCol="_chances"
    )
    training_df = materialize(
        labeled_df.unionByName(prior, allowMissingColumns=True), "examples"
    )
    Pipeline(stages=[hasher, regression]).fit(training_df).save(model_path)


def with_probability(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Score ``df`` with the model at ``model_path``, adding the positive-class probability as ``output_col``."""
    scored_df = PipelineModel.load(model_path).transform(df)
    return scored_df.select(
        *df.columns, vector_to_array(col("_chances"))[1].alias(output_col)
    )

"""Linear models over hashed term features.

Input examples have ``terms`` (an array of strings), a nullable ``label`` and a ``training`` flag. A
model is fitted to the training rows and returns all other rows with ``held_out`` and ``prediction``.
Feature hashing fixes the model size, so no vocabulary is collected.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    Normalizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.learning import ConvergenceError
from reviewmart.sources.scratch import ScratchTable, save

_CATEGORICAL_FEATURE_WIDTH = 2**12


def _hash_features(examples: DataFrame, width: int) -> ScratchTable:
    """Hash terms into binary ``present`` vectors and materialize them for reuse in later passes."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="present", numFeatures=width, binary=True
    )
    return save(
        hashing_tf.transform(examples).drop("terms"), size=F.count_if("training")
    )


def _select_prediction_rows(examples: DataFrame) -> DataFrame:
    return (
        examples.filter("NOT training")
        .withColumn("held_out", F.isnotnull("label"))
        .drop("label")
    )


def regress(
    examples: DataFrame, *, width: int, penalty: float, max_steps: int = 1000
) -> DataFrame:
    """Predict with ridge regression. ``prediction`` is null if there are no training rows.

    Vectors are L2-normalized so that long texts do not dominate. ``penalty`` is relative to the
    summed error, so its effect shrinks as the data grows. An optional ``traits`` column holds
    categorical terms that are not normalized. Raises :class:`ConvergenceError` on non-convergence.
    """
    hashed = _hash_features(examples, width)
    features_df = Normalizer(inputCol="present", outputCol="features").transform(
        hashed.rows
    )
    if "traits" in examples.columns:
        with_categorical = HashingTF(
            inputCol="traits", outputCol="flags", numFeatures=_CATEGORICAL_FEATURE_WIDTH
        ).transform(features_df)
        assembler = VectorAssembler(inputCols=["scaled", "flags"], outputCol="features")
        features_df = assembler.transform(
            with_categorical.withColumnRenamed("features", "scaled")
        )
    if not hashed.totals["size"]:
        return _select_prediction_rows(features_df).withColumn(
            "prediction", F.lit(None).cast("double")
        )
    estimator = LinearRegression(
        regParam=penalty / hashed.totals["size"],
        standardization=False,
        solver="l-bfgs",
        maxIter=max_steps,
        tol=1e-3,
    )
    model = estimator.fit(features_df.filter("training"))
    if model.summary.totalIterations >= max_steps:
        raise ConvergenceError(
            f"the regression has not settled after {max_steps} steps"
        )
    return model.transform(_select_prediction_rows(features_df))


def classify(examples: DataFrame, *, width: int, smoothing: float) -> DataFrame:
    """Predict a low-cardinality string label. ``prediction`` is null if there are no training rows.

    Complement naive Bayes (Rennie et al., 2003) trains in one pass and is robust to class
    imbalance.
    """
    hashed = _hash_features(examples, width)
    if not hashed.totals["size"]:
        return _select_prediction_rows(hashed.rows).withColumn(
            "prediction", F.lit(None).cast("string")
        )
    train_df = hashed.rows.filter("training")
    label_indexer = StringIndexer(inputCol="label", outputCol="class").fit(train_df)
    estimator = NaiveBayes(
        featuresCol="present",
        labelCol="class",
        predictionCol="predicted_class",
        modelType="complement",
        smoothing=smoothing,
    )
    predictions = estimator.fit(label_indexer.transform(train_df)).transform(
        _select_prediction_rows(hashed.rows)
    )
    label_converter = IndexToString(
        inputCol="predicted_class", outputCol="prediction", labels=label_indexer.labels
    )
    return label_converter.transform(predictions)

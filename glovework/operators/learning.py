"""Spark ML training helpers with fallbacks for insufficient training data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from glovework.runtime import materialize, run_concurrently, make_scratch_path

# Clip each class's log odds against class 0 so that no predicted probability is exactly 0 or 1.
_SCORE_LIMIT = 16.0
_HASHED_FEATURES = 1 << 14


def fit_classifier(
    train_df: DataFrame, features: Sequence[Column], n_classes: int, penalty: float
) -> list[Column]:
    """Fit a logistic regression and return each class's probability as an expression over `features`.

    `train_df` has a `weight` and a `label` from 0 to `n_classes` - 1. If any class is missing, the smoothed
    class priors are returned instead. Scoring uses native arithmetic expressions, so it benefits from codegen.
    """
    vector = array_to_vector(array(*features).cast("array<double>"))
    train_df = materialize(train_df.select(vector.alias("features"), "label", "weight"))
    class_weights = _class_weights(train_df, n_classes)
    if not all(class_weights):
        return [
            lit((weight + 1) / (sum(class_weights) + n_classes))
            for weight in class_weights
        ]

    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=penalty, maxIter=50, tol=1e-4
    )
    model = estimator.fit(train_df)
    # Only differences between logits matter, so class 0 serves as the reference class.
    parameters = np.column_stack(
        [model.interceptVector.toArray(), model.coefficientMatrix.toArray()]
    )
    logits = [
        sum((coef * feature for coef, feature in zip(coefs, features)), lit(intercept))
        for intercept, *coefs in (parameters[1:] - parameters[0]).tolist()
    ]
    odds = [_odds(logit) for logit in logits]
    return [class_odds / sum(odds, lit(1.0)) for class_odds in (lit(1.0), *odds)]


def with_predicted_probability(
    df: DataFrame,
    output_col: str,
    train_df: DataFrame,
    features: Sequence[str],
    penalty: float,
) -> DataFrame:
    """Add `output_col`, the probability of label 1 from a logistic regression on numeric and string `features`.

    String values are feature-hashed, so none are dropped regardless of cardinality. Unseen and null values fall
    back to the baseline. `train_df` has the same format as in `fit_classifier`, with two classes.
    """
    class_weights = _class_weights(train_df, 2)
    if not all(class_weights):
        return df.withColumn(
            output_col, lit((class_weights[1] + 1) / (sum(class_weights) + 2))
        )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=50, tol=1e-4
    )
    model = _strip_training_summary(
        df.sparkSession, estimator.fit(hasher.transform(train_df))
    )
    scored = model.transform(hasher.transform(df))
    odds = _odds(vector_to_array(col("rawPrediction"))[1])
    return scored.select(*df.columns, (odds / (1 + odds)).alias(output_col))


def with_kmeans_cluster(
    df: DataFrame, columns: Sequence[str], n_clusters: int, n_init: int = 3
) -> DataFrame:
    """Add `cluster` using k-means on standardized `columns`, keeping the lowest-cost of `n_init` seeded runs."""
    df = materialize(df)
    stat_exprs = [struct(avg(name), stddev_pop(name)) for name in columns]
    stats = df.agg(*stat_exprs).first()
    if not any(stddev for _, stddev in stats):
        return df.withColumn("cluster", lit(0))
    scaled = [
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(columns, stats)
    ]
    features_df = df.withColumn("features", array_to_vector(array(*scaled)))
    fit_jobs = {
        f"seed {seed}": partial(
            KMeans(k=n_clusters, seed=seed, maxIter=50, predictionCol="cluster").fit,
            features_df,
        )
        for seed in range(n_init)
    }
    models = run_concurrently(df.sparkSession, fit_jobs).values()
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def _class_weights(train_df: DataFrame, n_classes: int) -> Sequence[float]:
    weights = [
        zeroifnull(F.sum(when(col("label") == label, col("weight"))))
        for label in range(n_classes)
    ]
    return train_df.agg(*weights).first()


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary, so that it can be sent to the executors.

    The summary references the session, which is not serializable once an `Observation` has been used in it.
    """
    model_path = make_scratch_path(spark, "model")
    model.write().session(spark).save(model_path)
    return LogisticRegressionModel.read().session(spark).load(model_path)


def _odds(logit: Column) -> Column:
    return exp(least(greatest(logit, lit(-_SCORE_LIMIT)), lit(_SCORE_LIMIT)))

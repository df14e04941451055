"""Late-departure classifiers: a decision tree, logistic regression and boosted trees.

All three are ``pyspark.ml`` estimators fitted on the written classification
set.  Each fit is a series of distributed aggregations (gradients or split
histograms) whose size depends on the number of features and bins, not on the
number of rows; only model parameters come back to the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.models import boosting
from tarmac.models.common import class1_probability, in_small_partitions, small_frame, with_vectors
from tarmac.operators.encoding import CLASSIFICATION_FEATURES

SEED = 43


def fit_logistic(
    train: DataFrame,
    reg_param: float = 0.0,
    elastic_net: float = 0.0,
    max_iter: int = 100,
    tol: float = 1e-10,
    label: str = "label",
) -> LogisticRegressionModel:
    """Binary logistic regression with intercept; penalties act on standardised coefficients.

    The tolerance is tight enough that the reported coefficients are the
    optimum to about 1e-8 (two or three more passes than Spark's default).
    """
    return LogisticRegression(
        featuresCol="features",
        labelCol=label,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        tol=tol,
        fitIntercept=True,
        standardization=True,
        family="binomial",
    ).fit(with_vectors(train).withColumn(label, F.col(label).cast("double")))


def logistic_estimator(label: str = "label") -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol=label, family="binomial")


def fit_tree(train: DataFrame, seed: int = SEED, label: str = "label", **params) -> DecisionTreeClassificationModel:
    """A classification tree: Gini impurity, depth at most 5, 32 bins by default."""
    settings = dict(maxDepth=5, maxBins=32, impurity="gini", minInstancesPerNode=1)
    settings.update(params)
    return DecisionTreeClassifier(featuresCol="features", labelCol=label, seed=seed, **settings).fit(
        with_vectors(in_small_partitions(train)).withColumn(label, F.col(label).cast("double"))
    )


def gbt_estimator(seed: int = SEED, label: str = "label", **params) -> GBTClassifier:
    """Boosted regression trees with logistic loss: 20 rounds, depth 5, 32 bins, step 0.1."""
    settings = dict(
        maxIter=20,
        maxDepth=5,
        maxBins=32,
        stepSize=0.1,
        lossType="logistic",
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        impurity="variance",
        cacheNodeIds=False,
        checkpointInterval=10,
    )
    settings.update(params)
    return GBTClassifier(featuresCol="features", labelCol=label, seed=seed, **settings)


def fit_gbt(train: DataFrame, seed: int = SEED, label: str = "label", **params) -> GBTClassificationModel:
    return boosting.Boosting(train, [gbt_estimator(seed, label, **params)], label).model()


def score(model, rows: DataFrame, keep: Sequence[str] = ("record_id", "label")) -> DataFrame:
    """``keep`` columns plus class-1 ``probability`` and ``prediction`` (1.0 when it exceeds 0.5)."""
    scored = model.transform(with_vectors(rows))
    p = class1_probability("probability")
    return scored.select(
        *keep, p.alias("probability"), F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction")
    )


def logistic_coefficients(model: LogisticRegressionModel, names: Sequence[str] = CLASSIFICATION_FEATURES) -> DataFrame:
    """One row per feature plus '(intercept)', in the units of the unscaled features."""
    rows = [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())]
    rows.append(("(intercept)", float(model.intercept)))
    return small_frame(model_session(), rows, "feature string, coefficient double")


def feature_importances(model, names: Sequence[str] = CLASSIFICATION_FEATURES) -> DataFrame:
    """Impurity-reduction importances (normalised per tree, then overall), ranked."""
    values = model.featureImportances.toArray()
    order = sorted(range(len(names)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(names[i], float(values[i]), rank[i]) for i in range(len(names))]
    return small_frame(model_session(), rows, "feature string, importance double, rank int")


def ensemble_summary(model: GBTClassificationModel) -> DataFrame:
    """One row per boosted tree: its weight, depth and node count."""
    rows = [
        (i, float(w), int(t.depth), int(t.numNodes))
        for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))
    ]
    return small_frame(model_session(), rows, "tree int, weight double, depth int, nodes int")


def model_session():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()

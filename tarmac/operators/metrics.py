"""Evaluation aggregates over scored tables.

A scored table has an observed ``label`` (0/1), a predicted class
``prediction`` and, for ranking metrics, a ``score`` where larger means more
likely class 1.  Class 1 is the positive class everywhere.  Every metric is a
DataFrame aggregate; ratios with a zero denominator are NULL rather than an
arbitrary number.

The exact ROC area is computed without ever putting all scores in one task:
rows are first reduced to one row per distinct score, the scores are cut into
ranges at approximate quantiles, and the running count of negatives is a
per-range window plus a small table of range offsets.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.running import running_totals


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs; absent pairs have no row."""
    return scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("count"))


def _is(col: str, value: float) -> Column:
    return F.col(col).cast("double") == value


def cell_aggregates(label: str = "label", prediction: str = "prediction") -> list:
    """The four confusion cells as aggregate expressions (zeros included)."""
    return [
        F.count_if(_is(label, 1.0) & _is(prediction, 1.0)).alias("tp"),
        F.count_if(_is(label, 0.0) & _is(prediction, 1.0)).alias("fp"),
        F.count_if(_is(label, 1.0) & _is(prediction, 0.0)).alias("fn"),
        F.count_if(_is(label, 0.0) & _is(prediction, 0.0)).alias("tn"),
    ]


def confusion_cells(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """``tp, fp, fn, tn`` in one row (per group of ``by``), from one aggregate."""
    aggs = cell_aggregates(label, prediction)
    return scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)


def accuracy_expr() -> Column:
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return F.try_divide((F.col("tp") + F.col("tn")).cast("double"), n)


def precision_expr() -> Column:
    return F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))


def recall_expr() -> Column:
    return F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))


def f1_expr() -> Column:
    """Harmonic mean of class-1 precision and recall, ``2tp / (2tp + fp + fn)``."""
    return F.try_divide((2 * F.col("tp")).cast("double"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def with_rates(cells: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to a table of confusion cells."""
    return cells.select(
        "*",
        accuracy_expr().alias("accuracy"),
        precision_expr().alias("precision"),
        recall_expr().alias("recall"),
        f1_expr().alias("f1"),
    )


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return confusion_cells(scored, label, prediction).select(accuracy_expr().alias("accuracy"))


def precision(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return confusion_cells(scored, label, prediction).select(precision_expr().alias("precision"))


def recall(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return confusion_cells(scored, label, prediction).select(recall_expr().alias("recall"))


def f1_positive(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return confusion_cells(scored, label, prediction).select(f1_expr().alias("f1"))


def rmse(scored: DataFrame, actual: str, prediction: str = "prediction") -> DataFrame:
    """Root mean squared error; NULL for an empty table."""
    err = F.col(prediction).cast("double") - F.col(actual).cast("double")
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def ranked_scores(
    scored: DataFrame,
    label: str = "label",
    score: str = "score",
    by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """One row per group of ``by`` and distinct score with class counts at and below it.

    Columns: ``by..., score, pos, neg, pos_below, neg_below`` where the ``_below``
    counts cover rows of the group with a strictly lower score.  No task ever
    holds a whole group (see :func:`running_totals`).
    """
    by = list(by)
    lab = F.col(label).cast("double")
    per_score = (
        scored.where(F.col(label).isNotNull() & F.col(score).isNotNull())
        .groupBy(*by, score)
        .agg(F.count_if(lab == 1.0).alias("pos"), F.count_if(lab == 0.0).alias("neg"))
    )
    ranked = running_totals(per_score, by, score, ["pos", "neg"], ranges)
    return ranked.withColumnsRenamed({"pos_before": "pos_below", "neg_before": "neg_below"})


def roc_auc(
    scored: DataFrame,
    label: str = "label",
    score: str = "score",
    by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Exact area under the ROC curve, tied scores counting one half.

    ``auc = sum over distinct scores of pos * (neg_below + neg / 2) / (P * N)``,
    per group of ``by``; NULL when a group lacks either class.  Work is spread
    over score ranges (see :func:`ranked_scores`), so neither a popular group
    nor a popular score lands in a single task.
    """
    by = list(by)
    ranked = ranked_scores(scored, label, score, by, ranges)
    wins = F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)
    aggs = [
        F.sum(wins.cast("double")).alias("_wins"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    ]
    totals = ranked.groupBy(*by).agg(*aggs) if by else ranked.agg(*aggs)
    auc = F.when(
        (F.col("_p") > 0) & (F.col("_n") > 0),
        F.col("_wins") / (F.col("_p").cast("double") * F.col("_n").cast("double")),
    )
    return totals.select(*by, auc.alias("auc"))


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score", ranges: int | None = None) -> DataFrame:
    """The exact ROC curve: one point per distinct score used as a threshold.

    A row is predicted positive when its score is at least ``threshold``;
    ``tpr`` and ``fpr`` are the shares of positives and negatives so predicted.
    NULL rates when a class is absent.
    """
    ranked = ranked_scores(scored, label, score, (), ranges)
    totals = ranked.agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    joined = one_row_join(ranked, totals)
    return joined.select(
        F.col(score).cast("double").alias("threshold"),
        F.try_divide((F.col("_p") - F.col("pos_below")).cast("double"), F.col("_p")).alias("tpr"),
        F.try_divide((F.col("_n") - F.col("neg_below")).cast("double"), F.col("_n")).alias("fpr"),
        (F.col("pos") + F.col("neg")).alias("rows"),
    )


def roc_auc_binned(scored: DataFrame, label: str = "label", score: str = "score", bins: int = 1000) -> DataFrame:
    """ROC area from at most ``bins`` score bins, Spark's evaluator default.

    Uses ``BinaryClassificationEvaluator``, whose curve is down-sampled to about
    ``bins`` points of equal row counts; NULL when a class is absent.
    """
    data = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull()).select(
        F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("rawPrediction")
    )
    counts = data.agg(F.count_if(F.col("label") == 1.0).alias("p"), F.count_if(F.col("label") == 0.0).alias("n")).first()
    value = None
    if counts["p"] and counts["n"]:
        value = BinaryClassificationEvaluator(
            rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=bins
        ).evaluate(data)
    schema = T.StructType([T.StructField("auc", T.DoubleType())])
    return scored.sparkSession.createDataFrame([(value,)], schema)


def one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Append the columns of the one-row table ``right`` to every row of ``left``.

    An equi-join on a constant with ``right`` broadcast: ``right`` has one row,
    so the output has exactly the rows of ``left``.
    """
    k = "__one"
    return left.withColumn(k, F.lit(1)).join(F.broadcast(right.withColumn(k, F.lit(1))), k).drop(k)


def classification_report(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", score: str = "score"
) -> DataFrame:
    """Confusion cells, accuracy, precision, recall, F1 and exact AUC in one row."""
    rates = with_rates(confusion_cells(scored, label, prediction))
    return one_row_join(rates, roc_auc(scored, label, score))

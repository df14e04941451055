"""Metric jobs over a scored flight table.

Metrics need a scored table: an observed label, a predicted class and a
ranking score.  These jobs evaluate a fixed, model-free scorer on the clean
rows -- score = departure hour / 24, predicted late when the flight leaves at
noon or later -- so that the metric code itself can be checked against plain
SQL.  The same operators evaluate real models elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import metrics
from tarmac.plans.preparation import CLEAN_ROWS_SQL, clean


def departure_scored(clean_rows: DataFrame) -> DataFrame:
    """Clean rows scored by departure hour: ``score = depart / 24``, ``prediction = depart >= 12``."""
    return clean_rows.select(
        "record_id",
        "carrier",
        "label",
        (F.col("depart") / 24.0).alias("score"),
        F.when(F.col("depart") >= 12.0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return departure_scored(clean(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per observed label and predicted class that occur."""
    return metrics.confusion_matrix(_scored(spark, data_dir))


def confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """True/false positives and negatives in one row, class 1 positive."""
    return metrics.confusion_cells(_scored(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(_scored(spark, data_dir))


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.precision(_scored(spark, data_dir))


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.recall(_scored(spark, data_dir))


def f1_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.f1_positive(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the departure-hour score, ties counting half."""
    return metrics.roc_auc(_scored(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the departure-hour score from at most 1000 score bins."""
    return metrics.roc_auc_binned(_scored(spark, data_dir))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of a fixed duration guess, ``40 + km / 13`` minutes, against the expected duration."""
    rows = clean(spark, data_dir).select(
        F.col("duration").alias("actual"), (F.lit(40.0) + F.col("km") / 13.0).alias("prediction")
    )
    return metrics.rmse(rows, "actual")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells, accuracy, precision, recall, F1 and exact AUC in one row."""
    return metrics.classification_report(_scored(spark, data_dir)).select(
        "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "auc"
    )


def metrics_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells, accuracy and exact AUC per carrier value as stored."""
    scored = _scored(spark, data_dir)
    cells = metrics.confusion_cells(scored, by=["carrier"]).withColumn(
        "rows", F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    )
    aucs = metrics.roc_auc(scored, by=["carrier"])
    return cells.join(aucs, "carrier", "left").select(
        "carrier", "rows", "tp", "fp", "fn", "tn", metrics.accuracy_expr().alias("accuracy"), "auc"
    )


# SQL stating the expected result of the stand-in scored rows and the metrics over them.
SCORED_SQL = CLEAN_ROWS_SQL + """,
scored AS (
  SELECT record_id, carrier, label, depart / 24.0 AS score,
         CASE WHEN depart >= 12 THEN 1.0 ELSE 0.0 END AS prediction
  FROM clean),
cells AS (
  SELECT count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 1) AS fp,
         count_if(label = 1 AND prediction = 0) AS fn, count_if(label = 0 AND prediction = 0) AS tn
  FROM scored),
per_score AS (
  SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM scored GROUP BY score),
ranked AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score),
auc AS (
  SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc
  FROM ranked)
"""

CONFUSION_MATRIX_SQL = SCORED_SQL + "SELECT label, prediction, count(*) AS count FROM scored GROUP BY 1, 2"
CONFUSION_CELLS_SQL = SCORED_SQL + "SELECT tp, fp, fn, tn FROM cells"
ACCURACY_SQL = SCORED_SQL + "SELECT CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy FROM cells"
PRECISION_SQL = SCORED_SQL + "SELECT CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision FROM cells"
RECALL_SQL = SCORED_SQL + "SELECT CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM cells"
F1_POSITIVE_SQL = SCORED_SQL + "SELECT CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1 FROM cells"
ROC_AUC_SQL = SCORED_SQL + "SELECT auc FROM auc"
RMSE_SQL = CLEAN_ROWS_SQL + "SELECT sqrt(avg(power(40 + km / 13.0 - duration, 2))) AS rmse FROM clean"
CLASSIFICATION_REPORT_SQL = SCORED_SQL + """
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1,
       auc
FROM cells, auc
"""
METRICS_BY_CARRIER_SQL = SCORED_SQL + """,
c AS (
  SELECT carrier, count(*) AS rows,
         count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 1) AS fp,
         count_if(label = 1 AND prediction = 0) AS fn, count_if(label = 0 AND prediction = 0) AS tn
  FROM scored GROUP BY carrier),
ps AS (SELECT carrier, score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM scored GROUP BY carrier, score),
rk AS (
  SELECT carrier, pos, neg,
         coalesce(sum(neg) OVER (PARTITION BY carrier ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM ps),
a AS (
  SELECT carrier, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                       THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc
  FROM rk GROUP BY carrier)
SELECT c.carrier, rows, tp, fp, fn, tn, (tp + tn) / rows AS accuracy, a.auc
FROM c JOIN a USING (carrier)
"""

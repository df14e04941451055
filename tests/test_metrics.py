"""Metric aggregates against hand-computed values and a brute-force ROC area."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tarmac.operators import metrics

# (label, score) pairs; prediction is 1 when the score exceeds 0.5.  The tie at
# 0.8 between a positive and a negative checks the half credit.
EXAMPLE = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (1, 0.4), (0, 0.3), (1, 0.2), (0, 0.1)]


@pytest.fixture()
def example(spark):
    df = spark.createDataFrame(EXAMPLE, "label int, score double")
    return df.withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))


def test_report_of_the_worked_example(example):
    r = metrics.classification_report(example).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (3, 1, 2, 2)
    assert r.accuracy == pytest.approx(0.625)
    assert r.precision == pytest.approx(0.75)
    assert r.recall == pytest.approx(0.6)
    assert r.f1 == pytest.approx(2 / 3)
    assert r.auc == pytest.approx(0.7)


def test_zero_denominators_give_null(spark):
    df = spark.createDataFrame([(1, 0.0), (0, 0.0)], "label int, prediction double")
    assert metrics.precision(df).first().precision is None
    assert metrics.recall(spark.createDataFrame([(0, 0.0)], "label int, prediction double")).first().recall is None
    empty = spark.createDataFrame([], "label int, prediction double")
    assert metrics.accuracy(empty).first().accuracy is None


def test_confusion_matrix_has_no_rows_for_absent_pairs(example):
    rows = {(r.label, r.prediction): r["count"] for r in metrics.confusion_matrix(example).collect()}
    assert rows == {(1, 1.0): 3, (0, 1.0): 1, (1, 0.0): 2, (0, 0.0): 2}


def brute_auc(pairs):
    pos = [s for l, s in pairs if l == 1]
    neg = [s for l, s in pairs if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("ranges", [1, 2, 5, 16])
def test_exact_auc_equals_pairwise_count_for_any_number_of_ranges(spark, ranges):
    rng = random.Random(ranges)
    rows = [(g, rng.randint(0, 1), float(rng.randint(0, 30))) for g in "abc" for _ in range(60)]
    rows += [("d", 1, 0.5), ("d", 1, 0.7)]  # a group with one class only
    df = spark.createDataFrame(rows, "g string, label int, score double")
    got = {r.g: r.auc for r in metrics.roc_auc(df, by=["g"], ranges=ranges).collect()}
    for g in "abcd":
        want = brute_auc([(l, s) for gg, l, s in rows if gg == g])
        assert (got[g] is None and want is None) or got[g] == pytest.approx(want, abs=1e-12)
    overall = metrics.roc_auc(df, ranges=ranges).first().auc
    assert overall == pytest.approx(brute_auc([(l, s) for _, l, s in rows]), abs=1e-12)


def test_auc_is_unchanged_by_a_monotone_score_transform(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), rng.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, "label int, score double")
    a = metrics.roc_auc(df).first().auc
    b = metrics.roc_auc(df.withColumn("score", F.exp(F.col("score") * 3))).first().auc
    assert a == pytest.approx(b, abs=1e-12)


def test_binned_auc_is_close_to_exact(spark):
    rng = random.Random(3)
    rows = [(int(rng.random() < 0.3 + 0.4 * s), s) for s in (rng.random() for _ in range(4000))]
    df = spark.createDataFrame(rows, "label int, score double")
    exact = metrics.roc_auc(df).first().auc
    binned = metrics.roc_auc_binned(df).first().auc
    assert abs(exact - binned) <= 0.005
    one_class = spark.createDataFrame([(1, 0.2), (1, 0.4)], "label int, score double")
    assert metrics.roc_auc_binned(one_class).first().auc is None


def test_rmse(spark):
    df = spark.createDataFrame([(10.0, 11.0), (20.0, 13.0)], "actual double, prediction double")
    assert metrics.rmse(df, "actual").first().rmse == pytest.approx(5.0)
    assert metrics.rmse(df.limit(0), "actual").first().rmse is None


def test_roc_curve_points_and_area(spark):
    rng = random.Random(4)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 20))) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, score double")
    curve = sorted(metrics.roc_curve(df, ranges=4).collect(), key=lambda r: -r.threshold)
    pos = sum(l for l, _ in rows)
    neg = len(rows) - pos
    for r in curve:
        assert r.tpr == pytest.approx(sum(1 for l, s in rows if l == 1 and s >= r.threshold) / pos)
        assert r.fpr == pytest.approx(sum(1 for l, s in rows if l == 0 and s >= r.threshold) / neg)
    xs = [0.0] + [r.fpr for r in curve]
    ys = [0.0] + [r.tpr for r in curve]
    area = sum((xs[i] - xs[i - 1]) * (ys[i] + ys[i - 1]) / 2 for i in range(1, len(xs)))
    assert area == pytest.approx(brute_auc(rows), abs=1e-12)

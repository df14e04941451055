"""Model fitting, search and persistence on small data."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tarmac.models import classifiers, common, least_squares


@pytest.fixture(scope="module")
def regression_rows(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        x = [rng.random() for _ in range(3)] + [1.0 if i % 4 == 0 else 0.0]
        y = 3.0 + 2.0 * x[0] - 1.0 * x[1] + 0.5 * x[3] + rng.gauss(0, 0.1)
        rows.append((i, y, x, "train"))
    return spark.createDataFrame(rows, "record_id long, target double, features array<double>, split string")


def test_classifiers_score_probabilities(spark):
    rng = random.Random(5)
    rows = [(i, int(x > 0.5), [x, rng.random()], "train") for i, x in enumerate(rng.random() for _ in range(300))]
    df = spark.createDataFrame(rows, "record_id long, label int, features array<double>, split string")
    for model in (classifiers.fit_logistic(df), classifiers.fit_tree(df), classifiers.fit_gbt(df, maxIter=3)):
        scored = classifiers.score(model, df).collect()
        assert all(0.0 <= r.probability <= 1.0 for r in scored)
        assert all(r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in scored)
    summary = classifiers.ensemble_summary(classifiers.fit_gbt(df, maxIter=3)).collect()
    assert [r.weight for r in summary] == [1.0, 0.1, 0.1]
    assert all(r.nodes % 2 == 1 for r in summary)


def one_hot_moments(carriers: int, origins: int, rows: int, seed: int) -> least_squares.Moments:
    """Moments of made-up flights with one indicator of each block and a distance."""
    r = np.random.default_rng(seed)
    carrier, origin, km = r.integers(0, carriers, rows), r.integers(0, origins, rows), r.normal(500, 100, rows)
    y = 0.1 * km + r.normal(size=carriers)[carrier] * 5 + r.normal(size=origins)[origin] + r.normal(size=rows)
    width = carriers + origins - 1  # the last level of each block has no slot
    slot = [np.where(carrier < carriers - 1, carrier, -1), np.where(origin < origins - 1, carriers - 1 + origin, -1), *(np.full(rows, width - 1 + i) for i in range(3))]
    value = [np.ones(rows), np.ones(rows), km, y, np.ones(rows)]
    m = np.zeros((width + 2, width + 2))
    for i, v in zip(slot, value):
        for j, w in zip(slot, value):
            both = (i >= 0) & (j >= 0)
            np.add.at(m, (i[both], j[both]), (v * w)[both])
    return least_squares.Moments(m)


@pytest.mark.parametrize("carriers,origins,penalty,mix,intercept", [
    (8, 30, 1.0, 1.0, True), (8, 30, 0.01, 0.5, False), (8, 30, 0.001, 1.0, True), (8, 30, 0.3, 0.0, True), (300, 700, 0.01, 0.5, True), (1500, 3500, 0.3, 1.0, True)
])
def test_penalised_fits_meet_the_conditions_of_the_optimum(carriers, origins, penalty, mix, intercept):
    m = one_hot_moments(carriers, origins, 30 * (carriers + origins), 4)
    w, b = least_squares.solve(m, penalty, mix, intercept)
    mean = m.products / m.rows
    deviation = np.sqrt(np.diag(mean)[:-1] - mean[:-1, -1] ** 2)
    s, s_y = deviation[:-1], deviation[-1]
    slope = (mean @ np.append(w, [-1.0, b]))[:-2] / s + penalty * (1 - mix) / s_y * s * w
    assert np.allclose(slope[w != 0], -penalty * mix * np.sign(w[w != 0]), atol=1e-8)
    assert np.all(np.abs(slope[w == 0]) <= penalty * mix + 1e-8)
    assert (b == 0.0) if not intercept else abs((mean @ np.append(w, [-1.0, b]))[-1]) < 1e-8


def test_moments_of_sparse_and_dense_rows_are_sums_of_products(spark, regression_rows):
    folds = least_squares.moments(regression_rows.selectExpr("*", "int(record_id % 3) as fold"), "target", by="fold")
    pdf = regression_rows.toPandas()
    x = np.column_stack([np.vstack(pdf.features.values), pdf.target.values, np.ones(len(pdf))])
    for k, m in folds.items():
        own = x[pdf.record_id % 3 == k]
        assert np.allclose(m.products, own.T @ own)
    mixed = [(1.0, Vectors.sparse(4, [1, 3], [2.0, 5.0])), (2.0, Vectors.dense([0.0, 1.0, 0.0, 3.0]))]
    m = least_squares.moments(spark.createDataFrame(mixed, ["target", "features"]), "target")[None].products
    assert m[1].tolist() == [0, 5, 0, 13, 4, 3] and m[3].tolist() == [0, 13, 0, 34, 11, 8]


def test_boosting_reads_few_rows_in_a_task_however_large_the_files(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    rows = spark.range(0, 1000, 1, 1).withColumnRenamed("id", "record_id")
    dealt = common.in_small_partitions(rows)
    sizes = [n for _, n in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 200

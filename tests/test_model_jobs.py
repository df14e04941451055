"""Model jobs on the smallest tables, checked against NumPy solutions, exact
round trips and the laws the jobs promise."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tarmac.plans import modelling, preparation
from tarmac.sources import tables


@pytest.fixture(scope="module")
def regression_set(spark, small_dir):
    return preparation.prepare_regression(spark, small_dir)


def _train_matrix(prepared):
    pdf = prepared.train().orderBy("record_id").toPandas()
    return np.vstack([v.toArray() for v in pdf.features]), pdf.target.values


def test_ols_equals_numpy_least_squares(spark, small_dir, regression_set):
    x, y = _train_matrix(regression_set)
    got = {r.position: r.coefficient for r in modelling.linear_ols_fit(spark, small_dir).collect()}
    constant = np.ptp(x, axis=0) == 0
    design = np.column_stack([x[:, ~constant], np.ones(len(y))])
    sol, *_ = np.linalg.lstsq(design, y, rcond=None)
    want = np.zeros(x.shape[1])
    want[~constant] = sol[:-1]
    coefs = np.array([got[i] for i in range(x.shape[1])])
    assert np.allclose(coefs, want, atol=1e-4, rtol=1e-6)
    assert got[-1] == pytest.approx(sol[-1], abs=1e-3)
    assert all(got[i] == 0.0 for i in np.flatnonzero(constant))


def test_lasso_report_and_sparsity_agree(spark, small_dir):
    lasso = {r.position: (r.coefficient, r.is_zero) for r in modelling.linear_lasso_fit(spark, small_dir).collect()}
    sparse = {r.position: (r.coefficient, r.is_zero) for r in modelling.coefficient_sparsity(spark, small_dir).collect()}
    assert -1 in lasso and -1 not in sparse
    assert {k: v for k, v in lasso.items() if k >= 0} == sparse
    assert any(z for _, z in sparse.values())


def test_ridge_shrinks_towards_zero(spark, small_dir):
    ols = {r.position: r.coefficient for r in modelling.linear_ols_fit(spark, small_dir).collect()}
    ridge = {r.position: r.coefficient for r in modelling.linear_ridge_fit(spark, small_dir).collect()}
    slots = [k for k in ols if k >= 0]
    assert sum(abs(ridge[k]) for k in slots) < sum(abs(ols[k]) for k in slots)


def test_compare_penalties_ridge_as_passed_equals_default(spark, small_dir):
    rows = {r.model: r for r in modelling.compare_penalties(spark, small_dir).collect()}
    assert rows["ridge"].test_rmse == pytest.approx(rows["default"].test_rmse, rel=1e-9)
    assert rows["lasso"].zero_coefficients > rows["default"].zero_coefficients


def test_logistic_coefficients_reproduce_scored_probabilities(spark, small_dir):
    coef = {r.feature: r.coefficient for r in modelling.logistic_fit(spark, small_dir).collect()}
    names = ["mon", "dom", "dow", "carrier_idx", "org_idx", "km", "depart", "duration"]
    scored = modelling.score_flights(spark, small_dir).collect()
    test = preparation.prepare_classification(spark, small_dir).test()
    feats = {r.record_id: r.features for r in test.collect()}
    for r in scored:
        z = coef["(intercept)"] + sum(coef[n] * v for n, v in zip(names, feats[r.record_id]))
        assert r.probability == pytest.approx(1 / (1 + math.exp(-z)), abs=1e-9)
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_tree_probabilities_come_from_at_most_32_leaves(spark, small_dir):
    rows = modelling.decision_tree_fit(spark, small_dir)
    assert rows.select("probability").distinct().count() <= 32


def test_boosting_reports(spark, small_dir):
    trees = modelling.ensemble_summary(spark, small_dir).orderBy("tree").collect()
    assert [t.tree for t in trees] == list(range(20))
    assert trees[0].weight == 1.0 and all(t.weight == 0.1 for t in trees[1:])
    assert all(t.nodes % 2 == 1 and 0 <= t.depth <= 5 for t in trees)
    imp = modelling.feature_importances(spark, small_dir).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert sorted(r.rank for r in imp) == list(range(1, 9))


def test_saved_model_scores_identically(spark, small_dir):
    rows = modelling.model_save_reload(spark, small_dir)
    assert rows.where(F.col("prediction_saved") != F.col("prediction_loaded")).count() == 0
    assert rows.count() == preparation.prepare_regression(spark, small_dir).test().count()


def test_cross_validated_folds_cover_training_rows(spark, small_dir):
    folds = modelling.cross_validated_metrics(spark, small_dir).collect()
    train = preparation.prepare_classification(spark, small_dir).train().count()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r.rows for r in folds) == train
    assert all(0.0 <= r.auc <= 1.0 for r in folds)


def test_published_search_is_reused_only_for_the_same_input(spark, small_dir, scratch_dir, monkeypatch):
    calls = []
    real = modelling._logistic_search

    def counting(prepared):
        calls.append(1)
        return real(prepared)

    monkeypatch.setattr(modelling, "_logistic_search", counting)
    monkeypatch.setattr(modelling, "LOGISTIC_GRID", {"maxIter": [10], "regParam": [0.01, 1.0], "elasticNetParam": [0.0]})
    first = sorted(modelling.grid_search_logistic(spark, small_dir).collect())
    second = sorted(modelling.grid_search_logistic(spark, small_dir).collect())
    assert first == second and len(first) == 2 and len(calls) == 1


def _coordinate_descent(z, yc, l1, l2, sweeps=5000):
    """Brute-force elastic-net solver on standardised inputs (test only)."""
    n, d = z.shape
    v = np.zeros(d)
    r = yc.copy()
    zz = (z * z).sum(0) / n
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(d):
            rho = z[:, j] @ r / n + zz[j] * v[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (zz[j] + l2)
            if new != v[j]:
                r -= z[:, j] * (new - v[j])
                biggest = max(biggest, abs(new - v[j]))
                v[j] = new
        if biggest < 1e-13:
            break
    return v


def test_lasso_matches_coordinate_descent(spark, small_dir, regression_set):
    x, y = _train_matrix(regression_set)
    constant = np.ptp(x, axis=0) == 0
    xs = x[:, ~constant]
    sd = xs.std(0)
    z = (xs - xs.mean(0)) / sd
    v = _coordinate_descent(z, y - y.mean(), 1.0, 0.0)
    want = np.zeros(x.shape[1])
    want[~constant] = v / sd
    got = {r.position: r for r in modelling.linear_lasso_fit(spark, small_dir).collect()}
    coefs = np.array([got[i].coefficient for i in range(x.shape[1])])
    assert np.allclose(coefs, want, atol=1e-4)
    assert [got[i].is_zero for i in range(x.shape[1])] == list(want == 0.0)


def test_training_set_is_published_once_per_input(spark, small_dir, scratch_dir):
    first = preparation.prepare_classification(spark, small_dir)
    second = preparation.prepare_classification(spark, small_dir)
    assert first.path == second.path
    own = preparation.prepare_classification(spark, small_dir, output_dir=scratch_dir + "/own")
    assert own.path != first.path
    assert sorted(own.table.collect()) == sorted(first.table.collect())


def test_metrics_by_month_add_up_to_the_test_set(spark, small_dir):
    rows = modelling.model_metrics_by_month(spark, small_dir).collect()
    test = preparation.prepare_classification(spark, small_dir).test().count()
    assert sum(r.test_rows for r in rows) == test
    assert all(1 <= r.mon <= 12 and r.rmse is not None and 0.0 <= r.accuracy <= 1.0 for r in rows)


def test_logistic_coefficients_match_newton(spark, small_dir):
    prepared = preparation.prepare_classification(spark, small_dir)
    pdf = prepared.train().toPandas()
    x = np.vstack([v.toArray() for v in pdf.features])
    y = pdf.label.values.astype(float)
    mu, sd = x.mean(0), x.std(0)
    z = np.column_stack([(x - mu) / sd, np.ones(len(y))])
    w = np.zeros(z.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z, z.T @ (p - y))
    want = list(w[:-1] / sd) + [w[-1] - float((w[:-1] / sd * mu).sum())]
    names = ["mon", "dom", "dow", "carrier_idx", "org_idx", "km", "depart", "duration", "(intercept)"]
    got = {r.feature: r.coefficient for r in modelling.logistic_fit(spark, small_dir).collect()}
    assert np.allclose([got[n] for n in names], want, atol=1e-6)


def test_ridge_matches_its_closed_form(spark, small_dir, regression_set):
    x, y = _train_matrix(regression_set)
    constant = np.ptp(x, axis=0) == 0
    xs = x[:, ~constant]
    mu, sd, n = xs.mean(0), xs.std(0), len(y)
    z = (xs - mu) / sd
    # (1/2n)|y - b - Zv|^2 + (1/(2 s_y)) |v|^2 in standardised units v = s_j w_j
    v = np.linalg.solve(z.T @ z / n + np.eye(z.shape[1]) / y.std(), z.T @ (y - y.mean()) / n)
    want = np.zeros(x.shape[1])
    want[~constant] = v / sd
    got = {r.position: r.coefficient for r in modelling.linear_ridge_fit(spark, small_dir).collect()}
    assert np.allclose([got[i] for i in range(x.shape[1])], want, atol=1e-6)


def test_depth_one_tree_picks_the_best_gini_threshold(spark):
    from tarmac.models import classifiers

    rng = np.random.default_rng(2)
    xs = rng.integers(0, 8, 400).astype(float)
    labels = (rng.random(400) < np.where(xs >= 5, 0.8, 0.3)).astype(int)
    df = spark.createDataFrame(
        [(i, int(l), [float(v)]) for i, (v, l) in enumerate(zip(xs, labels))], "record_id long, label int, features array<double>"
    )
    model = classifiers.fit_tree(df, maxDepth=1)

    def gini(part):
        if len(part) == 0:
            return 0.0
        p = part.mean()
        return 2 * p * (1 - p) * len(part)

    cands = sorted(set(xs))
    mids = [(a + b) / 2 for a, b in zip(cands, cands[1:])]
    best = min(mids, key=lambda t: gini(labels[xs <= t]) + gini(labels[xs > t]))
    left = df.where(F.element_at("features", 1) <= best)
    scored = classifiers.score(model, left).select("probability").distinct().collect()
    assert len(scored) == 1
    assert scored[0].probability == pytest.approx(labels[xs <= best].mean())

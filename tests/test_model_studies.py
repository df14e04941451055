"""Searches, studies and comparisons: which setting wins, and what every report promises.

The boosted-tree grid is reduced here; all rows of the smallest tables are used.
"""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.plans import modelling, preparation, updates


@pytest.fixture(scope="module", autouse=True)
def small_grid():
    with pytest.MonkeyPatch.context() as m:
        m.setattr(modelling, "GBT_GRID", {"maxDepth": [2, 5], "maxBins": [32], "maxIter": [3, 6], "stepSize": [0.1]})
        m.setattr(modelling, "LOGISTIC_GRID", {"maxIter": [10, 100], "regParam": [0.01, 1.0], "elasticNetParam": [0.0, 1.0]})
        yield


@pytest.fixture(scope="module")
def test_rows(spark, small_dir):
    return preparation.prepare_classification(spark, small_dir).test().count()


def test_linear_search_covers_the_grid_and_the_best_is_chosen(spark, small_dir):
    rows = modelling.grid_search_linear(spark, small_dir).collect()
    grid = set(itertools.product([550, 600, 650], [0.0, 0.001, 0.01], [0.0, 0.3, 0.5, 0.8, 1.0], [True, False]))
    assert len(rows) == 90 and {tuple(r)[:4] for r in rows} == grid
    tied = [r for r in rows if r.mean_rmse <= min(x.mean_rmse for x in rows) * (1 + 1e-6)]
    want = min(tied, key=lambda r: (r.reg_param, r.elastic_net, not r.fit_intercept, r.max_iter))
    best = modelling.select_best(spark, small_dir).first()
    assert tuple(best)[:5] == tuple(want)
    assert 0 < best.test_rmse < 2 * best.mean_rmse


def test_elastic_net_equals_coordinate_descent(spark, small_dir):
    pdf = preparation.prepare_regression(spark, small_dir).train().toPandas()
    x, y = np.vstack([v.toArray() for v in pdf.features]), pdf.target.to_numpy()
    s, n = x.std(axis=0), len(y)
    used = np.flatnonzero(s > 0)
    z = x[:, used] / s[used]
    gram, cross, ridge = z.T @ z / n, z.T @ y / n, 0.01 * 0.5 / y.std()
    u = np.zeros(len(used))
    for _ in range(20_000):
        before = u.copy()
        for j in range(len(used)):
            rest = cross[j] - gram[j] @ u + gram[j, j] * u[j]
            u[j] = np.sign(rest) * max(abs(rest) - 0.005, 0) / (gram[j, j] + ridge)
        if np.abs(u - before).max() < 1e-8:
            break
    want = np.zeros(x.shape[1])
    want[used] = u / s[used]
    got = {r.position: r.coefficient for r in modelling.linear_elastic_net_fit(spark, small_dir).collect()}
    assert got.pop(-1) == 0.0
    assert np.allclose([got[i] for i in range(len(want))], want, rtol=1e-3, atol=1e-3)


def test_searches_of_classifiers_differ_and_feed_the_studies(spark, small_dir):
    for search, study, keys in (
        (modelling.grid_search_logistic, modelling.logistic_study, ["max_iter", "reg_param", "elastic_net"]),
        (modelling.grid_search_gbt, modelling.gbt_study, ["max_depth", "max_bins", "max_iter", "step_size"]),
    ):
        rows = search(spark, small_dir).collect()
        assert len({round(r.mean_auc, 9) for r in rows}) > 1 and all(0 <= r.mean_auc <= 1 for r in rows)
        found = {r.variant: r for r in study(spark, small_dir).collect()}
        assert set(found) == {"default", "tuned"} and all(r.test_auc > 0.6 for r in found.values())
        chosen = [r for r in rows if all(r[k] == found["tuned"][k] for k in keys)]
        assert len(chosen) == 1 and chosen[0].mean_auc == max(r.mean_auc for r in rows)


def test_default_and_tuned_models_match_their_studies(spark, small_dir):
    both = {(r.model, r.variant): r.test_auc for r in modelling.default_vs_tuned(spark, small_dir).collect()}
    studies = {"logistic": modelling.logistic_study, "gbt": modelling.gbt_study}
    for model, study in studies.items():
        for r in study(spark, small_dir).collect():
            assert both.pop((model, r.variant)) == pytest.approx(r.test_auc, abs=1e-9)
    assert not both


def test_leaderboard_ranks_the_default_models(spark, small_dir, test_rows):
    rows = sorted(modelling.model_leaderboard(spark, small_dir).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == [1, 2, 3] and {r.model for r in rows} == {"decision_tree", "logistic", "gbt"}
    assert sorted((r.test_auc for r in rows), reverse=True) == [r.test_auc for r in rows]
    assert all(r.test_rows == test_rows and r.test_auc > 0.6 and 0.5 < r.accuracy <= 1 for r in rows)
    auc = {r.model: r.test_auc for r in rows}
    assert auc["gbt"] >= auc["decision_tree"] - 0.02


def test_boosted_probabilities_and_tree_report(spark, small_dir, test_rows):
    scored = modelling.gbt_fit(spark, small_dir)
    assert scored.count() == scored.select("record_id").distinct().count() == test_rows
    assert scored.where("probability not between 0 and 1 or prediction != int(probability > 0.5)").count() == 0
    r = modelling.decision_tree_study(spark, small_dir).first()
    assert r.tp + r.fp + r.fn + r.tn == r.test_rows == test_rows
    assert r.accuracy == (r.tp + r.tn) / test_rows and r.precision == r.tp / (r.tp + r.fp) and r.recall == r.tp / (r.tp + r.fn)
    assert r.f1 == pytest.approx(2 * r.tp / (2 * r.tp + r.fp + r.fn)) and r.auc > 0.6


def test_boosted_durations_beat_the_mean(spark, small_dir):
    rows = modelling.gbt_duration_regression(spark, small_dir)
    error, spread = rows.agg(F.avg(F.pow(F.col("prediction") - F.col("target"), 2)), F.var_pop("target")).first()
    assert rows.count() == preparation.prepare_regression(spark, small_dir).test().count()
    assert error < spread / 2


def test_curve_and_calibration_cover_all_test_rows(spark, small_dir, test_rows):
    curve = modelling.logistic_roc_curve(spark, small_dir).orderBy(F.desc("threshold")).collect()
    assert sum(r.rows for r in curve) == test_rows and (curve[-1].tpr, curve[-1].fpr) == (1.0, 1.0)
    assert all(a.tpr <= b.tpr and a.fpr <= b.fpr for a, b in itertools.pairwise(curve))
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in itertools.pairwise(curve)) + curve[0].fpr * curve[0].tpr / 2
    default = {r.variant: r.test_auc for r in modelling.logistic_study(spark, small_dir).collect()}["default"]
    assert area == pytest.approx(default, abs=1e-9)
    deciles = modelling.calibration_by_decile(spark, small_dir).orderBy("decile").collect()
    assert sum(r.rows for r in deciles) == test_rows
    assert [r.mean_probability for r in deciles] == sorted(r.mean_probability for r in deciles)


def test_retraining_uses_the_merged_delays(spark, small_dir):
    rows = updates.retrain_with_updates(spark, small_dir).collect()
    merged = updates.refreshed_rows(spark, small_dir)
    assert {r.feature for r in rows} == {"mon", "dom", "dow", "carrier_idx", "org_idx", "km", "depart", "duration", "(intercept)"}
    assert {r.train_rows + r.test_rows for r in rows} == {merged.count()}
    assert merged.count() > preparation.clean(spark, small_dir).count()

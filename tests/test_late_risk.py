"""The late-departure model that serves: promotion, and flights whose delay is unknown."""

from __future__ import annotations

import pytest

from tarmac.models import classifiers
from tarmac.models.late_risk import late_risk_pipeline
from tarmac.operators.encoding import fit_category_index
from tarmac.plans import late_risk, modelling, preparation
from tarmac.sources.models import load_promoted, promote, save_model

RECORDS = (
    "record_id long, mon int, dom int, dow int, carrier string, flight int, org string, mile int, depart double, "
    "duration int, delay int, recorded_at timestamp"
)


def test_promotion_chooses_the_version_that_is_loaded(spark, scratch_dir):
    index = lambda value: fit_category_index(spark.createDataFrame([(value, "ORD")], "carrier string, org string"))
    loaded = lambda: load_promoted(spark, scratch_dir).stages[0].labelsArray[0][0]
    first, second = (save_model(index(v), scratch_dir, overwrite=True) for v in ("EV", "DL"))
    with pytest.raises(FileNotFoundError):
        load_promoted(spark, scratch_dir)
    promote(spark, second)
    assert loaded() == "DL"
    promote(spark, first)
    assert loaded() == "EV"
    with pytest.raises(FileNotFoundError):
        promote(spark, scratch_dir + "/v000009")
    assert loaded() == "EV"


def test_retraining_promotes_the_same_model_on_every_run(spark, small_dir):
    first, again = (sorted(map(tuple, late_risk.retrain_and_promote(spark, small_dir).collect())) for _ in range(2))
    assert first == again and [r[0] for r in first] == ["current", "retrained"]
    assert first[0][1] == first[1][1] > 0
    chosen = [r for r in first if r[3]]
    assert len(chosen) == 1 and (chosen[0][0] == "retrained") == (first[1][2] >= first[0][2] - 0.01)
    serving = late_risk.serving_model(spark, small_dir)
    assert serving.stages[-1].coefficients.size == 8


def test_unreported_flights_are_scored_only_where_the_model_knows_them(spark, small_dir):
    model = late_risk.current_model(spark, small_dir)
    carrier, org = (labels[0] for labels in model.stages[0].labelsArray)
    good = (4, 5, 1, carrier, 7, org, 300, 9.5, 60, None, None)
    changed = lambda **v: tuple(v.get(n.split()[0], x) for n, x in zip(RECORDS.split(", ")[1:], good))
    rows = [(1, *good), (1, *good), (2, *changed(carrier=None)), (3, *changed(depart=float("nan"))), (4, *changed(depart=24.5)), (5, *changed(org="?"))]
    rows += [(6, *changed(depart=24.0)), (7, *changed(delay=3)), (8, *changed(mile=None)), (9, *changed(carrier=carrier.lower() + " "))]
    reports = [(1, 1, 10, 20), (2, 1, 11, 3), (3, 2, 10, 15), (4, 5, 10, None), (5, 99, 10, 5)]
    reports = spark.createDataFrame(reports, "update_id long, record_id long, at long, delay int").selectExpr("*", "timestamp_seconds(at) as reported_at")
    got = {r[0]: tuple(r)[1:] for r in late_risk.predict_unreported(model, spark.createDataFrame(rows, RECORDS), reports).collect()}
    assert {i: g[0] for i, g in got.items()} == {
        1: "scored", 2: "invalid", 3: "invalid", 4: "invalid", 5: "unseen_category", 6: "scored", 8: "invalid", 9: "unseen_category"
    }
    assert all((g[1] is not None) == (g[0] == "scored") for g in got.values())
    assert (got[1][2], got[2][2], got[5][2], got[6][2]) == (0, 1, None, None)


def test_the_pipeline_scores_like_the_prepared_set(spark, small_dir):
    prepared = preparation.prepare_classification(spark, small_dir)
    model = classifiers.fit_logistic(prepared.train())
    want = {r["record_id"]: r["probability"] for r in modelling.score_flights(spark, small_dir).collect()}
    flights = preparation.clean(spark, small_dir).join(prepared.test().select("record_id"), "record_id", "left_semi")
    got = {r["record_id"]: r["probability"] for r in late_risk.late_risk(late_risk_pipeline(prepared.indexer, model), flights).collect()}
    assert got == pytest.approx(want, abs=1e-9)


def test_feed_validation_reports_test_rows_and_feed(spark, small_dir):
    rows = {r["source"]: r for r in late_risk.validate_on_feed(spark, small_dir).collect()}
    assert rows["records"]["scored_rows"] == preparation.prepare_classification(spark, small_dir).test().count()
    assert rows["records"]["unseen_rows"] == 0 and rows["feed"]["scored_rows"] > 0
    assert 0.5 < rows["feed"]["auc"] < 1

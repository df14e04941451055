"""Model jobs: fit, score, compare, tune and persist the flight-delay models.

Classification jobs answer "will this flight leave 15 or more minutes late?"
from the eight-slot classification set; regression jobs answer "how long is
this flight?" from the one-hot regression set, with the duration as target
only (never as an input).  Every job reads the training set published for the
current version of its input (written once, see
:func:`tarmac.plans.preparation.prepare_classification`), so fits read a plain
Parquet scan rather than re-running the preparation, and the iterative
learners carry no long lineage.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import workspace
from tarmac.models import boosting, classifiers, least_squares, logistic, regressors, selection
from tarmac.models.common import in_small_partitions, small_frame, with_vectors
from tarmac.operators import encoding, metrics
from tarmac.operators.splitting import with_folds
from tarmac.plans import preparation
from tarmac.sources import tables, versioned
from tarmac.sources.models import load_model, model_exists, refuse_existing, save_model

# Search spaces of the three tuned models.
LINEAR_GRID = {
    "maxIter": [550, 600, 650],
    "regParam": [0.0, 0.001, 0.01],
    "elasticNetParam": [0.0, 0.3, 0.5, 0.8, 1.0],
    "fitIntercept": [True, False],
}
LOGISTIC_GRID = {
    "maxIter": [10, 50, 100],
    "regParam": [0.01, 0.1, 1.0],
    "elasticNetParam": [0.0, 0.5, 1.0],
}
# Boosting fits regression trees, so only the variance impurity applies.
GBT_GRID = {
    "maxDepth": [5, 7],
    "maxBins": [32, 64, 128],
    "maxIter": [20, 50],
    "stepSize": [0.01, 0.1],
}

# Part of the key of published search results; change it when the search method changes.
SEARCH_VERSION = "cv-keyed-folds-1"

LINEAR_COLUMNS = [
    ("maxIter", "max_iter", "int"),
    ("regParam", "reg_param", "double"),
    ("elasticNetParam", "elastic_net", "double"),
    ("fitIntercept", "fit_intercept", "boolean"),
]
LOGISTIC_COLUMNS = [
    ("maxIter", "max_iter", "int"),
    ("regParam", "reg_param", "double"),
    ("elasticNetParam", "elastic_net", "double"),
]
GBT_COLUMNS = [
    ("maxDepth", "max_depth", "int"),
    ("maxBins", "max_bins", "int"),
    ("maxIter", "max_iter", "int"),
    ("stepSize", "step_size", "double"),
]


# ---------------------------------------------------------------- classification fits


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of unpenalised logistic regression on the eight classification inputs."""
    prepared = preparation.prepare_classification(spark, data_dir)
    return classifiers.logistic_coefficients(classifiers.fit_logistic(prepared.train()))


def score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and predicted class of the default logistic model for every test row."""
    prepared = preparation.prepare_classification(spark, data_dir)
    model = classifiers.fit_logistic(prepared.train())
    return classifiers.score(model, prepared.test()).select("record_id", "label", "probability", "prediction")


def decision_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row probabilities and classes of a default classification tree."""
    prepared = preparation.prepare_classification(spark, data_dir)
    model = classifiers.fit_tree(prepared.train())
    return classifiers.score(model, prepared.test(), keep=["record_id"])


def default_gbt(spark: SparkSession, data_dir: str, prepared=None):
    """The default boosted model for the current input, fitted once and then loaded.

    Several jobs report on the same default fit (test scores, importances, the
    tree list, the leaderboard, the studies); the model is published next to the
    training set's key so the 20 boosting rounds run once per input version.
    """
    key = workspace.input_tag(
        workspace.data_fingerprint(spark, tables.table_path(data_dir, "flight_records")), workspace.code_version()
    )
    folder = workspace.job_folder(spark, "models", "default_gbt", key)
    if model_exists(spark, folder):
        return load_model(folder).stages[-1]
    prepared = prepared or preparation.prepare_classification(spark, data_dir)
    model = classifiers.fit_gbt(prepared.train())
    try:
        save_model(model, folder)
    except FileExistsError:
        pass
    return model


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row probabilities and classes of default gradient-boosted trees."""
    prepared = preparation.prepare_classification(spark, data_dir)
    model = default_gbt(spark, data_dir, prepared)
    return classifiers.score(model, prepared.test(), keep=["record_id"])


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight classification inputs ranked by their share of impurity reduction in boosting."""
    return classifiers.feature_importances(default_gbt(spark, data_dir))


def ensemble_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trees of a default boosted fit with their weights, depths and node counts."""
    return classifiers.ensemble_summary(default_gbt(spark, data_dir))


def _test_report(model, test: DataFrame, name: str | None = None) -> DataFrame:
    """test_rows, test_auc and accuracy of a classifier on the test rows."""
    scored = classifiers.score(model, test)
    cells = metrics.confusion_cells(scored).select(
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("test_rows"),
        metrics.accuracy_expr().alias("accuracy"),
    )
    auc = metrics.roc_auc(scored, score="probability").withColumnRenamed("auc", "test_auc")
    report = metrics.one_row_join(cells, auc)
    return report.withColumn("model", F.lit(name)) if name else report


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default tree, logistic regression and boosted trees ranked by test AUC on one split."""
    prepared = preparation.prepare_classification(spark, data_dir)
    train = in_small_partitions(prepared.train()).persist()
    models = {
        "decision_tree": classifiers.fit_tree(train),
        "logistic": classifiers.fit_logistic(train),
        "gbt": default_gbt(spark, data_dir, prepared),
    }
    train.unpersist()
    reports = [_test_report(m, prepared.test(), name) for name, m in models.items()]
    board = reports[0].unionByName(reports[1]).unionByName(reports[2])
    # Three rows: ranking them needs no partitioning.
    rank = F.rank().over(Window.orderBy(F.desc("test_auc")))
    return board.select("model", "test_rows", "test_auc", "accuracy", rank.cast("int").alias("rank"))


def decision_tree_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tree's test confusion cells, accuracy, precision, recall, F1 and AUC.

    The confusion matrix (label, prediction, count) is written as a table.
    """
    prepared = preparation.prepare_classification(spark, data_dir)
    model = classifiers.fit_tree(prepared.train())
    scored = classifiers.score(model, prepared.test())
    metrics.confusion_matrix(scored).write.parquet(workspace.run_folder(spark, "decision_tree_study") + "/confusion_matrix")
    cells = metrics.with_rates(metrics.confusion_cells(scored)).withColumn(
        "test_rows", F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    )
    report = metrics.one_row_join(cells, metrics.roc_auc(scored, score="probability"))
    return report.select("test_rows", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "auc")


def cross_validated_metrics(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Per-fold AUC and accuracy of default logistic regression over keyed folds of the training rows.

    Each fold's model is fitted on the other folds and scored on its own; only
    the three numbers per fold come back to the driver.
    """
    prepared = preparation.prepare_classification(spark, data_dir)
    data = with_folds(prepared.train(), folds).persist()
    rows = []
    try:
        for f in range(folds):
            model = classifiers.fit_logistic(data.where(F.col("fold") != f))
            held = classifiers.score(model, data.where(F.col("fold") == f))
            cells = metrics.confusion_cells(held).select(
                (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"),
                metrics.accuracy_expr().alias("accuracy"),
            )
            r = metrics.one_row_join(cells, metrics.roc_auc(held, score="probability")).first()
            rows.append((f, r["rows"], r["auc"], r["accuracy"]))
    finally:
        data.unpersist()
    return small_frame(spark, rows, "fold int, rows bigint, auc double, accuracy double")


# ---------------------------------------------------------------- regression fits


def _linear_report(spark: SparkSession, data_dir: str, with_zero_flag: bool, with_intercept: bool, **params) -> DataFrame:
    prepared = preparation.prepare_regression(spark, data_dir)
    model = regressors.fit_linear(prepared.train(), **params)
    names = regressors.regression_feature_names(prepared.encoders)
    return regressors.linear_coefficients(model, names, with_zero_flag=with_zero_flag, with_intercept=with_intercept)


def linear_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients for duration on the one-hot inputs, with the intercept."""
    return _linear_report(spark, data_dir, False, True)


def linear_lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1-penalised (penalty 1) duration coefficients and which of them vanish."""
    return _linear_report(spark, data_dir, True, True, reg_param=1.0, elastic_net=1.0)


def linear_ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-penalised (penalty 1) duration coefficients."""
    return _linear_report(spark, data_dir, False, True, reg_param=1.0, elastic_net=0.0)


def linear_elastic_net_fit(
    spark: SparkSession, data_dir: str, reg_param: float = 0.01, elastic_net: float = 0.5, fit_intercept: bool = False
) -> DataFrame:
    """Mixed L1/L2 penalised duration coefficients for one point of the search grid."""
    return _linear_report(
        spark, data_dir, False, True, reg_param=reg_param, elastic_net=elastic_net, fit_intercept=fit_intercept
    )


def coefficient_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lasso coefficient for duration with a flag for the discarded (exactly zero) ones."""
    return _linear_report(spark, data_dir, True, False, reg_param=1.0, elastic_net=1.0)


PENALTY_VARIANTS = (
    ("default", 0.0, 0.0),
    ("lasso", 1.0, 1.0),
    # This comparison's 'ridge' row is fitted without a penalty, so it equals 'default';
    # linear_ridge_fit reports the penalised ridge.
    ("ridge", 0.0, 0.0),
)


def _penalty_rows(prepared, variants=PENALTY_VARIANTS) -> list[tuple]:
    # One pass serves all fits and their test errors.
    sums = least_squares.moments(prepared.table, "target", by="split")
    rows = []
    for name, reg, alpha in variants:
        weights, intercept = least_squares.solve(sums["train"], reg, alpha)
        test_rmse = sums["test"].rmse(weights, intercept) if "test" in sums else None
        rows.append((name, reg, alpha, True, test_rmse, int((weights == 0).sum())))
    return rows


def _vectors(df: DataFrame) -> DataFrame:
    return with_vectors(df)


def compare_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and discarded-feature count of ordinary, lasso and ridge duration models."""
    prepared = preparation.prepare_regression(spark, data_dir)
    rows = [(n, r, a, rm, z) for n, r, a, _, rm, z in _penalty_rows(prepared)]
    return small_frame(
        spark, rows, "model string, reg_param double, elastic_net double, test_rmse double, zero_coefficients int"
    )


def gbt_duration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted regression trees for expected duration on the one-hot inputs; test-row predictions.

    Returns ``record_id, target, prediction`` for every test row.
    """
    prepared = preparation.prepare_regression(spark, data_dir)
    model = boosting.Boosting(prepared.train(), [regressors.gbt_regressor()], "target").model()
    scored = model.transform(_vectors(prepared.test())).select("record_id", "target", "prediction")
    return scored


# ---------------------------------------------------------------- searches


def _remembered_search(spark, data_dir, name, grid, columns, metric, compute) -> selection.SearchResult:
    """Run a parameter search once per input version and reuse its published result.

    Searches are the most expensive jobs here; the candidates table is published
    under a key made of the input files' metadata, the grid and the search
    name, so jobs that need the same search (the study, the tuned comparison,
    the winner selection) share one run, and a changed input starts a new one.
    """
    key = workspace.input_tag(
        workspace.data_fingerprint(spark, tables.table_path(data_dir, "flight_records")),
        name,
        repr(sorted(grid.items())),
        SEARCH_VERSION,
        workspace.code_version(),
    )
    folder = workspace.job_folder(spark, "searches", name, key)
    published = versioned.read_version(spark, folder)
    if published is not None:
        rows = published.collect()
        points = [{p: r[c] for p, c, _ in columns} for r in rows]
        return selection.SearchResult(points, [r[metric] for r in rows], metric)
    result = compute()
    versioned.write_version(result.frame(spark, columns, metric), folder, 1)
    return result


def _linear_search(prepared) -> selection.SearchResult:
    """All settings over all folds from one pass over the training rows."""
    folds = least_squares.moments(with_folds(prepared.train(), 5), "target", by="fold")
    points = selection.expand_grid(LINEAR_GRID)
    return selection.SearchResult(points, least_squares.search(folds, points), "rmse")


def _logistic_search(prepared) -> selection.SearchResult:
    """All settings over all folds from a few passes over the training rows."""
    points = selection.expand_grid(LOGISTIC_GRID)
    selection.bind_grid(classifiers.logistic_estimator(), points)
    return selection.SearchResult(points, logistic.search(with_folds(prepared.train(), 5), points), "areaUnderROC")


def _gbt_search(prepared) -> selection.SearchResult:
    return selection.cross_validate_boosting(
        prepared.train(),
        classifiers.gbt_estimator,
        GBT_GRID,
        folds=3,
        label="label",
    )


def linear_search(spark: SparkSession, data_dir: str, prepared=None) -> selection.SearchResult:
    def compute():
        return _linear_search(prepared or preparation.prepare_regression(spark, data_dir))

    return _remembered_search(spark, data_dir, "linear", LINEAR_GRID, LINEAR_COLUMNS, "mean_rmse", compute)


def logistic_search(spark: SparkSession, data_dir: str, prepared=None) -> selection.SearchResult:
    def compute():
        return _logistic_search(prepared or preparation.prepare_classification(spark, data_dir))

    return _remembered_search(spark, data_dir, "logistic", LOGISTIC_GRID, LOGISTIC_COLUMNS, "mean_auc", compute)


def gbt_search(spark: SparkSession, data_dir: str, prepared=None) -> selection.SearchResult:
    def compute():
        return _gbt_search(prepared or preparation.prepare_classification(spark, data_dir))

    return _remembered_search(spark, data_dir, "gbt", GBT_GRID, GBT_COLUMNS, "mean_auc", compute)


def grid_search_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 5-fold RMSE of all 90 elastic-net settings for duration."""
    return linear_search(spark, data_dir).frame(spark, LINEAR_COLUMNS, "mean_rmse")


def grid_search_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 5-fold AUC of all 27 penalised logistic settings."""
    return logistic_search(spark, data_dir).frame(spark, LOGISTIC_COLUMNS, "mean_auc")


def grid_search_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold AUC of 24 boosted-tree settings."""
    return gbt_search(spark, data_dir).frame(spark, GBT_COLUMNS, "mean_auc")


def _best_linear(result: selection.SearchResult, order) -> dict:
    i = selection.pick_best(result.grid, result.metrics, higher_is_better=False, order=order, rel_tol=1e-6)
    return dict(result.grid[i], mean_rmse=result.metrics[i])


SELECT_BEST_ORDER = [("regParam", True), ("elasticNetParam", True), ("fitIntercept", True), ("maxIter", True)]
STUDY_ORDER = [("regParam", True), ("elasticNetParam", True), ("maxIter", True), ("fitIntercept", True)]


def _refit_linear(prepared, best: dict):
    return regressors.fit_linear(
        prepared.train(),
        reg_param=best["regParam"],
        elastic_net=best["elasticNetParam"],
        fit_intercept=best["fitIntercept"],
    )


def _test_rmse(model, prepared) -> float:
    return metrics.rmse(model.transform(prepared.test()), "target").first()["rmse"]


def select_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best linear setting, refitted on all training rows, with its test RMSE."""
    prepared = preparation.prepare_regression(spark, data_dir)
    best = _best_linear(linear_search(spark, data_dir, prepared), SELECT_BEST_ORDER)
    model = _refit_linear(prepared, best)
    row = (
        int(best["maxIter"]), float(best["regParam"]), float(best["elasticNetParam"]), bool(best["fitIntercept"]),
        float(best["mean_rmse"]), _test_rmse(model, prepared), regressors.zero_coefficients(model),
    )
    return small_frame(
        spark,
        [row],
        "max_iter int, reg_param double, elastic_net double, fit_intercept boolean, mean_rmse double, "
        "test_rmse double, zero_coefficients int",
    )


def _tuned_logistic(spark, data_dir, prepared):
    result = logistic_search(spark, data_dir, prepared)
    i = selection.pick_best(
        result.grid, result.metrics, True, [("regParam", True), ("elasticNetParam", True), ("maxIter", False)]
    )
    best = result.grid[i]
    model = classifiers.fit_logistic(
        prepared.train(), reg_param=best["regParam"], elastic_net=best["elasticNetParam"], max_iter=best["maxIter"]
    )
    return best, model, result


def _tuned_gbt(spark, data_dir, prepared):
    result = gbt_search(spark, data_dir, prepared)
    i = selection.pick_best(result.grid, result.metrics, True, [("maxIter", True), ("maxDepth", True), ("maxBins", True), ("stepSize", False)])
    best = result.grid[i]
    model = classifiers.fit_gbt(prepared.train(), **best)
    return best, model, result


def _auc(model, test: DataFrame) -> float:
    return metrics.roc_auc(classifiers.score(model, test), score="probability").first()["auc"]


def logistic_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default against tuned logistic regression by test AUC; all candidates are written."""
    prepared = preparation.prepare_classification(spark, data_dir)
    default = classifiers.fit_logistic(prepared.train())
    best, tuned, result = _tuned_logistic(spark, data_dir, prepared)
    result.frame(spark, LOGISTIC_COLUMNS, "mean_auc").write.parquet(workspace.run_folder(spark, "logistic_study") + "/candidates")
    rows = [
        ("default", 100, 0.0, 0.0, _auc(default, prepared.test())),
        ("tuned", int(best["maxIter"]), float(best["regParam"]), float(best["elasticNetParam"]), _auc(tuned, prepared.test())),
    ]
    return small_frame(spark, rows, "variant string, max_iter int, reg_param double, elastic_net double, test_auc double")


def gbt_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default against tuned boosted trees by test AUC; candidates and importances are written."""
    prepared = preparation.prepare_classification(spark, data_dir)
    default = default_gbt(spark, data_dir, prepared)
    best, tuned, result = _tuned_gbt(spark, data_dir, prepared)
    folder = workspace.run_folder(spark, "gbt_study")
    result.frame(spark, GBT_COLUMNS, "mean_auc").write.parquet(folder + "/candidates")
    classifiers.feature_importances(default).withColumn("variant", F.lit("default")).unionByName(
        classifiers.feature_importances(tuned).withColumn("variant", F.lit("tuned"))
    ).write.parquet(folder + "/feature_importances")
    rows = [
        ("default", 5, 32, 20, 0.1, _auc(default, prepared.test())),
        ("tuned", int(best["maxDepth"]), int(best["maxBins"]), int(best["maxIter"]), float(best["stepSize"]),
         _auc(tuned, prepared.test())),
    ]
    return small_frame(
        spark, rows, "variant string, max_depth int, max_bins int, max_iter int, step_size double, test_auc double"
    )


def default_vs_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of default and tuned logistic and boosted-tree classifiers side by side."""
    prepared = preparation.prepare_classification(spark, data_dir)
    test = prepared.test()
    _, tuned_lr, _ = _tuned_logistic(spark, data_dir, prepared)
    _, tuned_gbt, _ = _tuned_gbt(spark, data_dir, prepared)
    rows = [
        ("logistic", "default", _auc(classifiers.fit_logistic(prepared.train()), test)),
        ("logistic", "tuned", _auc(tuned_lr, test)),
        ("gbt", "default", _auc(default_gbt(spark, data_dir, prepared), test)),
        ("gbt", "tuned", _auc(tuned_gbt, test)),
    ]
    return small_frame(spark, rows, "model string, variant string, test_auc double")


# ---------------------------------------------------------------- persisted duration model


def duration_pipeline(encoders: PipelineModel, fit: regressors.LinearFit) -> PipelineModel:
    """Encoders, the regression assembler and a fitted linear model as one scoring pipeline.

    It takes clean rows (raw ``carrier``, ``org``, ``km``...) and adds ``prediction``.
    """
    return PipelineModel(stages=[*encoders.stages, encoding.regression_assembler("features"), *fit.stages])


def model_registry(spark: SparkSession, data_dir: str) -> str:
    """Folder of the duration model published for ``data_dir``; new records do not change it."""
    return workspace.job_folder(spark, "models", "duration", workspace.input_tag(tables.table_path(data_dir, "flight_records")))


def linear_study(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Ordinary, lasso, ridge and tuned elastic-net duration models by test RMSE.

    All 90 candidates are written with their mean fold RMSE.  The tuned model is
    saved with its encoders to ``model_dir``; an existing model there is only
    replaced (by a newer version) when ``overwrite`` is true.  Without a
    ``model_dir`` the model stays in the folder of this run; to publish it for the
    scoring jobs pass :func:`model_registry`.
    """
    folder = workspace.run_folder(spark, "linear_study")
    model_dir = model_dir or folder + "/model"
    refuse_existing(spark, model_dir, overwrite)
    prepared = preparation.prepare_regression(spark, data_dir)
    rows = _penalty_rows(prepared)
    result = linear_search(spark, data_dir, prepared)
    result.frame(spark, LINEAR_COLUMNS, "mean_rmse").write.parquet(folder + "/candidates")
    best = _best_linear(result, STUDY_ORDER)
    tuned = _refit_linear(prepared, best)
    save_model(duration_pipeline(prepared.encoders, tuned), model_dir, overwrite=overwrite)
    rows.append(
        ("tuned", float(best["regParam"]), float(best["elasticNetParam"]), bool(best["fitIntercept"]),
         _test_rmse(tuned, prepared), regressors.zero_coefficients(tuned))
    )
    return small_frame(
        spark,
        [(n, r, a, i, rm, z) for n, r, a, i, rm, z in rows],
        "variant string, reg_param double, elastic_net double, fit_intercept boolean, test_rmse double, "
        "zero_coefficients int",
    )


def model_save_reload(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the least-squares duration model with its encoders, load it back, score both ways."""
    prepared = preparation.prepare_regression(spark, data_dir)
    model = regressors.fit_linear(prepared.train())
    pipeline = duration_pipeline(prepared.encoders, model)
    model_dir = model_dir or workspace.run_folder(spark, "model_save_reload") + "/model"
    save_model(pipeline, model_dir)
    loaded = load_model(model_dir)
    test_ids = prepared.test().select("record_id")
    rows = preparation.clean(spark, data_dir).join(test_ids, "record_id", "left_semi")
    saved = pipeline.transform(rows).select("record_id", F.col("prediction").alias("prediction_saved"))
    again = loaded.transform(rows).select("record_id", F.col("prediction").alias("prediction_loaded"))
    return saved.join(again, "record_id")


# ---------------------------------------------------------------- model diagnostics


def logistic_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact ROC curve of the default logistic model on the test rows.

    One point per distinct class-1 probability used as a threshold:
    ``threshold, tpr, fpr, rows``.  It is the curve whose area the studies report.
    """
    prepared = preparation.prepare_classification(spark, data_dir)
    scored = classifiers.score(classifiers.fit_logistic(prepared.train()), prepared.test())
    return metrics.roc_curve(scored, score="probability")


def calibration_by_decile(spark: SparkSession, data_dir: str, buckets: int = 10) -> DataFrame:
    """Predicted against observed late share per probability decile of the default logistic model.

    Test rows are cut into ``buckets`` groups of about equal size by predicted
    class-1 probability (approximate quantiles); each row of the result gives
    the group's rows, mean predicted probability and observed share of late
    departures.  A well-calibrated model has the two shares close in every group.
    """
    prepared = preparation.prepare_classification(spark, data_dir)
    scored = classifiers.score(classifiers.fit_logistic(prepared.train()), prepared.test())
    cutter = QuantileDiscretizer(
        numBuckets=buckets, inputCol="probability", outputCol="decile", relativeError=1e-4, handleInvalid="keep"
    ).fit(scored)
    return (
        cutter.transform(scored)
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("probability").alias("mean_probability"),
            F.avg(F.col("label").cast("double")).alias("late_share"),
        )
        .select(F.col("decile").cast("int").alias("decile"), "rows", "mean_probability", "late_share")
    )


def model_metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test quality of the default models per month of the flight, to see where they fail.

    One row per month present among test rows: ``test_rows``, the logistic
    model's exact ``auc`` (NULL when the month has one class) and ``accuracy``,
    and the least-squares duration model's ``rmse``.  The month is the first
    slot of both feature vectors, so no join back to the flights is needed;
    per-month ROC areas are computed range by range, so a busy month is not one task.
    """
    month = vector_to_array(F.col("features"))[0].cast("int").alias("mon")
    cls = preparation.prepare_classification(spark, data_dir)
    test = cls.test().select("record_id", "label", "features", month)
    scored = classifiers.score(classifiers.fit_logistic(cls.train()), test, keep=["record_id", "label", "mon"])
    cells = metrics.confusion_cells(scored, by=["mon"]).select(
        "mon",
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("test_rows"),
        metrics.accuracy_expr().alias("accuracy"),
    )
    aucs = metrics.roc_auc(scored, score="probability", by=["mon"])
    reg = preparation.prepare_regression(spark, data_dir)
    predicted = regressors.fit_linear(reg.train()).transform(reg.test().select("target", "features", month))
    err = F.col("prediction") - F.col("target")
    rmse = predicted.groupBy("mon").agg(F.sqrt(F.avg(err * err)).alias("rmse"))
    return (
        cells.join(aucs, "mon", "left")
        .join(rmse, "mon", "left")
        .select("mon", "test_rows", "auc", "accuracy", "rmse")
    )

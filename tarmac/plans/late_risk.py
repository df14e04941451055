"""Jobs around the late-departure model that serves: keep it current, and use it where delays are unknown."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import workspace
from tarmac.functions.columns import late_label, miles_to_km
from tarmac.models import classifiers
from tarmac.models.common import small_frame
from tarmac.models.late_risk import late_risk, late_risk_pipeline
from tarmac.models.scoring import SCORED, UNSEEN
from tarmac.operators import cleaning, merge, metrics, splitting
from tarmac.plans import ingest, preparation, updates
from tarmac.sources import tables
from tarmac.sources.models import load_promoted, promote, save_model

#: A retrained model serves unless its test AUC is lower than the current one's by more than this.
TOLERATED_LOSS = 0.01


def current_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Default logistic regression with its dictionaries, from the flight records as delivered."""
    prepared = preparation.prepare_classification(spark, data_dir)
    return late_risk_pipeline(prepared.indexer, classifiers.fit_logistic(prepared.train()))


def late_risk_registry(spark: SparkSession, data_dir: str) -> str:
    """Folder of the late-departure models of ``data_dir``, one of which is promoted; new records do not change it."""
    return workspace.job_folder(spark, "models", "late_risk", workspace.input_tag(tables.table_path(data_dir, "flight_records")))


def serving_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The promoted late-departure model; raises ``FileNotFoundError`` if there is none."""
    return load_promoted(spark, late_risk_registry(spark, data_dir))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit after late delay reports, compare with the current model on the same flights, and promote one of them.

    Both models score the test flights of the refreshed records whose carrier and origin the current
    model knows.  The chosen model is saved with its dictionaries and serves from then on (:func:`serving_model`).
    """
    folder = workspace.run_folder(spark, "retrain_and_promote")
    splitting.with_split(updates.refreshed_rows(spark, data_dir)).write.parquet(folder + "/rows")
    rows = spark.read.parquet(folder + "/rows")
    table, encoders = preparation.build_classification_set(rows)
    refreshed = preparation.write_prepared(spark, "retrain_and_promote", table, encoders, folder + "/prepared")
    retrained = late_risk_pipeline(refreshed.indexer, classifiers.fit_logistic(refreshed.train()))
    models = {"current": current_model(spark, data_dir), "retrained": retrained}

    test = late_risk(models["current"], rows.where("split = 'test'")).where(F.col("status") == SCORED)
    test.drop("status", "probability").write.parquet(folder + "/test")
    test = spark.read.parquet(folder + "/test")
    n = test.count()
    auc = {name: metrics.roc_auc(late_risk(m, test), score="probability").first()["auc"] for name, m in models.items()}
    worse = auc["retrained"] is None or auc["retrained"] < auc["current"] - TOLERATED_LOSS
    chosen = "current" if worse else "retrained"
    promote(spark, save_model(models[chosen], late_risk_registry(spark, data_dir), overwrite=True))
    return small_frame(spark, [(m, n, auc[m], m == chosen) for m in models], "model string, test_rows bigint, test_auc double, promoted boolean")


def predict_unreported(model: PipelineModel, records: DataFrame, reports: DataFrame) -> DataFrame:
    """``record_id, status, probability, reported_label`` for every record without a delay.

    ``reported_label`` is what the latest delay report says about it, if any; it never influences the rest.
    """
    unknown = cleaning.one_per_record(records.where(F.col("delay").isNull())).withColumn("km", miles_to_km("mile"))
    said = merge.latest_reports(reports).select("record_id", late_label("delay").alias("reported_label"))
    return late_risk(model, unknown).join(said, "record_id", "left").select("record_id", "status", "probability", "reported_label")


def predict_unreported_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the risk of a late departure for every flight whose delay was never recorded."""
    found = predict_unreported(current_model(spark, data_dir), tables.flight_records(spark, data_dir), tables.delay_updates(spark, data_dir))
    path = workspace.run_folder(spark, "predict_unreported_delays") + "/predictions"
    found.write.parquet(path)
    return spark.read.parquet(path)


def validate_on_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the model hold for flights from the second feed?  Its test rows beside all usable rows of the feed.

    ``source, scored_rows, unseen_rows, late_rate, mean_probability, auc``; flights with an unknown carrier or origin are counted, not scored.
    """
    model = current_model(spark, data_dir)
    held_out = splitting.with_split(preparation.clean(spark, data_dir)).where("split = 'test'")
    feed = cleaning.derive_model_columns(ingest.run_feed_ingest(spark, data_dir).parsed.where(cleaning.is_clean()))
    rows = []
    for source, flights in (("records", held_out), ("feed", feed)):
        path = workspace.run_folder(spark, "validate_on_feed") + "/" + source
        late_risk(model, flights).select("label", "status", "probability").write.parquet(path)
        scored = spark.read.parquet(path)
        ok = F.col("status") == SCORED
        sums = scored.agg(F.count_if(ok), F.count_if(F.col("status") == UNSEEN), F.avg(F.when(ok, F.col("label"))), F.avg("probability")).first()
        rows.append((source, *sums, metrics.roc_auc(scored.where(ok), score="probability").first()["auc"]))
    return small_frame(spark, rows, "source string, scored_rows bigint, unseen_rows bigint, late_rate double, mean_probability double, auc double")

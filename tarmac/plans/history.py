"""Jobs in time order: what a flight number's past says about its next departure, and models tested on the next month."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import workspace
from tarmac.models import classifiers
from tarmac.models.common import small_frame
from tarmac.operators import cleaning, metrics
from tarmac.operators.history import arrival_day, flight_day, known_before
from tarmac.plans import preparation
from tarmac.sources import tables

FLIGHT_DELAY_HISTORY_SQL = preparation.CLEAN_ROWS_SQL + """,
seen AS (SELECT DISTINCT ON (record_id) record_id, flight, recorded_at FROM flight_records),
c AS (
  SELECT clean.*, flight, recorded_at,
         CAST(TRY_CAST('2026-' || lpad(CAST(mon AS VARCHAR), 2, '0') || '-' || lpad(CAST(dom AS VARCHAR), 2, '0') AS DATE) AS TIMESTAMPTZ) AS cutoff
  FROM clean JOIN seen USING (record_id))
SELECT a.record_id, count(b.record_id) AS prior_flights, avg(b.label) AS prior_late_rate, avg(b.delay) AS prior_mean_delay
FROM c a LEFT JOIN c b
  ON a.carrier = b.carrier AND a.flight = b.flight AND a.record_id <> b.record_id AND b.recorded_at < a.cutoff
GROUP BY a.record_id
"""


def delay_history(records: DataFrame) -> DataFrame:
    """The delay record of each clean flight's number, as known when its day began (00:00 UTC).

    ``record_id, prior_flights, prior_late_rate, prior_mean_delay`` over the other clean flights of the same carrier and number that had been
    recorded by then; both means are NULL without any.  A flight whose month and day form no date has no history.
    """
    clean = cleaning.derive_model_columns(cleaning.one_per_record(records.where(cleaning.is_clean())))
    flights = clean.select("record_id", "carrier", "flight", "label", "delay", flight_day().alias("day"), arrival_day("recorded_at").alias("arrived"))
    known = known_before(flights, ["carrier", "flight"], "day", "arrived", ["label", "delay"])
    mean = lambda total: F.try_divide(F.col(total).cast("double"), F.col("prior_rows"))
    return known.select(
        "record_id", F.col("prior_rows").alias("prior_flights"), mean("prior_label").alias("prior_late_rate"), mean("prior_delay").alias("prior_mean_delay")
    )


def flight_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean flight with the delay record of its flight number, free of anything learnt later."""
    return delay_history(tables.flight_records(spark, data_dir))


def delay_history_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of default logistic regression without and with the flight number's late rate as a ninth input.

    Flights without a history get the share of late departures among all training rows.  The widened set is written before fitting.
    """
    prepared = preparation.prepare_classification(spark, data_dir)
    late_share = prepared.train().agg(F.avg("label")).first()[0]
    rate = F.coalesce("prior_late_rate", F.lit(late_share).cast("double"))
    joined = prepared.table.join(flight_delay_history(spark, data_dir), "record_id", "left")
    widened = joined.select("record_id", "label", "split", array_to_vector(F.concat(vector_to_array("features"), F.array(rate))).alias("features"))
    path = workspace.run_folder(spark, "delay_history_study") + "/rows"
    widened.write.parquet(path)
    rows = []
    for variant, table in (("default", prepared.table), ("with_history", spark.read.parquet(path))):
        test = table.where("split = 'test'")
        scored = classifiers.score(classifiers.fit_logistic(table.where("split = 'train'")), test)
        rows.append((variant, test.count(), metrics.roc_auc(scored, score="probability").first()["auc"]))
    return small_frame(spark, rows, "variant string, test_rows bigint, test_auc double")


def rolling_month_backtest(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Each month predicted by a logistic model of all earlier months: how well would it have served?

    ``mon, train_rows, test_rows, late_rate, mean_probability, test_auc`` for every month but the first.  Rows are
    written by month, so a fit reads only its past.  Where the past has one label only, there is no model and no prediction.
    """
    prepared = preparation.prepare_classification(spark, data_dir)
    path = workspace.run_folder(spark, "rolling_month_backtest") + "/rows"
    month = vector_to_array("features")[0].cast("int")
    prepared.table.select("record_id", "label", "features", month.alias("mon")).write.partitionBy("mon").parquet(path)
    table = spark.read.parquet(path)
    sizes = {r["mon"]: r for r in table.groupBy("mon").agg(F.count("*").alias("n"), F.sum("label").alias("late")).collect()}
    months = sorted(sizes)
    past = {m: (sum(sizes[e]["n"] for e in months if e < m), sum(sizes[e]["late"] for e in months if e < m)) for m in months}

    fitted = [m for m in months[1:] if 0 < past[m][1] < past[m][0]]
    with ThreadPoolExecutor(parallelism) as pool:
        models = dict(zip(fitted, pool.map(lambda m: classifiers.fit_logistic(table.where(F.col("mon") < m)), fitted), strict=True))
    found = {}
    if fitted:
        scored = reduce(DataFrame.unionByName, [classifiers.score(models[m], table.where(F.col("mon") == m), ["mon", "label"]) for m in fitted])
        means = {r["mon"]: r["p"] for r in scored.groupBy("mon").agg(F.avg("probability").alias("p")).collect()}
        areas = {r["mon"]: r["auc"] for r in metrics.roc_auc(scored, score="probability", by=["mon"]).collect()}
        found = {m: (means[m], areas[m]) for m in fitted}
    result = [(m, past[m][0], sizes[m]["n"], sizes[m]["late"] / sizes[m]["n"], *found.get(m, (None, None))) for m in months[1:]]
    return small_frame(spark, result, "mon int, train_rows bigint, test_rows bigint, late_rate double, mean_probability double, test_auc double")
